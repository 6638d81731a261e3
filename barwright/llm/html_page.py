"""Extract the main content of an HTML page and compute subtree hashes for site template detection."""

import hashlib
import re
from collections.abc import Collection

from barwright.llm.html_tree import BLOCK_TAGS, TEXT, Outline, parse_attributes

# Elements and ARIA roles treated as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button canvas dialog footer form menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)

# Keywords in class names and ids that commonly indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share sharing
    sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
_NAME_WORDS = re.compile(r"(?<![\w-])(?:has|with|no|tag|category)[-_]\S*|([a-z]+)")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Block zones: inside a declared article, excluded by the markup, or not classified by the markup.
ARTICLE = "article"
SIDE = "side"
UNMARKED = "unmarked"


def text_hash(text: str) -> int:
    """Return a signed 64-bit hash that is stable across processes."""
    return int.from_bytes(
        hashlib.blake2b(text.encode(), digest_size=8).digest(), signed=True
    )


class Page(Outline):
    """An outline with per-node flags for boilerplate (``aside``) and declared article content (``inside``)."""

    def __init__(self, html: str | None):
        super().__init__(html)
        nodes = list(zip(self.tags, self.content))
        self.sizes = self.totals(
            [len(text.strip()) if tag == TEXT else 0 for tag, text in nodes]
        )
        parsed_nodes = [
            (tag, parse_attributes(text) if text and tag not in (TEXT, "a") else {})
            for tag, text in nodes
        ]
        article_flags = [
            tag == "article" or attrs.get("itemprop") == "articlebody"
            for tag, attrs in parsed_nodes
        ]
        main_flags = [
            tag == "main" or attrs.get("role") == "main" for tag, attrs in parsed_nodes
        ]
        in_article = self.inherited(article_flags)
        in_main = self.inherited(main_flags)
        self.aside = self._side_parts(
            parsed_nodes, main_flags, list(map(max, in_article, in_main))
        )
        text_nodes = [
            n
            for n, tag in enumerate(self.tags)
            if tag == TEXT and self.sizes[n] and not self.aside[n]
        ]
        region = next(
            (
                region
                for region in (in_article, in_main)
                if any(region[node] for node in text_nodes)
            ),
            None,
        )
        self.inside = region and [
            in_region and not is_aside
            for in_region, is_aside in zip(region, self.aside)
        ]

    def subtrees(self) -> dict[int, tuple[int, str]]:
        """Return the subtree hash and zone of each block that contains text.

        Blocks are hashed bottom-up from their tags and text. Attributes are ignored, as they often vary by page.
        """
        child_tokens, hashes = [[] for _ in self.tags], {}
        for node in range(len(self.tags) - 1, 0, -1):
            if self.sizes[node]:
                tag = self.tags[node]
                token = self.content[node].strip()
                if tag != TEXT:
                    zone = self._zone(node)
                    node_hash = text_hash(
                        "\n".join([f"{tag} {zone == ARTICLE}", *child_tokens[node]])
                    )
                    token = f"<{node_hash}>"
                    if tag in BLOCK_TAGS:
                        hashes[node] = node_hash, zone
                child_tokens[self.parents[node]].append(token)
        return hashes

    def main_text(self, template_hashes: Collection[int] = ()) -> str:
        """Extract the main text, excluding boilerplate and subtrees that match ``template_hashes``.

        If the page declares no article, fall back to the content around the headline and drop link-heavy blocks.
        """
        dropped = [not inside for inside in self.inside] if self.inside else self.aside
        if template_hashes:
            template_nodes = {
                node
                for node, (node_hash, _) in self.subtrees().items()
                if node_hash in template_hashes
            }
            in_template = self.inherited(
                [node in template_nodes for node in range(len(self.tags))]
            )
            dropped = list(map(max, dropped, in_template))
        if self.inside:
            blocks = self._blocks(dropped)
        else:
            in_link = self.inherited([tag == "a" for tag in self.tags])
            blocks = self._blocks(self._narrowed_to_headline(dropped))
            blocks = [
                block
                for block in blocks
                if sum(self.sizes[n] * (1 if in_link[n] else -2) for n in block) <= 0
            ]
        return "\n".join(filter(None, map(self._line, blocks)))

    def _zone(self, node: int) -> str:
        if self.inside:
            return ARTICLE if self.inside[node] else SIDE
        return SIDE if self.aside[node] else UNMARKED

    def _side_parts(
        self,
        parsed_nodes: list[tuple[str, dict]],
        main_flags: list[bool],
        in_content: list[bool],
    ) -> list[bool]:
        """Flag nodes in boilerplate subtrees. The primary article is the largest one with a headline."""
        h1_counts = self.totals([tag == "h1" for tag in self.tags])
        articles_with_h1 = [
            node
            for node, tag in enumerate(self.tags)
            if tag == "article" and h1_counts[node]
        ]
        primary_article = max(
            articles_with_h1, key=self.sizes.__getitem__, default=None
        )
        contains_main = self.totals(
            [
                is_main or node == primary_article
                for node, is_main in enumerate(main_flags)
            ]
        )
        in_code = self.inherited([tag in ("pre", "code") for tag in self.tags])

        def should_exclude(node: int) -> bool:
            has_most_text = 2 * self.sizes[node] > self.sizes[0]
            # Avoid false positives: wrappers may be forms or have a sidebar class, and highlighted code uses a comment class.
            if (
                contains_main[node]
                or (h1_counts[node] and has_most_text)
                or in_code[node]
            ):
                return False
            is_teaser_or_reply = (
                self.tags[node] == "article"
                and primary_article is not None
                and not has_most_text
            )
            return is_teaser_or_reply or _is_boilerplate(
                *parsed_nodes[node], in_content[node]
            )

        return self.inherited(list(map(should_exclude, range(len(self.tags)))))

    def _narrowed_to_headline(self, dropped: list[bool]) -> list[bool]:
        """Extend ``dropped`` to all nodes outside the smallest element with a headline and most of the body text."""
        in_h1 = self.inherited([tag == "h1" for tag in self.tags])
        sizes = [
            size if tag == TEXT and not is_dropped else 0
            for tag, size, is_dropped in zip(self.tags, self.sizes, dropped)
        ]
        h1_sizes = self.totals(
            [size if is_headline else 0 for size, is_headline in zip(sizes, in_h1)]
        )
        body_sizes = self.totals(
            [0 if is_headline else size for size, is_headline in zip(sizes, in_h1)]
        )
        container = max(
            (
                n
                for n, size in enumerate(body_sizes)
                if h1_sizes[n] and 2 * size > body_sizes[0]
            ),
            default=0,
        )
        in_container = self.inherited(
            [node == container for node in range(len(self.tags))]
        )
        return [
            is_dropped or not inside
            for is_dropped, inside in zip(dropped, in_container)
        ]

    def _blocks(self, dropped: list[bool]) -> list[list[int]]:
        """Group the remaining text nodes into runs, splitting at block boundaries."""
        blocks = []
        block_ids = [0] * len(self.tags)
        current_block_id = None
        for node, tag in enumerate(self.tags):
            if tag in BLOCK_TAGS:
                block_ids[node], current_block_id = node, None
                continue
            block_ids[node] = block_id = block_ids[self.parents[node]]
            if tag == TEXT and not dropped[node]:
                if block_id != current_block_id:
                    blocks.append([])
                    current_block_id = block_id
                blocks[-1].append(node)
        return blocks

    def _line(self, block: list[int]) -> str:
        if len(block) == 1:
            return self.content[block[0]].strip()
        return " ".join("".join(self.content[node] for node in block).split())


def _is_boilerplate(tag: str, attrs: dict[str, str], in_content: bool) -> bool:
    """Return whether an element is marked as hidden or boilerplate. An article's own header is not boilerplate."""
    if tag in _BOILERPLATE_TAGS or (tag == "header" and not in_content):
        return True
    if not attrs or tag in ("html", "body"):
        return False
    words = set(_NAME_WORDS.findall(f"{attrs.get('class', '')} {attrs.get('id', '')}"))
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    is_page_header = "header" in words and not in_content
    return bool(
        is_hidden
        or is_page_header
        or words & _BOILERPLATE_KEYWORDS
        or attrs.get("role") in _BOILERPLATE_ROLES
    )
