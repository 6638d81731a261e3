"""A lenient HTML parser that lists a page's element and text nodes in document order."""

import html
import re

TEXT = "#text"

# Element categories from the HTML standard.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Maps a start tag to the open elements it implicitly closes (their end tags are optional).
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Each alternative consumes unterminated markup to the end of the page, so no input is scanned twice.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
            | [!?][^>]*+>?
            | (script|style|title|textarea|iframe|noscript)(?=[\s/>]) (?:{_ATTRIBUTES}(?<=/)>|.*?(?:</\1\s*>|\Z))
            | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
# Numeric character references this large are invalid, and very long ones exceed Python's int conversion limit.
_OVERLONG_NUMBER = re.compile(r"&#\d{20,}")
_ATTRIBUTE = re.compile(
    r"""([^\s=/"']++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)


def parse_attributes(raw_attrs: str) -> dict[str, str]:
    """Parse the attributes of a start tag, lowercasing names and values."""
    return {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(raw_attrs.lower())
    }


class Outline:
    """A flattened HTML tree rooted at node 0. A node's ``content`` is its raw attribute string or decoded text.

    Comments, scripts, styles and similar markup are skipped, and whitespace in text nodes is collapsed.
    """

    def __init__(self, page: str | None):
        self.tags = ["html"]
        self.parents = [0]
        self.content = [""]
        self._open = [0]
        self._open_blocks = [0]
        self._open_counts = {}
        parts = _MARKUP.split((page or "").removeprefix("\N{BYTE ORDER MARK}"))
        self._add_text(parts[0])
        for closing_slash, tag, raw_attrs, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), raw_attrs)
            if text:
                self._add_text(text)

    def totals(self, values: list[int]) -> list[int]:
        """Return the sum of ``values`` over each node's subtree."""
        totals = list(values)
        for node in range(len(totals) - 1, 0, -1):
            totals[self.parents[node]] += totals[node]
        return totals

    def inherited(self, flags: list[bool]) -> list[bool]:
        """Return whether each node or any of its ancestors is flagged."""
        flags = list(flags)
        for node, parent in enumerate(self.parents):
            if flags[parent]:
                flags[node] = True
        return flags

    def _add(self, tag: str, content: str) -> int:
        self.tags.append(tag)
        self.parents.append(self._open[-1])
        self.content.append(content)
        return len(self.tags) - 1

    def _add_text(self, raw_text: str) -> None:
        text = (
            html.unescape(_OVERLONG_NUMBER.sub("&#0", raw_text))
            if "&" in raw_text
            else raw_text
        )
        if "  " in text or not text.isprintable():
            text = " ".join(f"|{text}|".split())[1:-1]
        self._add(TEXT, text)

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in BLOCK_TAGS:
            while (
                open_block := self.tags[self._open_blocks[-1]]
            ) == "p" or open_block in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(open_block)
        node = self._add(tag, raw_attrs)
        if tag not in _VOID_TAGS and raw_attrs[-2:] not in ("/", " /", '"/', "'/"):
            self._open.append(node)
            self._open_counts[tag] = self._open_counts.get(tag, 0) + 1
            if tag in BLOCK_TAGS:
                self._open_blocks.append(node)

    def _end(self, tag: str) -> None:
        """Handle an end tag. Block tags close all open descendants; inline tags only match within the current block."""
        if not self._open_counts.get(tag):
            if tag in ("p", "br"):
                self._add("br", "")
        elif tag in BLOCK_TAGS:
            self._close(tag)
        else:
            for node in reversed(self._open):
                if self.tags[node] == tag:
                    return self._close(tag)
                if node == self._open_blocks[-1]:
                    return None

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            node = self._open.pop()
            closed_tag = self.tags[node]
            self._open_counts[closed_tag] -= 1
            if node == self._open_blocks[-1]:
                self._open_blocks.pop()
