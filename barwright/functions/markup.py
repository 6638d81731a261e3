"""Parse tickers from the HTML of a ticker list page."""

import re
from html import unescape

from barwright.conventions import LIST_ITEM_CLASS, LIST_TABLE_ID

# Quoted attribute values may contain ">". Unclosed markup matches to the end of the input,
# so a truncated page is still parsed in a single pass.
_TAG_BODY = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | (?P<opaque>script|style)(?=[\s/>]).*?(?:</(?P=opaque)\s*>|\Z)
            | (?P<tag>/?[a-z][^\s/>]*+)(?P<attributes>{_TAG_BODY})(?:>|\Z)
            | [!?][^>]*+(?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)

_SECTION_TAGS = frozenset({"thead", "tbody", "/tbody", "tfoot"})
_ROW_TAGS = frozenset({"tr", "/tr"})
_CELL_TAGS = frozenset({"td", "/td", "th", "/th"})


def extract_list_items(html: str) -> list[str] | None:
    """Return a page's tickers in document order, or None if it has no list table.

    Extracts the text of the first span with class ``LIST_ITEM_CLASS`` in each table body row. Text
    fragments between the span's nested tags are unescaped, stripped and concatenated.
    """
    matches = _MARKUP.finditer(html)
    if not any(
        _get_tag_name(match) == "table" and _get_attribute(match, "id") == LIST_TABLE_ID
        for match in matches
    ):
        return None

    items: list[list[str]] = []
    in_body = expecting_item = False
    table_depth = span_depth = text_start = 0
    for match in matches:
        if span_depth:
            items[-1].append(html[text_start : match.start()])
            text_start = match.end()
        tag = _get_tag_name(match)
        if tag == "span":
            if span_depth:
                span_depth += 1
            elif (
                expecting_item
                and LIST_ITEM_CLASS in _get_attribute(match, "class").split()
            ):
                items.append([])
                expecting_item = False
                span_depth = 1
                text_start = match.end()
        elif tag == "/span":
            span_depth = max(span_depth - 1, 0)
        elif tag == "table":
            table_depth += 1
        elif table_depth:
            table_depth -= tag == "/table"
        elif tag in _CELL_TAGS:
            span_depth = 0
        elif tag in _ROW_TAGS:
            expecting_item = in_body and tag == "tr"
            span_depth = 0
        elif tag in _SECTION_TAGS:
            in_body = tag == "tbody"
            expecting_item = False
            span_depth = 0
        elif tag == "/table":
            span_depth = 0
            break
    if span_depth:
        items[-1].append(html[text_start:])
    return [
        "".join(unescape(fragment).strip() for fragment in fragments)
        for fragments in items
    ]


def _get_tag_name(match: re.Match) -> str:
    return (match["tag"] or "").lower()


def _get_attribute(match: re.Match, attribute_name: str) -> str:
    for name, *value_groups in _ATTRIBUTE.findall(match["attributes"]):
        if name.lower() == attribute_name:
            return unescape("".join(value_groups))
    return ""
