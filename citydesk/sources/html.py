"""Parse fetched HTML pages into arrays that Spark expressions can query.

Matching nested tags requires a stack, so only that step runs in Python. It produces a flat list of
elements, from which Spark array functions extract the page parts. The extracted text is interpreted
in ``operators.directory``.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from html import unescape

from pyspark.sql import Column
from pyspark.sql import functions as F

from citydesk.functions.documents import map_documents

# CSS classes and ARIA role that identify the parts of a wiki page.
TITLE_CLASS = "mw-page-title-main"
INFOBOX_CLASSES = ["infobox", "geography", "vcard"]
DATA_TABLE_CLASS = "wikitable"
LAYOUT_ROLE = "presentation"

# Tokenizing with a single regex split is several times faster than html.parser callbacks.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style)(?=[\s>]) .*? (?:</\1\s*>|\Z)
           | (/?[a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) (?:>|\Z)
           | [!?/][^>]*+ (?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)

# Numeric entities this large are not valid code points and can make unescape raise an error.
_OVERLONG_ENTITY_PATTERN = re.compile(r"&#[0-9]{100,}")

# HTML void elements, which have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# U+3000 (ideographic space) is the highest whitespace code point.
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_PAGE_SCHEMA = (
    "texts array<string>, elements array<struct<tag:string, attributes:map<string, string>, "
    "first_inner:int, first_text:int, inner_end:int, text_end:int>>"
)


def parse_page_elements(html: Column) -> Column:
    """Parse a page into text nodes (``texts``) and ``elements``, both in document order.

    An element's descendants span ``first_inner`` to ``inner_end``, and its text nodes span
    ``first_text`` to ``text_end``. Indexes are zero-based and end-exclusive.
    """
    return map_documents(html, _pair_tags, _PAGE_SCHEMA)


def _pair_tags(html: str) -> tuple[list, list]:
    tokens = _MARKUP_PATTERN.split(_OVERLONG_ENTITY_PATTERN.sub("&#0", html))
    texts = list(map(unescape, tokens[0::4]))
    start_tags = []
    end_offsets = {}
    open_elements, open_counts = [], defaultdict(int)
    for next_text_index, (tag, attributes) in enumerate(
        zip(tokens[2::4], tokens[3::4]), 1
    ):
        if not tag:
            continue
        tag = tag.lower()
        if tag[0] != "/":
            if tag not in _VOID_TAGS:
                open_elements.append((tag, len(start_tags)))
                open_counts[tag] += 1
            start_tags.append(
                (
                    tag,
                    _parse_attributes(attributes),
                    len(start_tags) + 1,
                    next_text_index,
                )
            )
        elif open_counts[tag_name := tag[1:]]:
            # An end tag also closes any unclosed descendants.
            closed_tag = None
            while closed_tag != tag_name:
                closed_tag, element_index = open_elements.pop()
                open_counts[closed_tag] -= 1
                end_offsets[element_index] = len(start_tags), next_text_index
    page_end = len(start_tags), len(texts)
    return texts, [
        start_tag + end_offsets.get(i, page_end)
        for i, start_tag in enumerate(start_tags)
    ]


def _parse_attributes(markup: str) -> list[tuple[str, str]]:
    """Parse a start tag's attributes into (name, value) pairs, keeping the first value per name."""
    attributes = {}
    for name, *value_groups in _ATTRIBUTE_PATTERN.findall(markup):
        attributes.setdefault(name.lower(), unescape("".join(value_groups)))
    return list(attributes.items())


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if used per array element."""
    return F.transform(F.array(value), lambda item: func(item))[0]


def _slice_range(items: Column, start: Column, end: Column) -> Column:
    """Return ``items[start:end]`` at a cost that depends only on the slice length."""
    return F.transform(
        F.array_repeat(start, end - start),
        lambda base, offset: F.get(items, base + offset),
    )


def _filter_by_tag(elements: Column, *tags: str) -> Column:
    return F.filter(elements, lambda element: element.tag.isin(*tags))


def _find_elements(page: Column, tag: str, ancestor: Column) -> Column:
    descendants = _slice_range(page.elements, ancestor.first_inner, ancestor.inner_end)
    return F.coalesce(_filter_by_tag(descendants, tag), F.array())


def _get_attribute(element: Column, name: str) -> Column:
    return F.coalesce(element.attributes[name], F.lit(""))


def _find_first_by_class(
    page: Column, tag: str, predicate: Callable[[Column], Column]
) -> Column:
    def has_matching_classes(element: Column) -> Column:
        class_pattern = F.lit(f"[^{_WHITESPACE}]+")
        return predicate(
            F.regexp_extract_all(_get_attribute(element, "class"), class_pattern, 0)
        )

    return F.get(F.filter(_filter_by_tag(page.elements, tag), has_matching_classes), 0)


def _get_text_nodes(page: Column, element: Column) -> Column:
    return _slice_range(page.texts, element.first_text, element.text_end)


def _get_text(page: Column, element: Column) -> Column:
    return F.array_join(_get_text_nodes(page, element), "")


def _texts(page: Column, tag: str, ancestor: Column) -> Column:
    return F.transform(
        _find_elements(page, tag, ancestor), lambda element: _get_text(page, element)
    )


def _get_trimmed_text(page: Column, element: Column, separator: str) -> Column:
    trimmed = F.transform(
        _get_text_nodes(page, element), lambda text: F.btrim(text, F.lit(_WHITESPACE))
    )
    return F.array_join(F.array_remove(trimmed, ""), separator)


def _extract_links(page: Column) -> Column:
    """Extract each link's ``title`` and ``href``, once per enclosing layout table."""

    def build_link_struct(link: Column) -> Column:
        return F.struct(
            *[_get_attribute(link, name).alias(name) for name in ("title", "href")]
        )

    tables = _filter_by_tag(page.elements, "table")
    layout_tables = F.filter(
        tables, lambda table: _get_attribute(table, "role") == LAYOUT_ROLE
    )
    links = F.flatten(
        F.transform(layout_tables, lambda table: _find_elements(page, "a", table))
    )
    return F.transform(links, build_link_struct)


def _extract_title(page: Column) -> Column:
    title = _find_first_by_class(
        page, "span", lambda classes: F.array_contains(classes, TITLE_CLASS)
    )
    return _bind_once(title, lambda element: _get_text(page, element))


def _extract_infobox(page: Column) -> Column:
    """Extract the first ``header``, first ``cell`` and full ``text`` of each infobox row."""

    def build_row_struct(row: Column) -> Column:
        def get_first_text(tag: str) -> Column:
            return _bind_once(
                F.get(_find_elements(page, tag, row), 0),
                lambda cell: _get_text(page, cell),
            )

        text = _get_trimmed_text(page, row, " ")
        return F.struct(
            get_first_text("th").alias("header"),
            get_first_text("td").alias("cell"),
            text.alias("text"),
        )

    infobox = _find_first_by_class(
        page, "table", lambda classes: classes == F.lit(INFOBOX_CLASSES)
    )
    return _bind_once(
        infobox,
        lambda table: F.transform(_find_elements(page, "tr", table), build_row_struct),
    )


def _extract_sections(page: Column) -> Column:
    """Extract each h3, then h2, ``heading`` with the next list's ``items``, even across sections."""

    def extract_for_heading_tag(tag: str, lists: Column) -> Column:
        def index_heading(element: Column, position: Column) -> Column:
            entry = F.struct(element.alias("heading"), position.alias("place"))
            return F.when(element.tag == tag, entry)

        def build_section_struct(entry: Column, prior_heading_count: Column) -> Column:
            item_elements = _find_elements(
                page, "li", F.get(lists, entry.place - prior_heading_count)
            )
            items = F.transform(
                item_elements, lambda item: _get_trimmed_text(page, item, "")
            )
            return F.struct(
                _get_text(page, entry.heading).alias("heading"), items.alias("items")
            )

        indexed_headings = F.transform(
            _filter_by_tag(page.elements, tag, "ul"), index_heading
        )
        return F.transform(
            F.filter(indexed_headings, lambda entry: entry.isNotNull()),
            build_section_struct,
        )

    all_lists = _filter_by_tag(page.elements, "ul")
    return _bind_once(
        all_lists,
        lambda lists: F.concat(
            *[extract_for_heading_tag(tag, lists) for tag in ("h3", "h2")]
        ),
    )


def _extract_data_table(page: Column) -> Column:
    """Extract the ``headers`` and the ``rows`` of cell text from the first data table."""

    def build_table_struct(table: Column) -> Column:
        rows = F.transform(
            _find_elements(page, "tr", table), lambda row: _texts(page, "td", row)
        )
        return F.struct(_texts(page, "th", table).alias("headers"), rows.alias("rows"))

    def is_data_table(classes: Column) -> Column:
        return F.array_contains(classes, DATA_TABLE_CLASS)

    return _bind_once(
        _find_first_by_class(page, "table", is_data_table), build_table_struct
    )


PART_EXTRACTORS = {
    "links": _extract_links,
    "title": _extract_title,
    "infobox": _extract_infobox,
    "sections": _extract_sections,
    "data_table": _extract_data_table,
}


def extract_page_parts(html: Column, parts: Sequence[str]) -> Column:
    """Extract ``parts`` (keys of ``PART_EXTRACTORS``) as a struct, ignoring comments and scripts."""

    def build_parts_struct(page: Column) -> Column:
        return F.struct(*[PART_EXTRACTORS[part](page).alias(part) for part in parts])

    return _bind_once(parse_page_elements(html), build_parts_struct)
