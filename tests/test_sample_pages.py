"""Tests for sample page extraction against element trees built with the stdlib HTML parser."""

import re
from html.parser import HTMLParser
from xml.etree.ElementTree import TreeBuilder

import pytest

from citydesk.operators.directory import SITE_ROOT, SUBDISTRICT_HEADERS, TOPIC_KEYWORDS
from citydesk.plans import pages
from tests.support import assert_same_rows, database


class TreeParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.builder = TreeBuilder()

    def handle_starttag(self, tag, attrs):
        self.builder.start(tag, dict(attrs))
        if tag in ("br", "meta"):
            self.builder.end(tag)

    def handle_endtag(self, tag):
        self.builder.end(tag)

    def handle_data(self, data):
        self.builder.data(data)


def iter_parsed_pages(tables_dir, is_index):
    query = (
        "SELECT url, html FROM district_pages WHERE html IS NOT NULL AND is_index = ?"
    )
    for url, html in database(tables_dir).execute(query, [is_index]).fetchall():
        parser = TreeParser()
        parser.feed(html)
        yield url, parser.builder.close()


def get_element_text(element):
    return "" if element is None else "".join(element.itertext()).strip()


def links(tree):
    for table in tree.findall(".//table[@role='presentation']"):
        for link in table.iter("a"):
            if link.get("title") and link.get("href"):
                yield link.get("title"), SITE_ROOT + link.get("href")


def infobox(tree):
    """Extract infobox fields by searching rows as ``header|cell`` strings in reverse order."""
    infoboxes = tree.findall(".//table[@class='infobox geography vcard']")[:1]
    rows = [row for table in infoboxes for row in table.findall(".//tr[td]")]
    lines = [
        f"{get_element_text(row.find('th'))}|{get_element_text(row.find('td'))}"
        for row in reversed(rows)
    ]

    def extract_field(pattern, convert=str):
        matches = filter(None, (re.search(pattern, line, re.DOTALL) for line in lines))
        return next((convert(match[1]) for match in matches), None)

    titles = [
        span
        for span in tree.iter("span")
        if "mw-page-title-main" in span.get("class", "")
    ]
    if titles:
        yield (
            get_element_text(titles[0])[3:],
            extract_field(r"อักษรโรมัน.*\|.{5}(.*)"),
            extract_field(r"ไปรษณีย์\|(\d{5})"),
            extract_field(r"ภูมิศาสตร์\|(\d+)"),
            extract_field(r"ที่อยู่.*\|(.*)"),
            extract_field(
                r"ทั้งหมด\|\D*([\d,]+).*คน", lambda digits: int(digits.replace(",", ""))
            ),
            extract_field(
                r"หนาแน่น\|([\d,.]+)\s*คน",
                lambda digits: float(digits.replace(",", "")),
            ),
        )


def section_lists(tree):
    elements = list(tree.iter())

    def get_items_after(heading):
        following_lists = [
            e for e in elements[elements.index(heading) :] if e.tag == "ul"
        ]
        items = [
            item for next_list in following_lists[:1] for item in next_list.iter("li")
        ]
        return ["".join(text.strip() for text in item.itertext()) for item in items]

    def get_topic_items(keywords):
        headings = [*tree.iter("h3"), *tree.iter("h2")]
        matching_headings = [
            h
            for h in headings
            if any(keyword in get_element_text(h) for keyword in keywords)
        ]
        return [
            item for heading in matching_headings for item in get_items_after(heading)
        ]

    yield map(get_topic_items, TOPIC_KEYWORDS.values())


def subdistrict_rows(tree):
    tables = [
        table for table in tree.iter("table") if "wikitable" in table.get("class", "")
    ]
    for table in tables[:1]:
        if headers := [get_element_text(header) for header in table.iter("th")][1:6]:
            rows = [
                [get_element_text(cell) for cell in row.iter("td")]
                for row in table.iter("tr")
            ]
            for position, cells in enumerate(filter(None, rows[1:]), 1):
                cells_by_header = dict(zip(headers, cells[1:]))
                yield position, *[
                    cells_by_header.get(header, "")
                    for header in SUBDISTRICT_HEADERS.values()
                ]


@pytest.mark.parametrize(
    "query, extract",
    [
        (pages.extract_links, links),
        (pages.extract_infobox, infobox),
        (pages.extract_section_lists, section_lists),
        (pages.extract_subdistrict_rows, subdistrict_rows),
    ],
)
def test_extraction_matches_element_tree_reference(spark, tables_dir, query, extract):
    trees = iter_parsed_pages(tables_dir, is_index=extract is links)
    expected = [(url, *row) for url, tree in trees for row in extract(tree)]
    assert len(expected) > 100
    assert_same_rows(query(spark, tables_dir), expected)
