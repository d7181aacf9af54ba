"""Tests for extracting data from HTML pages and stringified lists."""

import ast
import csv
import io

import pytest
from pyspark.sql import functions as F

from citydesk.functions.printed_lists import parse_printed_list
from citydesk.jobs.directory import DirectoryReport, land_directory
from citydesk.operators.directory import parse_pages
from citydesk.plans import pages
from citydesk.schemas import DISTRICT_PAGES
from citydesk.sources.files import read_csv_multiline
from citydesk.sources.html import PART_EXTRACTORS, parse_page_elements
from tests.support import (
    assert_same_rows,
    database,
    frame,
    get_physical_plan,
    collect_rows,
    write_tables,
)

BASE_URL = "https://wiki.example"

# Synthetic test pages that intentionally include malformed markup.
INDEX_HTML = """
<a href="/outside" title="Outside">x</a>
<table role="presentation"><tr><td>
  <a href="/full" title="Full">x</a> <a title='A &amp; B' href=/bare>x</a>
  <a href="/untitled-link">x</a> <a href="" title="No target">x</a> <a href="/x" title>x</a>
  <!-- <a href="/comment" title="Comment">x</a> -->
  <script>"<a href='/script' title='Script'>x</a>"</script>
  <table role="presentation"><tr><td><a href="/full" title="Nested">x</a></td></tr></table>
  <![odd]> <a href="/absent" title="Absent">x</a> <a href="/failed" title="Failed">x</a>
  <a href="/no-title" title="No title">x</a>
</td></tr></table>
<table><tr><td><a href="/plain-table" title="Plain">x</a></td></tr></table>
"""

FULL_HTML = """
<span class="lead mw-page-title-main">&nbsp;เขต<b>ลูมา</b>ริน </span>
<span class="mw-page-title-main">เขตอื่น</span>
<table class="infobox vcard"><tr><td>รหัสไปรษณีย์ 11111</td></tr></table>
<table class="infobox geography vcard">
  <tr><th>ชื่อแบบอักษรโรมัน</th></tr>
  <tr><th>•&nbsp;อักษรโรมัน</th><td> <i>Khet Lumarin</i>
  </td></tr>
  <tr><th>ทั้งหมด</th><td>12.5 ตร.กม.</td></tr>
  <tr><th>ทั้งหมด</th><td>1 คน</td></tr>
  <tr><th>ทั้งหมด</th><td>๔๒,565<sup>[1]</sup> คน</td></tr>
  <tr><th>ทั้งหมด</th><td>หลายคน</td></tr>
  <tr><th>ความหนาแน่น</th><td>2,504.65&nbsp;คน/ตร.กม.</td></tr>
  <tr><th>รหัสไปรษณีย์</th><td>๙๙๖๐๐, 99601</td></tr>
  <tr><th>รหัสภูมิศาสตร์</th><td><!-- 0000 -->98<b>16</b></td></tr>
  <tr><th>ที่อยู่<br>สำนักงาน</th><td> 1 <b>Main</b> Road </td><td>second cell</td></tr>
</table>
<table class="infobox geography vcard"><tr><td>รหัสภูมิศาสตร์ 1</td></tr></table>
<table class="sortable wikitable">
  <tr><th>อักษรโรมัน</th><th>อักษรไทย</th><th>พื้นที่ <small>(ตร.กม.)</small></th><th>อักษรไทย
  </th><th>ประชากร</th><th>ผัง</th><th>อักษรโรมัน</th></tr>
  <tr><td>1.</td><td>earlier</td><td>1.5&nbsp;</td><td><b>la</b> ter</td><td>9</td></tr>
  <tr><th>รวม</th></tr>
  <tr><td>2.</td><td>short</td></tr>
</table>
<h2>วัดและวัง</h2><p>No list here.</p>
<h3>โรงเรียน</h3><ol><li>numbered</li></ol>
<ul><li> <a>One</a> (old) <ul><li>Inner &amp; more</li></ul></li><li></li></ul>
<h3><span>มัสยิด</span></h3><script>"<ul><li>code</li></ul>"</script><ul><li>Two<!-- c --></li></ul>
<h2>ตลาด</h2>
"""

MINIMAL_HTML = """<span class="mw-page-title-main">เขตว่าง</span><div><table class="wikitable">
<tr><th>ที่</th></tr><tr><td>1.</td><td>no headers</td></tr></p>"""

PAGES = [
    (f"{BASE_URL}/index", True, INDEX_HTML),
    (f"{BASE_URL}/failed-index", True, None),
    (f"{BASE_URL}/full", False, FULL_HTML),
    (f"{BASE_URL}/bare", False, MINIMAL_HTML),
    (f"{BASE_URL}/failed", False, None),
    (f"{BASE_URL}/no-title", False, INDEX_HTML),
]

FULL_INFOBOX = ("ลูมาริน", "Lumarin", "๙๙๖๐๐", "98", "1 Main Road", 42565, 2504.65)
MINIMAL_INFOBOX = ("ว่าง", *[None] * 6)
SCHOOLS = ["One(old)Inner & more", "Inner & more", ""]
FULL_LISTS = (["Two", *SCHOOLS], SCHOOLS, SCHOOLS, [], [], [])
EMPTY_LISTS = ([],) * 6
FULL_SUBDISTRICTS = [(1, "la ter", "", "1.5", "", ""), (2, "short", "", "", "", "")]


def test_extracts_links_once_per_enclosing_layout_table(spark, tmp_path):
    links_df = pages.extract_links(spark, write_tables(tmp_path, district_pages=PAGES))
    expected = [
        ("Full", "full"),
        ("A & B", "bare"),
        ("Nested", "full"),
        ("Nested", "full"),
    ]
    expected += [("Absent", "absent"), ("Failed", "failed"), ("No title", "no-title")]
    assert_same_rows(
        links_df,
        [
            (f"{BASE_URL}/index", title, f"{BASE_URL}/{path}")
            for title, path in expected
        ],
    )


def test_uses_last_matching_row_of_first_infobox(spark, tmp_path):
    assert_same_rows(
        pages.extract_infobox(spark, write_tables(tmp_path, district_pages=PAGES)),
        [(f"{BASE_URL}/full", *FULL_INFOBOX), (f"{BASE_URL}/bare", *MINIMAL_INFOBOX)],
    )


def test_headings_map_to_next_list_in_document_order(spark, tmp_path):
    assert_same_rows(
        pages.extract_section_lists(
            spark, write_tables(tmp_path, district_pages=PAGES)
        ),
        [
            (f"{BASE_URL}/full", *FULL_LISTS),
            (f"{BASE_URL}/bare", *EMPTY_LISTS),
            (f"{BASE_URL}/no-title", *EMPTY_LISTS),
        ],
    )


def test_maps_subdistrict_cells_by_header(spark, tmp_path):
    assert_same_rows(
        pages.extract_subdistrict_rows(
            spark, write_tables(tmp_path, district_pages=PAGES)
        ),
        [(f"{BASE_URL}/full", *row) for row in FULL_SUBDISTRICTS],
    )


@pytest.mark.parametrize(
    "junk",
    [
        "<a " * 50_000,
        "<li>" * 2_000,
        "&#" + "9" * 5_000,
        "<!--",
        "<br><i></x>" * 200_000,
    ],
    ids=[
        "unended tags",
        "unclosed items",
        "endless entity",
        "unended comment",
        "stray end tags",
    ],
)
def test_trailing_malformed_html_does_not_affect_earlier_content(spark, junk):
    page_df = frame(
        spark, DISTRICT_PAGES, [("url", False, f"{MINIMAL_HTML}<h2>{junk}")]
    )
    assert collect_rows(parse_pages(page_df, *PART_EXTRACTORS), "title") == [
        ("เขตว่าง",)
    ]


def test_extracts_parts_from_stored_elements_without_python_udfs(spark, tmp_path):
    fetched_df = frame(spark, DISTRICT_PAGES, PAGES).filter(F.col("html").isNotNull())
    fetched_df.select(
        "url", parse_page_elements(F.col("html")).alias("page")
    ).write.parquet(f"{tmp_path}/p")
    part_columns = [
        extract(F.col("page")).alias(part) for part, extract in PART_EXTRACTORS.items()
    ]
    parts_df = spark.read.parquet(f"{tmp_path}/p").select("url", *part_columns)
    assert "Python" not in get_physical_plan(parts_df)
    assert (
        parts_df.sort("url").collect()
        == parse_pages(fetched_df, *PART_EXTRACTORS).sort("url").collect()
    )


def test_directory_job_follows_all_links_and_counts_skipped_links(spark, tmp_path):
    for _ in range(2):
        report = land_directory(frame(spark, DISTRICT_PAGES, PAGES), str(tmp_path))
    assert report == DirectoryReport(rows_written=7, links_skipped=3)
    full_page_fields = (
        f"{BASE_URL}/index",
        f"{BASE_URL}/full",
        *FULL_INFOBOX,
        *FULL_LISTS,
    )
    minimal_row = (
        f"{BASE_URL}/index",
        f"{BASE_URL}/bare",
        *MINIMAL_INFOBOX,
        *EMPTY_LISTS,
        *[None] * 6,
    )
    parquet_df = spark.read.parquet(f"{tmp_path}/parquet")
    assert_same_rows(
        parquet_df,
        [(*full_page_fields, *row) for row in FULL_SUBDISTRICTS] * 3 + [minimal_row],
    )
    csv_df = read_csv_multiline(spark, f"{tmp_path}/csv")
    assert_same_rows(
        csv_df.select(parse_printed_list(F.col("worship"))),
        parquet_df.select("worship"),
    )


def test_skipped_links_are_listed_with_their_reason(spark, tmp_path):
    skipped_df = pages.directory_skipped_links(
        spark, write_tables(tmp_path, district_pages=PAGES)
    )
    assert_same_rows(
        skipped_df,
        [
            (f"{BASE_URL}/index", "Absent", f"{BASE_URL}/absent", "dead"),
            (f"{BASE_URL}/index", "Failed", f"{BASE_URL}/failed", "dead"),
            (f"{BASE_URL}/index", "No title", f"{BASE_URL}/no-title", "untitled"),
        ],
    )


def test_sample_directory_matches_join_of_extracted_parts(spark, tables_dir):
    joined_df = (
        pages.extract_links(spark, tables_dir)
        .join(pages.extract_infobox(spark, tables_dir), "url")
        .join(pages.extract_section_lists(spark, tables_dir), "url")
        .join(pages.extract_subdistrict_rows(spark, tables_dir), "url", "left")
    )
    directory_df = pages.district_directory(spark, tables_dir)
    assert directory_df.count() > 100
    assert_same_rows(directory_df, joined_df.select(directory_df.columns))


def test_sample_lists_match_stdlib_parsers(spark, tables_dir):
    def parse_list(text):
        return ast.literal_eval(text.strip()) if text.strip().endswith("]") else None

    topics = "Place_of_worship Education_location Cultural_heritage Commercial_areas"
    columns = [
        f"District_{topic}" for topic in [*topics.split(), "Transportation", "Agency"]
    ]
    files = database(tables_dir).execute(
        "SELECT file_id, body FROM landed_files "
        "WHERE dataset = 'directory' AND status = 200 AND body IS NOT NULL"
    )
    expected = []
    for file_id, body in files.fetchall():
        for row_number, record in enumerate(csv.DictReader(io.StringIO(body)), 1):
            lists = [parse_list(record[column]) for column in columns]
            first_item = lists[0][0] if lists[0] else None
            expected.append(
                (
                    file_id,
                    row_number,
                    record["District_Thai_Name"] or None,
                    *lists,
                    first_item,
                )
            )
    assert_same_rows(pages.parse_directory_lists(spark, tables_dir), expected)
