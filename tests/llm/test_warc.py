import struct
from datetime import UTC, datetime

import duckdb
import pytest
import zstandard

from citydesk.llm import queries, queries_sql
from citydesk.llm.warc import WarcArchive, WarcSettings, resolve_revisits
from tests.llm.corpus import generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
SMALL_WARC_SETTINGS = WarcSettings(frame_bytes=2_000, bundle_bytes=3_000)

# The second page is crafted to mimic a WARC record boundary.
EDGE_CASE_PAGES = [
    (1, "https://example.com/ไทย x\r\nWARC-Type: revisit", "<p>\U0001f600\x00</p>"),
    (2, None, "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (3, "https://example.com/none", None),
    (4, "https://example.com/empty", ""),
    (5, "https://example.com/long", generate_text(0, 60_000)),
    *[
        (n, f"https://example.com/{n}", generate_text(n if n % 2 else "copy", 40))
        for n in range(10, 110)
    ],
]


def write_test_archive(spark, output_dir, rows, settings=SMALL_WARC_SETTINGS):
    archive = WarcArchive(spark, str(output_dir))
    archive.write(
        with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA)).coalesce(2),
        CAPTURED_AT,
        settings,
    )
    return archive


def test_report_matches_reference_sql(spark, tables_dir, tmp_path):
    sample_df = spark.read.parquet(f"{tables_dir}/pages.parquet")
    sample_df = sample_df.selectExpr("page_id + 1000", "url", "html")
    spark.createDataFrame(EDGE_CASE_PAGES, PAGES_SCHEMA).union(sample_df).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    connection = duckdb.connect()
    connection.read_parquet(f"{tmp_path}/pages.parquet/*.parquet").create_view("pages")
    expected = connection.sql(queries_sql.ARCHIVED_PAGES)
    report_df = queries.archived_pages(spark, str(tmp_path))
    assert report_df.columns == expected.columns
    assert sorted(map(tuple, report_df.collect())) == sorted(expected.fetchall())


def test_all_payloads_round_trip(spark, tmp_path, either_plan):
    rows = [
        *EDGE_CASE_PAGES,
        EDGE_CASE_PAGES[-2],
        EDGE_CASE_PAGES[5],
        (None, "u", "alone"),
        (None, "u", ""),
    ]
    records = resolve_revisits(
        write_test_archive(spark, tmp_path / "a b%", rows).read(), "payload"
    ).collect()
    assert sorted(
        (str(row.page_id), bytes(row.payload).decode()) for row in records
    ) == sorted((str(page_id), html or "") for page_id, _, html in rows)
    revisits = {
        row.page_id: row.refers_to for row in records if row.record_type == "revisit"
    }
    assert revisits == {None: 4, 3: 4} | {n: 108 for n in range(10, 108, 2)}


def test_bundles_are_valid_zstandard_with_seek_table(spark, tmp_path):
    index = write_test_archive(spark, tmp_path, EDGE_CASE_PAGES).index().collect()
    assert (
        len({entry.bundle for entry in index}) > 2
        and max(entry.frame for entry in index) > 1
    )
    for entry in index:
        content = (tmp_path / "bundles" / entry.bundle).read_bytes()
        num_frames, _, magic = struct.unpack("<IBI", content[-9:])
        frame_sizes = list(struct.iter_unpack("<II", content[-9 - 8 * num_frames : -9]))
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(content, read_across_frames=True)
            .read()
        )
        assert magic == 0x8F92EAB1 and len(decompressed) == sum(
            raw_size for _, raw_size in frame_sizes
        )
        record = decompressed[
            sum(raw_size for _, raw_size in frame_sizes[: entry.frame]) + entry.offset :
        ]
        header_lines = record.partition(b"\r\n\r\n")[0].decode().split("\r\n")
        assert header_lines[0] == "WARC/1.1"
        assert {
            f"WARC-Record-ID: <{entry.record_id}>",
            "WARC-Date: 2024-05-06T07:08:09Z",
        } <= {*header_lines}


def test_fetch_reads_only_frame_containing_record(spark, tmp_path):
    archive = write_test_archive(spark, tmp_path, EDGE_CASE_PAGES)
    candidates_df = archive.index().filter(
        "frame > 0 and offset > 0 and page_id % 2 = 1"
    )
    target_df = candidates_df.orderBy("page_id").limit(1)
    # Corrupt the first frame of each bundle and simulate an orphan file from a failed task.
    for bundle in (tmp_path / "bundles").iterdir():
        bundle.write_bytes(bytes(20) + bundle.read_bytes()[20:])
    (tmp_path / "bundles" / "leftover.warc.zst").write_bytes(b"cut off")
    [record] = archive.fetch(target_df).collect()
    assert bytes(record.payload).decode() == generate_text(record.page_id, 40)
    with pytest.raises(Exception, match="ZstdError"):
        archive.read().collect()


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    records_df = write_test_archive(
        spark, tmp_path, EDGE_CASE_PAGES, WarcSettings(min_revisit_bytes=1)
    ).read()
    assert (
        records_df.filter("record_type = 'revisit'").agg({"page_id": "min"}).first()[0]
        == 10
    )


def test_empty_archive_is_readable_and_not_overwritten(spark, tmp_path):
    assert write_test_archive(spark, tmp_path, []).read().collect() == []
    with pytest.raises(Exception, match="already exists"):
        write_test_archive(spark, tmp_path, EDGE_CASE_PAGES)
