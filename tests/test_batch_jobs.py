"""Tests for batch job rules, reports, idempotency and failure recovery.

All rows and files, including the malformed ones, are synthetic test data.
"""

import csv
import io
import json

import pytest
from pyspark.sql import functions as F

from citydesk.jobs import batch_load, complaint_store, export, open_data
from citydesk.jobs.feed import FeedArchive
from citydesk.jobs.snapshots import ExportSnapshots
from citydesk.plans.downloads import (
    audit_csv_records,
    infer_csv_types,
    snapshot_changes,
)
from citydesk.schemas import COMPLAINT_EXPORT, COMPLAINT_STORE, LANDED_FILES
from citydesk.sources import filesystem
from tests.support import (
    NAN,
    Stopped,
    assert_same_rows,
    at,
    complaint,
    make_download_row,
    make_export_row,
    frame,
    collect_rows,
    inject_failure,
    collect_sorted_values,
    write_parquet_file,
    write_tables,
)


def make_export_csv(*rows):
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, COMPLAINT_EXPORT.names, lineterminator="\n")
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def test_clean_export_indexes_categories_before_dropping_incomplete_rows(
    spark, tmp_path
):
    rows = [
        make_export_row("kept", type="{c,b,c}", comment="", coords="NaN,1"),
        make_export_row("incomplete", type="{a}", comment=None),
        make_export_row("open", type="{A}", state="เสร็จสิ้น "),
        make_export_row("no photo", type="{B}", photo_after=None),
        make_export_row("no category", type="{}"),
    ]
    report = export.clean_export(
        frame(spark, COMPLAINT_EXPORT, rows),
        f"{tmp_path}/cleaned",
        f"{tmp_path}/vocabulary",
    )
    assert report == export.CleanReport(2, 1, vocabulary_size=3)
    cleaned_df = spark.read.parquet(f"{tmp_path}/cleaned")
    assert collect_rows(cleaned_df, "ticket_id", "categories_idx") == [
        ("kept", [2.0, 1.0, 2.0])
    ]
    assert all(field.metadata["description"] for field in cleaned_df.schema)


@pytest.fixture
def table(spark, tmp_path):
    table = complaint_store.complaint_table(spark, f"{tmp_path}/store")
    table.append(frame(spark, COMPLAINT_STORE, [complaint("old"), complaint("older")]))
    return table


def test_append_quarantines_invalid_and_conflicting_rows(spark, tmp_path, table):
    rows = [
        *[complaint("twice", latitude=NAN, image_after=None)] * 2,
        complaint("OLD"),
        complaint("old", complaint="changed"),
        complaint("x" * 21),
        complaint(None),
        complaint("rescued"),
        complaint("rescued", subdistrict="ก" * 129),
        complaint("🙏" * 20, district="ก" * 128),
        complaint("wordy", categories=["a", "b" * 129]),
        complaint("torn", image_after=None),
        complaint("torn", image_after=""),
    ]
    batch_df = frame(spark, COMPLAINT_STORE, rows)
    rejects_path = f"{tmp_path}/rejected"
    assert (
        complaint_store.append_new_tickets(table, batch_df, rejects_path).rows_written
        == 4
    )
    assert (
        complaint_store.append_new_tickets(table, batch_df, rejects_path).rows_written
        == 0
    )
    expected_ids = ["OLD", "old", "older", "rescued", "twice", "🙏" * 20]
    assert_same_rows(
        table.read().select("ticket_id", "complaint"),
        [(t, "a hole") for t in expected_ids],
    )
    assert_same_rows(
        spark.read.parquet(rejects_path).select("ticket_id", "reason"),
        [
            ("x" * 21, "id_too_long"),
            (None, "missing_value"),
            ("rescued", "area_too_long"),
            ("wordy", "category_too_long"),
            *[("torn", "conflicting_rows")] * 2,
        ],
    )


def test_strict_append_is_atomic(spark, tmp_path, table):
    batch_df = frame(
        spark, COMPLAINT_STORE, [complaint("new"), complaint("old"), complaint("old")]
    )
    violations_path = f"{tmp_path}/violations"
    with pytest.raises(complaint_store.AppendRejectedError):
        complaint_store.append_strict(table, batch_df, violations_path)
    assert collect_sorted_values(table.read(), "ticket_id") == ["old", "older"]
    assert_same_rows(
        spark.read.parquet(violations_path),
        [("old", "repeated_key", 2), ("old", "already_stored", 2)],
    )
    complaint_store.append_strict(
        table, batch_df.filter("ticket_id = 'new'"), violations_path
    )
    assert collect_sorted_values(table.read(), "ticket_id") == ["new", "old", "older"]


def test_merge_upserts_only_strictly_newer_non_conflicting_rows(spark, tmp_path, table):
    rows = [
        complaint("old", timestamp=at(1), complaint="superseded"),
        complaint("old", timestamp=at(1), complaint="superseded too"),
        *[complaint("old", timestamp=at(2), complaint="reopened")] * 2,
        complaint("older", complaint="same time"),
        complaint("new"),
        complaint("tied", timestamp=at(1), complaint="earlier"),
        complaint("tied", timestamp=at(2), complaint="one"),
        complaint("tied", timestamp=at(2), complaint="other"),
    ]
    batch_df = frame(spark, COMPLAINT_STORE, rows)
    rejects_path = f"{tmp_path}/rejected"
    complaint_store.merge_tickets(table, batch_df, rejects_path)
    merged_df = table.with_column(complaint_store.ACTION).read()
    assert_same_rows(
        merged_df.select("ticket_id", "complaint", "action"),
        [
            ("old", "reopened", "updated"),
            ("older", "a hole", None),
            ("new", "a hole", "inserted"),
        ],
    )
    assert collect_sorted_values(spark.read.parquet(rejects_path), "complaint") == [
        "one",
        "other",
    ]
    complaint_store.merge_tickets(table, batch_df, rejects_path)
    assert_same_rows(table.read(), merged_df.drop("action"))


def test_interrupted_writes_leave_table_unchanged(spark, table):
    batch_df = frame(spark, COMPLAINT_STORE, [complaint("new")])
    with inject_failure(filesystem, "rename"), pytest.raises(Stopped):
        table.append_new(batch_df)
    with inject_failure(filesystem, "write_note"), pytest.raises(Stopped):
        table.replace(batch_df)
    assert collect_sorted_values(table.read(), "ticket_id") == ["old", "older"]
    table.append_new(batch_df)
    assert collect_sorted_values(table.read(), "ticket_id") == ["new", "old", "older"]


def test_compacted_table_preserves_rows_but_rejects_streaming_reads(table):
    assert table.compact() == 2
    assert collect_sorted_values(table.read(), "ticket_id") == ["old", "older"]
    with pytest.raises(ValueError, match="was replaced"):
        table.read_stream()


def test_reindex_is_idempotent(spark, tmp_path, table):
    table.append(
        frame(spark, COMPLAINT_STORE, [complaint("new", categories=["drain"])])
    )
    for expected_ids in (["old", "older"], []):
        complaint_store.reindex(table.read(), table, f"{tmp_path}/vocabulary")
        reindexed_df = table.with_column(complaint_store.CHANGED).read()
        assert (
            collect_sorted_values(reindexed_df.filter("changed"), "ticket_id")
            == expected_ids
        )


def test_snapshot_storage_is_idempotent_and_order_independent(spark, tmp_path):
    older_rows = [
        make_download_row(1, "ก"),
        make_download_row(2, "ก"),
        make_download_row(3, ""),
    ]
    newer_rows = [
        make_download_row(4, "a", hour=1),
        make_download_row(5, "busy", hour=2, status=503),
    ]
    snapshots = ExportSnapshots(spark, str(tmp_path))
    batches = [
        frame(spark, LANDED_FILES, rows)
        for rows in (newer_rows, older_rows, older_rows + newer_rows)
    ]
    assert [snapshots.store(batch_df) for batch_df in batches] == [1, 3, 0]
    with inject_failure(filesystem, "rename"), pytest.raises(Stopped):
        snapshots.store(
            frame(spark, LANDED_FILES, [make_download_row(6, "half", hour=3)])
        )
    summary_df = snapshots.summary()
    assert_same_rows(
        summary_df.drop("snapshot"), [(at(0), 3, 6, False), (at(1), 1, 1, True)]
    )
    assert collect_sorted_values(snapshots.read("20240101T000000.000000Z"), "body") == [
        "",
        "ก",
        "ก",
    ]


def test_batch_load_resumes_after_failure_and_loads_new_snapshots(spark, tmp_path):
    def run_load():
        return batch_load.load_latest_export(
            spark, f"{tmp_path}/downloads", f"{tmp_path}/work", f"{tmp_path}/store"
        )

    first_csv = make_export_csv(
        make_export_row("a"),
        make_export_row("b", state="open"),
        make_export_row("x" * 21),
    )
    outdated_csv = make_export_csv(make_export_row("gone"))
    downloads = [
        make_download_row(1, outdated_csv, hour=-1),
        make_download_row(2, first_csv + "cut,off"),
    ]
    write_parquet_file(tmp_path / "downloads/1.parquet", LANDED_FILES, downloads)
    with inject_failure(export, "clean_export"), pytest.raises(Stopped):
        run_load()
    with inject_failure(export, "land_export"):
        assert run_load() == batch_load.BatchLoadReport(
            "20240101T000000.000000Z", 1, 3, 2, 1, 1
        )
        assert run_load().rows_stored == 0

    second_csv = make_export_csv(make_export_row("a"), make_export_row("b"))
    write_parquet_file(
        tmp_path / "downloads/2.parquet",
        LANDED_FILES,
        [make_download_row(3, second_csv, hour=1)],
    )
    assert run_load().rows_stored == 1
    stored_df = complaint_store.complaint_table(spark, f"{tmp_path}/store").read()
    assert collect_sorted_values(stored_df, "ticket_id") == ["a", "b"]


def test_backfill_loads_each_snapshot_once_in_order(spark, tmp_path):
    def write_snapshot(day, *rows):
        snapshot_dir = tmp_path / f"files/snapshot=2024-01-0{day}"
        snapshot_dir.mkdir(parents=True)
        (snapshot_dir / "export.csv").write_text(make_export_csv(*rows), "utf-8")

    def run_backfill():
        reports = batch_load.backfill_snapshots(
            spark, f"{tmp_path}/files", f"{tmp_path}/store"
        )
        return [
            (report.snapshot, report.rows_landed, report.rows_stored)
            for report in reports
        ]

    write_snapshot(
        2,
        make_export_row("a", comment="later"),
        make_export_row("b"),
        make_export_row("c", type="{drain}"),
    )
    write_snapshot(
        1,
        make_export_row("a"),
        make_export_row("b"),
        make_export_row("b", comment="conflicting"),
    )
    with inject_failure(export, "clean_export", call=2), pytest.raises(Stopped):
        run_backfill()
    with inject_failure(export, "land_export"):
        assert run_backfill() == [("2024-01-02", 3, 2)]
        assert run_backfill() == []
    write_snapshot(3, make_export_row("c"))
    assert run_backfill() == [("2024-01-03", 1, 0)]
    table = complaint_store.complaint_table(spark, f"{tmp_path}/store")
    stored_df = table.with_column(batch_load.SNAPSHOT_TS).read()
    assert_same_rows(
        stored_df.select("ticket_id", "complaint", "categories_idx", "snapshot_ts"),
        [
            ("a", "a hole", [0.0], at(0)),
            ("b", "a hole", [1.0], at(24)),
            ("c", "a hole", [0.0], at(24)),
        ],
    )


def test_snapshot_diff_ignores_duplicates_and_detects_swapped_column_values(
    spark, tmp_path
):
    older_csv = make_export_csv(
        make_export_row("same"),
        make_export_row("moved", photo="x", photo_after=None),
        make_export_row("gone"),
    )
    newer_csv = make_export_csv(
        *[make_export_row("same")] * 2,
        make_export_row("moved", photo=None, photo_after="x"),
        make_export_row("new", state=None),
        make_export_row(None),
    )
    input_dir = write_tables(
        tmp_path,
        landed_files=[
            make_download_row(1, older_csv),
            make_download_row(2, newer_csv, hour=1),
        ],
    )
    assert_same_rows(
        snapshot_changes(spark, input_dir),
        [
            ("moved", "changed", True, True),
            ("gone", "removed", True, None),
            ("new", "added", None, False),
        ],
    )


def test_malformed_records_are_audited_but_excluded_from_type_inference(
    spark, tmp_path
):
    body = (
        'n,x,day,none\n1,1,2024-01-01,\nshort\n\n-2,.5,2024-02-29,""\n"a\nb",,,,long\n'
    )
    downloads = [
        make_download_row(1, body),
        make_download_row(2, "", hour=1),
        make_download_row(3, body, "green"),
    ]
    downloads += [
        make_download_row(4, "day\n2024-02-30\n", "waste"),
        make_download_row(5, "bare\n", "waste"),
    ]
    input_dir = write_tables(tmp_path, landed_files=downloads)
    assert_same_rows(
        audit_csv_records(spark, input_dir), [(at(0), 4, 2, 1, 1, 0), (at(1), *[0] * 5)]
    )
    assert_same_rows(
        infer_csv_types(spark, input_dir),
        [
            ("green", "n", "integer", 2),
            ("green", "x", "double", 2),
            ("green", "day", "date", 2),
            ("green", "none", "string", 0),
            ("waste", "day", "string", 1),
            ("waste", "bare", "string", 0),
        ],
    )


def test_feed_archive_stores_each_accepted_poll_once(spark, tmp_path):
    latest_body = json.dumps(
        {"features": [{"name": "ก"}]}, indent=1, ensure_ascii=False
    )
    polls_by_id = {
        1: ("{}", 0),
        2: ("{}", 1),
        3: (latest_body, 1),
        4: (latest_body[:-1], 2),
        5: (None, 3),
    }
    polls_df = frame(
        spark,
        LANDED_FILES,
        [
            make_download_row(n, body, "feed", hour)
            for n, (body, hour) in polls_by_id.items()
        ],
    )
    archive = FeedArchive(spark, str(tmp_path))
    assert archive.latest() is None
    assert archive.ingest(polls_df.filter(F.col("file_id") == 1)) == 1
    with inject_failure(filesystem, "rename"), pytest.raises(Stopped):
        archive.ingest(polls_df)
    assert [archive.ingest(polls_df), archive.ingest(polls_df)] == [2, 0]
    assert collect_sorted_values(archive.polls().filter("accepted"), "file_id") == [
        1,
        2,
        3,
    ]
    assert collect_sorted_values(
        spark.read.json(f"{tmp_path}/payloads"), "file_id"
    ) == [1, 2, 3]
    assert archive.latest() == latest_body


def test_as_of_fetch_falls_back_to_last_accepted_poll(spark, tmp_path, either_plan):
    polls_by_id = {
        1: (" {}\n", 0),
        3: ('{"a":"\\u0e01"}', 0.5),
        2: ("{}", 0.5),
        4: ("{", 2),
        5: ("{}", 99),
    }
    archive = FeedArchive(spark, str(tmp_path))
    assert collect_rows(archive.fetch([at()])) == [(at(), None, None, None)]
    for file_id, (body, hour) in polls_by_id.items():
        archive.ingest(
            frame(spark, LANDED_FILES, [make_download_row(file_id, body, "feed", hour)])
        )
    expected_id_by_hour = {0: 1, 0.499999: 1, 0.5: 3, 2: 3, 98: 3, 99: 5}
    assert_same_rows(
        archive.fetch([at(hour) for hour in (-1, 2, *expected_id_by_hour)]),
        [(at(-1), None, None, None)]
        + [
            (at(hour), n, at(polls_by_id[n][1]), polls_by_id[n][0])
            for hour, n in expected_id_by_hour.items()
        ],
    )


def test_traffic_load_skips_invalid_files_and_lands_remaining_months(spark, tmp_path):
    unrelated_csv = ",".join(f"word {i}" for i in range(2_500))
    downloads = [
        make_download_row(1, unrelated_csv, "traffic"),
        make_download_row(2, "cars,vans\n7,8\n", "traffic"),
    ]
    downloads.append(make_download_row(3, None, "traffic"))
    report = open_data.land_monthly_traffic(
        frame(spark, LANDED_FILES, downloads), str(tmp_path)
    )
    assert report == open_data.TrafficReport(
        files_loaded=1, downloads_skipped=2, rows_written=1
    )
    assert spark.read.parquet(f"{tmp_path}/parquet").columns[-2:] == ["note", "vans"]
    skipped_df = spark.read.parquet(f"{tmp_path}/skipped").select("file_id", "reason")
    assert_same_rows(skipped_df, [(1, open_data.UNRELATED), (3, open_data.FAILED)])


def test_traffic_union_keeps_unknown_columns_and_drops_row_number(spark, tmp_path):
    downloads = [
        make_download_row(1, "No,cars\n1,-\n", "traffic"),
        make_download_row(2, "Cars,vans\n7,8\n", "traffic"),
    ]
    open_data.land_monthly_traffic(frame(spark, LANDED_FILES, downloads), str(tmp_path))
    landed_df = spark.read.parquet(f"{tmp_path}/parquet")
    assert landed_df.columns == [*open_data.MONTHLY_TRAFFIC.names, "Cars_7", "vans"]
    assert_same_rows(
        landed_df.select("cars", "Cars_7", "vans"),
        [("-", None, None), (None, "7", "8")],
    )


def test_no_traffic_table_is_written_if_every_download_failed(spark, tmp_path):
    failed_downloads = [
        make_download_row(1, "missing", "traffic", status=404),
        make_download_row(2, None, "traffic", 0, None),
    ]
    report = open_data.land_monthly_traffic(
        frame(spark, LANDED_FILES, failed_downloads), f"{tmp_path}/out"
    )
    assert report == open_data.TrafficReport(
        files_loaded=0, downloads_skipped=2, rows_written=0
    )
    assert not (tmp_path / "out").exists()
