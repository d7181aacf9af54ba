"""Tests for incremental jobs with late, duplicate and multi-batch input, and failure recovery."""

import itertools
import json
import os
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from citydesk import settings
from citydesk.jobs.complaint_store import complaint_table
from citydesk.models.classifier import Classifier
from citydesk.models.terms import TermModel
from citydesk.operators.spatial import AreaIndex
from citydesk.operators.vocabulary import Vocabulary
from citydesk.plans import shared_sql, streams, streams_sql
from citydesk.plans.inputs import load_area_index
from citydesk.schemas import (
    BOUNDARIES,
    LANDED_FILES,
    LOCATED_QUEUE,
    MODEL_TERMS,
    SUBMISSIONS,
    UNTAGGED_QUEUE,
)
from citydesk.sources.batches import BatchArchive, UpsertTable
from citydesk.sources.files import stream_parquet
from citydesk.sources.keyed_table import KeyedTable
from citydesk.sources.tables import stream_table, table_path
from citydesk.streaming import live_tables, queues, runner
from tests.support import (
    NAN,
    assert_same_rows,
    at,
    box,
    complaint,
    database,
    make_download_row,
    evaluate_column_function,
    frame,
    polygon,
    collect_rows,
    inject_failure,
    collect_sorted_values,
    write_parquet_file,
)

VALID_POSTS_SQL = """(
    SELECT DISTINCT submission_id, complaint, submitted_at, image, image_after, latitude, longitude
    FROM submissions WHERE COLUMNS(* EXCLUDE (image_after)) IS NOT NULL
)"""


class Inbox:
    """A streaming source directory that tests write Parquet files to."""

    def __init__(self, spark, folder, schema):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.numbers = itertools.count()

    def deliver(self, *rows):
        write_parquet_file(
            self.folder / f"{next(self.numbers)}.parquet", self.schema, rows
        )

    def stream(self):
        return stream_parquet(self.spark, str(self.folder), self.schema)


def make_post(submission_id, text="a hole", hour=0, longitude=0.5):
    return submission_id, at(hour), text, "before.jpg", None, 0.5, longitude


@pytest.fixture(scope="module")
def index(spark):
    return AreaIndex(
        frame(spark, BOUNDARIES, [(0, "Hill", "North", polygon(box(0, 0, 1, 1)))])
    )


@pytest.fixture(scope="module")
def classifier(spark):
    terms_df = frame(spark, MODEL_TERMS, [(0, "", -1.0), (0, "hole", 1.0)])
    return Classifier(TermModel(terms_df), Vocabulary.of(spark, ["road"]))


def assert_valid_ticket_ids(ids):
    assert len(set(ids)) == len(ids)
    assert all(re.fullmatch("[a-zA-Z0-9]{18}", ticket_id) for ticket_id in ids)


def test_ticket_ids_are_valid_for_any_submission_id(spark):
    submission_ids = [0, 1, -1, 36, 2**63 - 1, -(2**63)]
    assert_valid_ticket_ids(
        evaluate_column_function(spark, queues.ticket_id_for, submission_ids, "bigint")
    )


def test_intake_queues_distinct_valid_sample_posts(spark, tables_dir):
    queue_df = streams.stream_intake(spark, tables_dir)
    assert_valid_ticket_ids(collect_sorted_values(queue_df, "ticket_id"))
    assert_same_rows(
        queue_df.drop("ticket_id"),
        database(tables_dir).execute(VALID_POSTS_SQL).fetchall(),
    )


def test_sample_posts_are_written_to_store(spark, tables_dir):
    expected = database(tables_dir).execute(f"""
        WITH posts AS {VALID_POSTS_SQL}
        SELECT posts.*, e_district, e_subdistrict, predicted, predicted_idx FROM posts
        JOIN {shared_sql.locate_points("posts")} USING (longitude, latitude)
        JOIN {shared_sql.score_texts("posts")} USING (complaint)
    """)
    stored_df = streams.submissions_to_store(spark, tables_dir)
    assert_valid_ticket_ids(collect_sorted_values(stored_df, "ticket_id"))
    assert_same_rows(stored_df.drop("ticket_id"), expected.fetchall())


@pytest.mark.parametrize("stopped_stage", [1, 2, 3])
def test_posts_are_stored_exactly_once_after_failure_at_any_stage(
    spark, tmp_path, index, classifier, stopped_stage
):
    inbox = Inbox(spark, tmp_path / "inbox", SUBMISSIONS)
    store = complaint_table(spark, f"{tmp_path}/store")

    def run_pipeline():
        return queues.process_submissions(
            inbox.stream(), index, classifier, store, str(tmp_path)
        )

    inbox.deliver(
        make_post(1),
        make_post(1),
        make_post(2, ""),
        make_post(3, None),
        make_post(4, longitude=NAN),
    )
    # Fail after the stage writes its output but before it commits the checkpoint.
    with inject_failure(runner, "reported", call=stopped_stage), pytest.raises(
        Exception, match="Stopped"
    ):
        run_pipeline()
    inbox.deliver(make_post(1), make_post(5), make_post(6, hour=-10_000))
    run_pipeline()
    assert run_pipeline() == queues.SubmissionsReport([], [], [])
    assert_valid_ticket_ids(collect_sorted_values(store.read(), "ticket_id"))
    assert_same_rows(
        store.read().select("timestamp", "subdistrict", "categories"),
        [
            *[(at(), "Hill", ["road"])] * 2,
            (at(), "Hill", []),
            (at(-10_000), "Hill", ["road"]),
        ],
    )
    assert collect_sorted_values(
        spark.read.parquet(f"{tmp_path}/intake/set_aside"), "submission_id"
    ) == [3]


def test_drain_processes_only_new_records(spark, tmp_path):
    inbox = Inbox(spark, tmp_path / "inbox", UNTAGGED_QUEUE)
    inbox.deliver(complaint("a"), complaint("b"))
    assert queues.drain(inbox.stream(), str(tmp_path)) == [queues.DrainReport(0, 2)]
    assert queues.drain(inbox.stream(), str(tmp_path)) == []
    inbox.deliver(complaint("c", timestamp=at(-10_000)))
    with inject_failure(runner, "reported"), pytest.raises(Exception, match="Stopped"):
        queues.drain(inbox.stream(), str(tmp_path))
    inbox.deliver(complaint("d"))
    queues.drain(inbox.stream(), str(tmp_path))
    archive_df = queues.get_batch_archive(spark, str(tmp_path), UNTAGGED_QUEUE).read()
    archived_rows = sorted(collect_rows(archive_df, "ticket_id", "batch_id"))
    assert archived_rows == [("a", 0), ("b", 0), ("c", 1), ("d", 2)]


def test_drain_processes_late_file_with_old_modification_time(spark, tmp_path):
    inbox = Inbox(spark, tmp_path / "inbox", UNTAGGED_QUEUE)
    inbox.deliver(complaint("a"))
    queues.drain(inbox.stream(), str(tmp_path))
    inbox.deliver(complaint("b"))
    os.utime(inbox.folder / "1.parquet", (0, 0))
    assert queues.drain(inbox.stream(), str(tmp_path)) == [queues.DrainReport(1, 1)]


def test_empty_and_unmatched_batches_preserve_schema_and_report_zero_match_rate(
    spark, tmp_path, index
):
    inbox = Inbox(spark, tmp_path / "inbox", UNTAGGED_QUEUE)
    located_table = KeyedTable(spark, f"{tmp_path}/located", LOCATED_QUEUE)
    for batch_id, rows in enumerate([[], [complaint(latitude=5.0)]]):
        inbox.deliver(*rows)
        reports = queues.geotag(inbox.stream(), index, located_table, str(tmp_path))
        assert reports == [queues.GeotagReport(batch_id, len(rows), 0, 0.0)]
    assert located_table.read().columns == LOCATED_QUEUE.names
    assert located_table.read().count() == located_table.next_load() == 0


def test_deduplicates_tickets_within_a_batch(spark, tmp_path, index, classifier):
    inbox = Inbox(spark, tmp_path / "inbox", LOCATED_QUEUE)
    inbox.deliver(complaint("a"), complaint("b", timestamp=at(1)))
    inbox.deliver(complaint("a"), complaint("b"))
    located_table = KeyedTable(spark, f"{tmp_path}/located", LOCATED_QUEUE)
    store = complaint_table(spark, f"{tmp_path}/store")
    queues.geotag(
        inbox.stream().select(UNTAGGED_QUEUE.names),
        index,
        located_table,
        f"{tmp_path}/geotag",
    )
    queues.classify(inbox.stream(), classifier, store, f"{tmp_path}/classify")
    for table in (located_table, store):
        assert_same_rows(
            table.read().select("ticket_id", "timestamp"), [("a", at()), ("b", at())]
        )


def test_oversized_label_is_dropped_but_its_index_is_kept(spark, tmp_path, classifier):
    inbox = Inbox(spark, tmp_path / "inbox", LOCATED_QUEUE)
    inbox.deliver(complaint())
    store = complaint_table(spark, f"{tmp_path}/store")
    long_label_classifier = Classifier(
        classifier.model, Vocabulary.of(spark, ["ก" * 129])
    )
    queues.classify(inbox.stream(), long_label_classifier, store, str(tmp_path))
    assert collect_rows(store.read(), "categories", "categories_idx") == [([], [0.0])]


def test_upsert_table_compacts_history_and_is_idempotent_on_replay(spark, tmp_path):
    change_log = BatchArchive(
        spark, str(tmp_path), frame(spark, "key string, n int", []).schema
    )
    table = UpsertTable(change_log, ("key",), fold_every=2)
    expected = {}
    for batch_id, key in enumerate(["a", None, "b", "a", None, "c"]):
        for _ in range(2):
            table.upsert(batch_id, frame(spark, change_log.schema, [(key, batch_id)]))
        expected[key] = batch_id
        assert_same_rows(table.read(), list(expected.items()))
        assert (
            len({Path(file_path).parent for file_path in table.read().inputFiles()})
            <= 2
        )


@pytest.mark.parametrize(
    "kind, source, statement",
    [
        (
            live_tables.DailyDistrictCounts,
            "untagged_queue",
            "STREAM_DAILY_DISTRICT_COUNTS",
        ),
        (live_tables.TopCategories, "complaint_store", "STREAM_TOP_CATEGORIES"),
        (live_tables.FeedTicketStates, "landed_files", "STREAM_FEED_TICKET_STATE"),
        (live_tables.ExportTicketStates, "landed_files", "STREAM_MERGE_SNAPSHOTS"),
    ],
)
def test_live_tables_are_unaffected_by_arrival_order_batching_and_replays(
    spark, tmp_path, tables_dir, configure, kind, source, statement
):
    configure({settings.MAX_BATCH_BYTES.key: "1"})
    live_table = kind(spark, f"{tmp_path}/work")
    extra_args = (
        [load_area_index(spark, tables_dir)]
        if kind is live_tables.DailyDistrictCounts
        else []
    )
    source_table = pq.read_table(table_path(tables_dir, source))
    input_dir = Path(table_path(tmp_path, source))
    input_dir.mkdir()

    def write_parts_and_update(*parts):
        for part in parts:
            pq.write_table(
                source_table.take(list(range(part, len(source_table), 3))),
                input_dir / f"{part}.parquet",
            )
        return live_table.update(stream_table(spark, tmp_path, source), *extra_args)

    write_parts_and_update(2)
    with inject_failure(runner, "reported"), pytest.raises(Exception, match="Stopped"):
        write_parts_and_update(1, 0)
    assert [report.batch_id for report in write_parts_and_update()] == [1, 2]
    expected = database(tables_dir).execute(getattr(streams_sql, statement)).fetchall()
    assert_same_rows(live_table.read(), expected)


def test_stale_poll_does_not_overwrite_newer_state(spark, tmp_path):
    def make_poll_row(file_id, *updates):
        features = [
            {
                "properties": {
                    "ticket_id": "a",
                    "state": state,
                    "last_activity": last_activity,
                }
            }
            for state, last_activity in updates
        ]
        return make_download_row(
            file_id, json.dumps({"features": [5, *features]}), "feed", file_id
        )

    inbox = Inbox(spark, tmp_path / "inbox", LANDED_FILES)
    states = live_tables.FeedTicketStates(spark, f"{tmp_path}/work")
    latest_timestamp = "2024-01-01 09:00:00+07"
    inbox.deliver(
        make_poll_row(1, ("tied", latest_timestamp), ("done", latest_timestamp))
    )
    states.update(inbox.stream())
    inbox.deliver(
        make_poll_row(2, ("stale", "2024-01-01 15:00:00+07:00"), ("undated", "unknown"))
    )
    states.update(inbox.stream())
    assert collect_rows(states.read()) == [("a", "done", at(9), at(1), at(2), 4)]


def test_empty_snapshot_marks_all_tickets_withdrawn(spark, tmp_path):
    inbox = Inbox(spark, tmp_path / "inbox", LANDED_FILES)
    states = live_tables.ExportTicketStates(spark, f"{tmp_path}/work")
    inbox.deliver(
        make_download_row(1, "ticket_id,state\na,open\na,\n"),
        make_download_row(2, "", hour=1),
    )
    states.update(inbox.stream())
    assert collect_rows(states.read()) == [("a", "open", None, at(0), at(0), True)]
