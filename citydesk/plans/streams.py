"""Incremental jobs that each stream an input table until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession

from citydesk.jobs.complaint_store import complaint_table
from citydesk.jobs.concurrency import run_concurrently
from citydesk.plans.inputs import load_area_index, load_supplied_classifier
from citydesk.schemas import (
    COMPLAINT_STORE,
    LOCATED_QUEUE,
    UNTAGGED_QUEUE,
    with_submission_id,
)
from citydesk.sources.keyed_table import KeyedTable
from citydesk.sources.tables import stream_table
from citydesk.streaming import live_tables, queues
from citydesk.workspace import make_unique_path


def stream_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the deduplicated queue of complete form submissions, with ticket IDs assigned."""
    work_dir = make_unique_path(spark, "intake")
    queue = KeyedTable(
        spark, f"{work_dir}/untagged", with_submission_id(UNTAGGED_QUEUE)
    )
    queues.intake(stream_table(spark, tables_dir, "submissions"), queue, work_dir)
    return queue.read()


def stream_geotag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the queue of complaints matched to a district and subdistrict in the boundary map."""
    work_dir = make_unique_path(spark, "geotag")
    located_queue = KeyedTable(spark, f"{work_dir}/located", LOCATED_QUEUE)
    untagged_stream = stream_table(spark, tables_dir, "untagged_queue")
    queues.geotag(
        untagged_stream, load_area_index(spark, tables_dir), located_queue, work_dir
    )
    return located_queue.read()


def stream_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify geotagged complaints with the supplied model and return a new complaint table."""
    work_dir = make_unique_path(spark, "classify")
    store = complaint_table(spark, f"{work_dir}/store")
    located_stream = stream_table(spark, tables_dir, "complaint_store").select(
        LOCATED_QUEUE.names
    )
    queues.classify(
        located_stream, load_supplied_classifier(spark, tables_dir), store, work_dir
    )
    return store.read()


def submissions_to_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest, geotag and classify form submissions, and return a new complaint table."""
    work_dir = make_unique_path(spark, "submissions")
    store = complaint_table(
        spark, f"{work_dir}/store", with_submission_id(COMPLAINT_STORE)
    )
    area_index, classifier = run_concurrently(
        spark,
        lambda: load_area_index(spark, tables_dir),
        lambda: load_supplied_classifier(spark, tables_dir),
    )
    submissions_stream = stream_table(spark, tables_dir, "submissions")
    queues.process_submissions(
        submissions_stream, area_index, classifier, store, work_dir
    )
    return store.read()


def stream_daily_district_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return running counts of queued complaints per day and district, including late arrivals."""
    counts = live_tables.DailyDistrictCounts(
        spark, make_unique_path(spark, "daily-counts")
    )
    counts.update(
        stream_table(spark, tables_dir, "untagged_queue"),
        load_area_index(spark, tables_dir),
    )
    return counts.read()


def stream_top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top three categories per subdistrict, updated as complaints are stored."""
    ranking = live_tables.TopCategories(
        spark, make_unique_path(spark, "leading-categories")
    )
    ranking.update(stream_table(spark, tables_dir, "complaint_store"))
    return ranking.read()


def stream_feed_ticket_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge overlapping polls of the live feed into one current row per ticket."""
    states = live_tables.FeedTicketStates(spark, make_unique_path(spark, "feed-states"))
    states.update(stream_table(spark, tables_dir, "landed_files"))
    return states.read()


def stream_merge_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incrementally merge export snapshots into the latest known state of each ticket."""
    states = live_tables.ExportTicketStates(
        spark, make_unique_path(spark, "export-states")
    )
    states.update(stream_table(spark, tables_dir, "landed_files"))
    return states.read()
