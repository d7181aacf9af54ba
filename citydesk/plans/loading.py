"""Queries that load the export into the keyed complaint table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citydesk.jobs import complaint_store
from citydesk.jobs.batch_load import load_latest_export
from citydesk.jobs.concurrency import run_concurrently
from citydesk.jobs.reporting import log
from citydesk.plans.dashboard import area_activity
from citydesk.plans.export import clean_complaints
from citydesk.plans.inputs import load_area_index, load_supplied_classifier
from citydesk.sources.files import read_parquet
from citydesk.sources.keyed_table import KeyedTable
from citydesk.sources.tables import read_table, stream_table, table_path
from citydesk.streaming.queues import process_submissions
from citydesk.workspace import materialize, make_unique_path


def _deep_clone_store(spark: SparkSession, tables_dir: str, folder: str) -> KeyedTable:
    clone = complaint_store.complaint_table(spark, f"{folder}/store")
    clone.append(read_table(spark, tables_dir, "complaint_store"))
    return clone


def _shallow_clone_store(
    spark: SparkSession, tables_dir: str, folder: str
) -> KeyedTable:
    """Clone the store by referencing its files if it is plain Parquet; otherwise deep clone it."""
    source_path = table_path(tables_dir, "complaint_store")
    if complaint_store.complaint_table(spark, source_path).exists():
        return _deep_clone_store(spark, tables_dir, folder)
    return complaint_store.complaint_table(
        spark, f"{folder}/store", starts_from=source_path
    )


def load_complaint_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the cleaned export's new tickets to a clone of the complaint table and return it."""
    output_dir = make_unique_path(spark, "load")
    table = _shallow_clone_store(spark, tables_dir, output_dir)
    batch = clean_complaints(spark, tables_dir)
    complaint_store.append_new_tickets(table, batch, f"{output_dir}/rejected")
    return table.read()


def upsert_complaint_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert new and reopened tickets into a clone of the complaint table and return it."""
    output_dir = make_unique_path(spark, "upsert")
    table = _shallow_clone_store(spark, tables_dir, output_dir)
    complaint_store.merge_tickets(
        table, clean_complaints(spark, tables_dir), f"{output_dir}/rejected"
    )
    return table.with_column(complaint_store.ACTION).read().fillna({"action": "kept"})


def load_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the cleaned export rows rejected by a keyed load, with their rejection reasons."""
    output_dir = make_unique_path(spark, "load")
    table = complaint_store.complaint_table(spark, f"{output_dir}/store")
    batch = clean_complaints(spark, tables_dir)
    complaint_store.append_new_tickets(table, batch, f"{output_dir}/rejected")
    return read_parquet(spark, f"{output_dir}/rejected")


def store_to_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot a table's dashboard metrics after load, merge, streaming ingest and compaction."""
    output_dir = make_unique_path(spark, "served")
    table = _deep_clone_store(spark, tables_dir, output_dir)
    batch, area_index, classifier = run_concurrently(
        spark,
        lambda: clean_complaints(spark, tables_dir),
        lambda: load_area_index(spark, tables_dir),
        lambda: load_supplied_classifier(spark, tables_dir),
    )
    submissions = stream_table(spark, tables_dir, "submissions")
    stages = {
        "loaded": lambda: complaint_store.append_new_tickets(
            table, batch, f"{output_dir}/not-loaded"
        ),
        "merged": lambda: complaint_store.merge_tickets(
            table, batch, f"{output_dir}/not-merged"
        ),
        "streamed": lambda: process_submissions(
            submissions, area_index, classifier, table, f"{output_dir}/posts"
        ),
        "compacted": table.compact,
    }
    snapshots = []
    for stage, run_stage in stages.items():
        run_stage()
        metrics = area_activity(spark, tables_dir, store=table.path)
        snapshots.append(
            materialize(metrics.select(F.lit(stage).alias("stage"), "*"), stage)
        )
    return reduce(DataFrame.union, snapshots)


def validate_keyed_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempt a strict append of the cleaned export and return its key and length violations."""
    output_dir = make_unique_path(spark, "strict-append")
    table = _shallow_clone_store(spark, tables_dir, output_dir)
    batch = clean_complaints(spark, tables_dir)
    try:
        complaint_store.append_strict(table, batch, f"{output_dir}/violations")
    except complaint_store.AppendRejectedError as error:
        log.info("%s", error)
    return read_parquet(spark, f"{output_dir}/violations")


def export_files_to_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the end-to-end batch load from the downloaded CSV files into a new complaint table."""
    output_dir = make_unique_path(spark, "batch-load")
    load_latest_export(
        spark, table_path(tables_dir, "landed_files"), output_dir, f"{output_dir}/store"
    )
    return complaint_store.complaint_table(spark, f"{output_dir}/store").read()


def reindex_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite all stored complaints with category indices from a single vocabulary."""
    output_dir = make_unique_path(spark, "reindex")
    table = complaint_store.complaint_table(spark, f"{output_dir}/store")
    complaints = read_table(spark, tables_dir, "complaint_store")
    complaint_store.reindex(complaints, table, f"{output_dir}/vocabulary")
    reindexed_df = table.with_column(complaint_store.CHANGED).read()
    return reindexed_df.select("ticket_id", "categories", "categories_idx", "changed")
