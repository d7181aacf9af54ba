"""Run the complaint jobs and queries from the command line."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from citydesk import schemas
from citydesk.functions.times import iso_instant
from citydesk.jobs.batch_load import backfill_snapshots, load_latest_export
from citydesk.jobs.complaint_store import complaint_table, merge_tickets
from citydesk.jobs.directory import land_directory, write_dimensions
from citydesk.jobs.export import land_export
from citydesk.jobs.feed import FeedArchive
from citydesk.jobs.reporting import log
from citydesk.jobs.training import train_category_classifier
from citydesk.models.classifier import load_term_classifier
from citydesk.operators.spatial import AreaIndex
from citydesk.plans.catalog import get_named_queries
from citydesk.session import build_session
from citydesk.sources import files
from citydesk.sources.database import URL_SETTING, Database, DatabaseTable
from citydesk.sources.geojson import read_boundary_file
from citydesk.sources.keyed_table import KeyedTable
from citydesk.streaming.queues import drain, process_submissions

_WRITERS = {
    "parquet": files.write_parquet,
    "csv": files.write_csv,
    "json": files.write_json,
}

_OPTIONS = {
    "archive": "folder of the feed's archive, such as archive-feed's OUTPUT",
    "at": "ISO time, in UTC unless it has an offset",
    "boundaries": "subdistrict map: a .geojson file or a Parquet table",
    "classifier": "folder of a saved classifier, such as train-classifier's OUTPUT/model",
    "cleaned": "Parquet table of cleaned complaints, such as load-export's WORK_DIR/cleaned",
    "csv": "CSV file, or folder of CSV files",
    "downloads": "Parquet table of downloaded files",
    "output": "folder to write to",
    "pages": "Parquet table of fetched pages",
    "queue": "folder of queued complaints as Parquet files",
    "schema": "database schema",
    "snapshots": "folder with one folder snapshot=<ISO time> of CSV files per export",
    "split_at": "UTC day, as YYYY-MM-DD, on which training ends and testing starts",
    "store": "folder of the keyed complaint table",
    "submissions": "folder in which form posts arrive as Parquet files",
    "table": "database table",
    "work_dir": "folder for the job's stages and progress; keep it between runs",
}


def _require_existing_table(spark: SparkSession, store: str) -> KeyedTable:
    """Return the complaint table, or exit if it does not exist.

    This prevents a mistyped path from being read, or worse published, as an empty table.
    """
    table = complaint_table(spark, store)
    if not table.exists():
        raise SystemExit(f"There is no complaint table at {store}")
    return table


def load_export(spark: SparkSession, downloads: str, work_dir: str, store: str) -> None:
    """Land, clean and load the latest downloaded export into the complaint table."""
    load_latest_export(spark, downloads, work_dir, store)


def load_csv(spark: SparkSession, snapshots: str, store: str) -> None:
    """Backfill the complaint table from export snapshots that have not been loaded yet."""
    backfill_snapshots(spark, snapshots, store)


def merge_export(spark: SparkSession, cleaned: str, work_dir: str, store: str) -> None:
    """Upsert a cleaned export into the complaint table, replacing reopened tickets."""
    batch = files.read_parquet(spark, cleaned, schemas.CLEAN_COMPLAINTS)
    merge_tickets(
        _require_existing_table(spark, store), batch, f"{work_dir}/not-merged"
    )


def land_csv(spark: SparkSession, csv: str, output: str) -> None:
    """Convert export CSV files of any size on storage to a Parquet table."""
    land_export(
        files.read_csv_by_name(spark, csv, schemas.COMPLAINT_EXPORT.names), output
    )


def take_submissions(
    spark: SparkSession,
    submissions: str,
    boundaries: str,
    classifier: str,
    work_dir: str,
    store: str,
) -> None:
    """Reverse-geocode, classify and store form submissions received since the last run."""
    if boundaries.endswith("json"):
        features = read_boundary_file(spark, boundaries)
    else:
        features = files.read_parquet(spark, boundaries, schemas.BOUNDARIES)
    process_submissions(
        files.stream_parquet(spark, submissions, schemas.SUBMISSIONS),
        AreaIndex(features),
        load_term_classifier(spark, classifier),
        complaint_table(spark, store),
        work_dir,
    )


def drain_queue(spark: SparkSession, queue: str, work_dir: str) -> None:
    """Archive the queued rows that previous runs have not consumed."""
    drain(files.stream_parquet(spark, queue, schemas.UNTAGGED_QUEUE), work_dir)


def compact_store(spark: SparkSession, store: str) -> None:
    """Compact the complaint table into fewer files, sorted by area and time."""
    log.info("Rewrote %d rows", _require_existing_table(spark, store).compact())


def train_classifier(
    spark: SparkSession, store: str, split_at: str, output: str
) -> None:
    """Train and evaluate a category classifier on a time-based split of the complaint table."""
    train_category_classifier(
        _require_existing_table(spark, store).read(), iso_instant(split_at), output
    )


def archive_feed(spark: SparkSession, downloads: str, output: str) -> None:
    """Validate and archive new polls of the live feed."""
    FeedArchive(spark, output).ingest(
        files.read_parquet(spark, downloads, schemas.LANDED_FILES)
    )


def show_poll(spark: SparkSession, archive: str, at: str) -> None:
    """Print the latest archived poll of the live feed as of a given time."""
    payload = FeedArchive(spark, archive).fetch([iso_instant(at)]).first().payload
    if payload is None:
        raise SystemExit(f"There is no poll at or before {at} in {archive}")
    print(payload)


def build_dimensions(spark: SparkSession, downloads: str, output: str) -> None:
    """Build the district and subdistrict dimension tables from the downloaded directory."""
    write_dimensions(files.read_parquet(spark, downloads, schemas.LANDED_FILES), output)


def build_directory(spark: SparkSession, pages: str, output: str) -> None:
    """Build the district directory from fetched pages."""
    land_directory(files.read_parquet(spark, pages, schemas.DISTRICT_PAGES), output)


def publish(spark: SparkSession, store: str, schema: str, table: str) -> None:
    """Overwrite a table in the database at spark.citydesk.jdbc.url with the complaint table."""
    target = DatabaseTable(schema, table, schemas.COMPLAINT_STORE)
    complaints = _require_existing_table(spark, store).read()
    rows_written = Database(spark, spark.conf.get(URL_SETTING)).write_table(
        complaints, target
    )
    log.info("Published %d rows to %s", rows_written, target.sql_name)


JOBS = (
    load_export,
    load_csv,
    merge_export,
    land_csv,
    take_submissions,
    drain_queue,
    compact_store,
    train_classifier,
    archive_feed,
    show_poll,
    build_dimensions,
    build_directory,
    publish,
)


def run_query(
    spark: SparkSession,
    name: str,
    tables: str | None,
    output: str | None,
    kind: str,
    **choices,
) -> None:
    """Run a named query, and write its result or show its first rows."""
    query = get_named_queries()[name]
    params = inspect.signature(query).parameters
    if unsupported := [
        key for key, value in choices.items() if value and key not in params
    ]:
        raise SystemExit(f"{name} takes no {' and no '.join(unsupported)}")
    if not tables and not choices["store"]:
        raise SystemExit("Give --tables or, for a dashboard query, --store")
    result = query(
        spark, tables, **{key: choices[key] for key in choices.keys() & params}
    )
    if output:
        log.info("Wrote %d rows to %s", _WRITERS[kind](result, output, "error"), output)
    else:
        result.show(truncate=40)


def _docstring_summary(function) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="citydesk", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(job=None)

    query = subparsers.add_parser("query", help=_docstring_summary(run_query))
    query.set_defaults(job=run_query)
    query.add_argument("name", choices=get_named_queries(), metavar="NAME")
    query.add_argument("--tables", help="folder of the input tables")
    query.add_argument("--store", help="complaint table for the dashboard's queries")
    query.add_argument("--district", help="by default all")
    query.add_argument("--subdistrict", help="by default all")
    query.add_argument(
        "--categories", nargs="+", default=(), help="any of these; by default all"
    )
    query.add_argument(
        "--as-of", type=iso_instant, help="time up to which open tickets wait"
    )
    query.add_argument("--output", help="new folder for the result")
    query.add_argument("--format", dest="kind", choices=_WRITERS, default="parquet")

    for job in JOBS:
        name = job.__name__.replace("_", "-")
        summary = _docstring_summary(job)
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.set_defaults(job=job)
        for option in list(inspect.signature(job).parameters)[1:]:
            flag = "--" + option.replace("_", "-")
            command.add_argument(flag, required=True, help=_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    if job is None:
        for name, query in get_named_queries().items():
            print(f"{name:30} {_docstring_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    job(SparkSession.getActiveSession() or build_session(), **options)
