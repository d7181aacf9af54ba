"""Readers for the input tables, each a Parquet file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from citydesk import schemas
from citydesk.sources.files import read_parquet, stream_parquet
from citydesk.sources.keyed_table import KeyedTable

TABLE_SCHEMAS = {
    "boundaries": schemas.BOUNDARIES,
    "complaint_export": schemas.COMPLAINT_EXPORT,
    "complaint_store": schemas.COMPLAINT_STORE,
    "dim_district": schemas.DIM_DISTRICT,
    "dim_subdistrict": schemas.DIM_SUBDISTRICT,
    "district_pages": schemas.DISTRICT_PAGES,
    "landed_files": schemas.LANDED_FILES,
    "model_terms": schemas.MODEL_TERMS,
    "neural_model": schemas.NEURAL_MODEL,
    "pm_stations": schemas.PM_STATIONS,
    "submissions": schemas.SUBMISSIONS,
    "ticket_ratings": schemas.TICKET_RATINGS,
    "traffic_lights": schemas.TRAFFIC_LIGHTS,
    "untagged_queue": schemas.UNTAGGED_QUEUE,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{str(tables_dir).rstrip('/')}/{name}.parquet"


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Read the current complaints from either a ``KeyedTable`` or plain Parquet at ``path``."""
    table = KeyedTable(spark, path, schemas.COMPLAINT_STORE)
    return table.read() if table.exists() else read_parquet(spark, path, table.schema)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    if name == "complaint_store":
        return read_store(spark, table_path(tables_dir, name))
    return read_parquet(spark, table_path(tables_dir, name), TABLE_SCHEMAS[name])


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, name) for name in names]


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table as a streaming file source."""
    table = KeyedTable(spark, table_path(tables_dir, name), TABLE_SCHEMAS[name])
    if table.exists():
        return table.read_stream()
    return stream_parquet(spark, table.path, table.schema)
