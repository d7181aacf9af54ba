"""Queries that load area boundaries and reverse geocode points against them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citydesk.operators import spatial
from citydesk.operators.boundaries import describe_features, parse_boundaries
from citydesk.plans.inputs import load_area_index
from citydesk.sources.tables import read_table


def load_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the boundary features with normalized names and geometry checks."""
    return describe_features(
        parse_boundaries(read_table(spark, tables_dir, "boundaries"))
    )


def check_recorded_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each stored complaint's recorded area with the area containing its coordinates."""
    complaints = read_table(spark, tables_dir, "complaint_store")
    return spatial.check_recorded_areas(complaints, load_area_index(spark, tables_dir))


def location_match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the count and fraction of queued complaints whose coordinates match an area."""
    located = load_area_index(spark, tables_dir).locate(
        read_table(spark, tables_dir, "untagged_queue")
    )
    return located.agg(*spatial.build_match_rate_aggregates(F.col("area")))


def locate_traffic_lights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look up the district and subdistrict of each traffic light."""
    lights = read_table(spark, tables_dir, "traffic_lights")
    located = load_area_index(spark, tables_dir).locate(
        lights, latitude="lat", longitude="long"
    )
    return located.select(
        "row_no",
        F.col("lat").alias("latitude"),
        F.col("long").alias("longitude"),
        F.col("area.subdistrict").alias("e_subdistrict"),
        F.col("area.district").alias("e_district"),
    )


def backfill_missing_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return export rows missing a district or subdistrict, backfilling both from coordinates."""
    export = read_table(spark, tables_dir, "complaint_export")
    return spatial.backfill_missing_areas(export, load_area_index(spark, tables_dir))
