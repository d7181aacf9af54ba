"""Parsers for GeoJSON feature collections: the live ticket feed and the boundary map."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citydesk.functions.json_text import STRICT_JSON, is_json_object
from citydesk.sources.downloads import get_successful_downloads, is_successful_download

FEED_PROPERTIES = ("ticket_id", "state", "last_activity", "district", "comment")

# Parse features and coordinates as raw strings first. Their structure varies, and one element that
# does not match the schema would otherwise null out the whole array.
_COLLECTION_SCHEMA = "features array<string>"
_FEED_FEATURE_SCHEMA = (
    "geometry struct<type:string, coordinates:array<string>>, "
    f"properties struct<{', '.join(f'{name}:string' for name in FEED_PROPERTIES)}>"
)
_GENERIC_FEATURE_SCHEMA = "properties map<string,string>, geometry string"


def _parse_features(body: Column) -> Column:
    return F.from_json(body, _COLLECTION_SCHEMA, STRICT_JSON)["features"]


def explode_features(
    documents_df: DataFrame, feature_schema: str = _GENERIC_FEATURE_SCHEMA
) -> DataFrame:
    """Explode each document's ``body`` into one row per ``feature`` with a zero-based ``position``.

    A body that is not a single valid JSON object yields no rows, even if it is partly parseable.
    """
    body = F.col("body")
    features = F.posexplode(_parse_features(F.when(is_json_object(body), body)))
    return (
        documents_df.select("*", features.alias("position", "feature"))
        .withColumn("feature", F.from_json("feature", feature_schema, STRICT_JSON))
        .drop("body")
    )


def parse_feed_features(downloads_df: DataFrame) -> DataFrame:
    """Return one row per feature of each successful feed poll; only points have coordinates."""
    geometry = F.col("feature.geometry")
    point = F.when(geometry["type"] == "Point", geometry["coordinates"])
    return explode_features(
        get_successful_downloads(downloads_df, "feed"), _FEED_FEATURE_SCHEMA
    ).select(
        "file_id",
        "fetched_at",
        "position",
        geometry["type"].alias("geometry_type"),
        F.get(point, 0).try_cast("double").alias("longitude"),
        F.get(point, 1).try_cast("double").alias("latitude"),
        "feature.properties.*",
    )


def validate_polls(polls_df: DataFrame) -> DataFrame:
    """Add an ``accepted`` flag and, for accepted polls, the payload size and feature count."""
    payload = F.when(F.col("accepted"), F.col("body"))
    flagged_df = polls_df.withColumn(
        "accepted", is_successful_download() & is_json_object(F.col("body"))
    )
    return flagged_df.withColumns(
        {
            "size_bytes": F.octet_length(payload).cast("bigint"),
            "features_count": F.array_size(_parse_features(payload)),
        }
    )


def read_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per GeoJSON feature: file, position, properties map and raw geometry JSON."""
    documents_df = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("body")
    )
    return explode_features(documents_df).select("file", "position", "feature.*")


def read_boundary_file(
    spark: SparkSession,
    path: str,
    subdistrict_property: str = "SNAME",
    district_property: str = "DNAME",
) -> DataFrame:
    """Read a GeoJSON file as a boundaries table, taking area names from the given properties."""
    return read_geojson(spark, path).select(
        F.col("position").cast("bigint").alias("feature_no"),
        F.col("properties")[subdistrict_property].alias("sname"),
        F.col("properties")[district_property].alias("dname"),
        "geometry",
    )
