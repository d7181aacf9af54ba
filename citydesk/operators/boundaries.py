"""Parse, validate and summarize subdistrict boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citydesk.functions.json_text import STRICT_JSON, is_json_object
from citydesk.functions.text import DISTRICT_WORD, SUBDISTRICT_WORD, strip_area_word

# GeoJSON MultiPolygon nesting: polygons > rings > positions > [longitude, latitude].
_POLYGONS = "array<array<array<array<double>>>>"

_IS_VALID_GEOMETRY_SQL = """
    size(polygons) > 0 AND forall(polygons, rings -> size(rings) > 0 AND forall(rings, ring ->
        size(ring) >= 4
        AND get(ring, 0) = get(ring, size(ring) - 1)
        AND forall(ring, point -> abs(get(point, 0) + get(point, 1)) < double('inf'))))
"""


def parse_boundaries(boundaries: DataFrame) -> DataFrame:
    """Parse each feature's ``polygons`` and its unprefixed ``district`` and ``subdistrict``.

    A Polygon becomes a single-element array. ``polygons`` is null unless the geometry is a
    parseable, non-empty Polygon or MultiPolygon whose rings are closed and have at least four
    positions.
    """
    geojson, shape = F.col("geometry"), F.col("shape")
    multi_polygon_json = F.when(
        shape["type"] == "MultiPolygon", shape["coordinates"]
    ).when(
        shape["type"] == "Polygon",
        F.concat(F.lit("["), shape["coordinates"], F.lit("]")),
    )
    valid_json = F.when(is_json_object(geojson), geojson)
    return (
        boundaries.withColumn(
            "shape",
            F.from_json(valid_json, "type string, coordinates string", STRICT_JSON),
        )
        .withColumn("polygons", F.from_json(multi_polygon_json, _POLYGONS, STRICT_JSON))
        .select(
            "feature_no",
            strip_area_word(F.col("dname"), DISTRICT_WORD).alias("district"),
            strip_area_word(F.col("sname"), SUBDISTRICT_WORD).alias("subdistrict"),
            F.when(F.expr(_IS_VALID_GEOMETRY_SQL), F.col("polygons")).alias("polygons"),
        )
    )


def describe_features(features: DataFrame) -> DataFrame:
    """Compute the polygon, hole and vertex counts and the bounding box of each parsed feature."""
    return features.selectExpr(
        "*",
        "transform(flatten(flatten(polygons)), point -> point[0]) AS longitudes",
        "transform(flatten(flatten(polygons)), point -> point[1]) AS latitudes",
    ).selectExpr(
        "feature_no",
        "district",
        "subdistrict",
        "polygons IS NOT NULL AS usable",
        "array_size(polygons) AS polygons",
        "array_size(flatten(polygons)) - array_size(polygons) AS holes",
        "array_size(longitudes) AS vertices",
        "array_min(longitudes) AS min_longitude",
        "array_max(longitudes) AS max_longitude",
        "array_min(latitudes) AS min_latitude",
        "array_max(latitudes) AS max_latitude",
    )
