"""Point-in-polygon as an equi-join on grid cells.

The map is divided into square cells. For each polygon that overlaps a cell, the index stores only
the edges that an eastward ray from that cell could cross. Each point joins to a single cell and is
tested by ray casting against those few edges. Points are therefore never exploded or regrouped, no
Python UDF is needed, and the same plan works for batch and streaming.
"""

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citydesk.functions.export_fields import parse_latitude, parse_longitude
from citydesk.operators.boundaries import parse_boundaries
from citydesk.operators.joins import LookupTable
from citydesk.operators.sizing import repartition_if_small

_CELL_COLUMNS = ["_cell_x", "_cell_y"]

# A polygon that would span more cells is indexed on a grid coarser by a power of _GRID_STEP, so one
# huge polygon or outlier vertex neither bloats the index nor slows down the rest of the map.
_MAX_CELLS_ACROSS = 64
_GRID_STEP = 16

# Extract the edges of all rings of a polygon, each oriented from its lower to its upper endpoint.
_EDGES_SQL = """
    flatten(transform(rings, ring ->
        zip_with(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring) - 1), (a, b) -> if(
            a[1] <= b[1],
            struct(a[0] AS x1, a[1] AS y1, b[0] AS x2, b[1] AS y2),
            struct(b[0] AS x1, b[1] AS y1, a[0] AS x2, a[1] AS y2)))))
"""

# Even-odd rule: return the feature of the cell's first polygon whose edges an eastward ray from
# (_x, _y) crosses an odd number of times. Excluding each edge's upper endpoint avoids counting a
# vertex twice. A point on an edge matches no CASE branch, so the count is null and it is outside.
_CONTAINING_FEATURE_SQL = """
    get(filter(_polygons, polygon -> 1 = aggregate(polygon.edges, 0, (count, e) -> count + CASE
        WHEN _y < e.y1 OR _y > e.y2 THEN 0
        WHEN (e.x2 - e.x1) * (_y - e.y1) > (e.y2 - e.y1) * (_x - e.x1) THEN int(_y < e.y2)
        WHEN (e.x2 - e.x1) * (_y - e.y1) < (e.y2 - e.y1) * (_x - e.x1) THEN 0
        WHEN _x < least(e.x1, e.x2) OR _x > greatest(e.x1, e.x2) THEN 0
    END) % 2), 0).feature
"""


class AreaIndex:
    """A reusable spatial index that maps points to administrative areas.

    A point's area is the lowest-numbered feature that strictly contains it on the
    longitude-latitude plane. Edges, vertices and holes are outside. A point has no area if a
    coordinate is null or NaN, if no feature contains it, or if that feature lacks a name.

    ``cell_size`` affects only performance. By default a typical polygon has as many cells as edges.
    """

    def __init__(self, boundaries: DataFrame, cell_size: float | None = None):
        polygons = _explode_polygons(parse_boundaries(boundaries))
        self._grids = {
            size: LookupTable(
                _index_polygons_by_cell(group_df, size), _CELL_COLUMNS, measure=True
            )
            for size, group_df in _group_by_cell_size(polygons, cell_size).items()
        }

    def locate(
        self,
        df: DataFrame,
        latitude: str = "latitude",
        longitude: str = "longitude",
        into: str = "area",
    ) -> DataFrame:
        """Add a struct column of ``district`` and ``subdistrict``, null for unmatched points."""
        x, y = (F.when(~F.isnan(name), F.col(name)) for name in (longitude, latitude))
        match_cols = []
        for size, cell_lookup in self._grids.items():
            point = {
                "_x": x,
                "_y": y,
                "_cell_x": F.floor(x / size),
                "_cell_y": F.floor(y / size),
            }
            match_cols.append(f"_feature_{len(match_cols)}")
            df = (
                cell_lookup.join(df.withColumns(point))
                .withColumn(match_cols[-1], F.expr(_CONTAINING_FEATURE_SQL))
                .drop(*point, "_polygons")
            )
        return df.withColumn(into, F.array_min(F.array(*match_cols))["area"]).drop(
            *match_cols
        )


def _explode_polygons(features: DataFrame) -> DataFrame:
    """Return one row per polygon with ``feature``, ``edges`` and ``extent`` (longer bbox side)."""
    is_named = "district IS NOT NULL AND subdistrict IS NOT NULL"
    xs = "edges.x1 || edges.x2"
    ys = "edges.y1 || edges.y2"
    return features.selectExpr(
        f"struct(feature_no, if({is_named}, struct(district, subdistrict), NULL) AS area) AS feature",
        f"explode(transform(polygons, rings -> {_EDGES_SQL})) AS edges",
    ).selectExpr(
        "*",
        f"greatest(array_max({xs}) - array_min({xs}), array_max({ys}) - array_min({ys})) AS extent",
    )


def _group_by_cell_size(
    polygons: DataFrame, min_cell_size: float | None
) -> dict[float, DataFrame]:
    """Group polygons by the grid cell size they need. Most maps need only one grid."""
    magnitude = F.pow(2, F.ceil(F.log2("extent")))
    median_size = F.percentile_approx(magnitude / F.sqrt(F.size("edges")), 0.5)
    default_cell_size, magnitudes = polygons.agg(
        median_size, F.collect_set(magnitude)
    ).first()
    if not magnitudes:
        return {1.0: polygons}
    min_cell_size = min_cell_size or default_cell_size
    grids = defaultdict(list)
    for extent in magnitudes:
        steps = math.ceil(
            math.log(extent / min_cell_size / _MAX_CELLS_ACROSS, _GRID_STEP)
        )
        grids[min_cell_size * _GRID_STEP ** max(steps, 0)].append(extent)
    return {
        size: polygons.filter(magnitude.isin(extents))
        for size, extents in grids.items()
    }


def _index_polygons_by_cell(polygons: DataFrame, cell_size: float) -> DataFrame:
    """Return each cell's candidate polygons in feature order, with the edges a ray could cross."""

    def cell_sql(coordinate: str) -> str:
        return f"floor({coordinate} / {cell_size!r}D)"

    def explode_cells_sql(axis: str) -> str:
        endpoints = f"edges.{axis}1 || edges.{axis}2"
        first = cell_sql(f"array_min({endpoints})")
        last = cell_sql(f"array_max({endpoints})")
        return f"explode(sequence({first}, {last})) AS _cell_{axis}"

    row_edges = f"filter(edges, e -> {cell_sql('e.y1')} <= _cell_y AND _cell_y <= {cell_sql('e.y2')})"
    ray_edges = f"filter(edges, e -> _cell_x <= {cell_sql('greatest(e.x1, e.x2)')})"
    return (
        repartition_if_small(polygons)
        .selectExpr("*", explode_cells_sql("y"))
        .withColumn("edges", F.expr(row_edges))
        .selectExpr("*", explode_cells_sql("x"))
        .groupBy(*_CELL_COLUMNS)
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(feature, {ray_edges} AS edges))) AS _polygons"
            )
        )
    )


def build_match_rate_aggregates(area: Column) -> list[Column]:
    """Build aggregates for row count, non-null ``area`` count and match rate (0 on empty input)."""
    return [
        F.count("*").alias("records_processed"),
        F.count(area).alias("records_with_valid_location"),
        (F.count(area) / F.greatest(F.count("*"), F.lit(1))).alias(
            "location_match_rate"
        ),
    ]


def check_recorded_areas(complaints: DataFrame, index: AreaIndex) -> DataFrame:
    """Return each complaint's recorded and reverse-geocoded areas; ``agrees`` flags a match."""
    district = F.col("area.district")
    subdistrict = F.col("area.subdistrict")
    return index.locate(complaints).select(
        "ticket_id",
        "district",
        "subdistrict",
        district.alias("e_district"),
        subdistrict.alias("e_subdistrict"),
        ((district == F.col("district")) & (subdistrict == F.col("subdistrict"))).alias(
            "agrees"
        ),
    )


def backfill_missing_areas(export_df: DataFrame, index: AreaIndex) -> DataFrame:
    """Reverse-geocode the export rows missing an area name, replacing both names on a match."""
    coords = F.col("coords")
    missing_area_df = export_df.filter(
        F.col("district").isNull() | F.col("subdistrict").isNull()
    )
    points = missing_area_df.withColumns(
        {"latitude": parse_latitude(coords), "longitude": parse_longitude(coords)}
    )
    return index.locate(points).select(
        "ticket_id",
        "coords",
        F.coalesce("area.district", "district").alias("district"),
        F.coalesce("area.subdistrict", "subdistrict").alias("subdistrict"),
        F.col("area").isNotNull().alias("recovered"),
    )
