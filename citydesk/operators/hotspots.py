"""Detect hotspots as connected components of grid cells with above-average complaint counts.

Label propagation would need one shuffle per hop of the longest chain. Instead, components are
found within square tiles, then merged within progressively larger tiles until one tile covers the
globe. A component stores only its totals and its boundary cells (``rim``), those on its tile's
edge, and is complete once it has no boundary cells. The number of shuffles is therefore fixed, and
task memory is bounded by tile edge length regardless of the number of complaints.
"""

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citydesk.operators.grid import assign_grid_cells

HOTSPOT_CELLS_PER_DEGREE = 512

_SUM_COLUMNS = ("cells", "complaints", "latitude_sum", "longitude_sum")

# Adjacency is symmetric, so only four of the eight neighbours need checking.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def find_hotspots(
    complaints: DataFrame,
    cells_per_degree: int = HOTSPOT_CELLS_PER_DEGREE,
    tile_side: int = 64,
    tile_growth: int = 16,
) -> DataFrame:
    """Return one row per component of dense cells connected by edges or corners.

    A cell is dense if its complaint count exceeds the mean over non-empty cells. The anchor is the
    hotspot's minimum (x, y) cell and the centre is the centroid of its complaints. The two tile
    parameters trade task size against the number of shuffles and do not change the result.
    """
    anchor = F.struct(F.col("cell_x").alias("x"), F.col("cell_y").alias("y"))
    components = _find_dense_cells(complaints, cells_per_degree).select(
        anchor.alias("anchor"), F.array(anchor).alias("rim"), *_SUM_COLUMNS
    )
    half_grid_width = 180 * cells_per_degree
    tile_sides = [tile_side]
    while tile_sides[-1] <= 2 * half_grid_width:
        tile_sides.append(tile_sides[-1] * tile_growth)
    for side in tile_sides:
        components = _merge_components_within_tiles(
            components, side, tile_side, half_grid_width
        )
    return components.select(
        F.col("anchor.x").alias("anchor_x"),
        F.col("anchor.y").alias("anchor_y"),
        "cells",
        "complaints",
        (F.col("latitude_sum") / F.col("complaints")).alias("center_latitude"),
        (F.col("longitude_sum") / F.col("complaints")).alias("center_longitude"),
    )


def _find_dense_cells(complaints: DataFrame, cells_per_degree: int) -> DataFrame:
    cells = (
        assign_grid_cells(complaints, cells_per_degree)
        .groupBy("cell_x", "cell_y")
        .agg(
            F.count("*").alias("complaints"),
            F.sum("latitude").alias("latitude_sum"),
            F.sum("longitude").alias("longitude_sum"),
        )
    )
    mean_complaints = cells.agg(F.avg("complaints")).scalar()
    return cells.filter(F.col("complaints") > mean_complaints).withColumn(
        "cells", F.lit(1).cast("bigint")
    )


def _merge_components_within_tiles(
    components: DataFrame, tile_side: int, min_tile_side: int, offset: int
) -> DataFrame:
    """Merge adjacent components within each tile. ``offset`` makes all cell indices non-negative."""

    def is_on_tile_edge(cell: dict) -> bool:
        return any(
            (index + offset) % tile_side in (0, tile_side - 1)
            for index in cell.values()
        )

    def merge_components(tile: pa.Table) -> pa.Table:
        merged = [
            {
                "anchor": min(
                    (component["anchor"] for component in group),
                    key=lambda c: (c["x"], c["y"]),
                ),
                "rim": [
                    cell
                    for component in group
                    for cell in component["rim"]
                    if is_on_tile_edge(cell)
                ],
                **{
                    column: sum(component[column] for component in group)
                    for column in _SUM_COLUMNS
                },
            }
            for group in _find_connected_components(tile.to_pylist())
        ]
        return pa.Table.from_pylist(
            merged, tile.select(["anchor", "rim", *_SUM_COLUMNS]).schema
        )

    # Completed components keep the smallest tile size so they do not accumulate in large tiles.
    effective_side = F.when(F.size("rim") > 0, tile_side).otherwise(min_tile_side)
    tile_keys = [
        F.floor((F.col("anchor")[axis] + offset) / effective_side).alias(axis)
        for axis in "xy"
    ]
    tiled = components.select("*", effective_side.alias("side"), *tile_keys)
    return tiled.groupBy("side", "x", "y").applyInArrow(
        merge_components, components.schema
    )


def _find_connected_components(components: list[dict]) -> list[list[dict]]:
    """Group components transitively connected by adjacent boundary cells, using union-find."""
    cell_to_index = {
        (c["x"], c["y"]): index
        for index, component in enumerate(components)
        for c in component["rim"]
    }
    parent = list(range(len(components)))

    def find_root(index: int) -> int:
        while parent[index] != index:
            parent[index] = parent[parent[index]]
            index = parent[index]
        return index

    for (x, y), index in cell_to_index.items():
        for dx, dy in _NEIGHBOUR_OFFSETS:
            parent[find_root(cell_to_index.get((x + dx, y + dy), index))] = find_root(
                index
            )
    groups = defaultdict(list)
    for index, component in enumerate(components):
        groups[find_root(index)].append(component)
    return list(groups.values())
