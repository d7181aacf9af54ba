"""Tests for boundary parsing and point-in-polygon lookups."""

import json
import math
import random
from fractions import Fraction

import pytest

from citydesk.operators.boundaries import describe_features, parse_boundaries
from citydesk.operators.spatial import AreaIndex
from citydesk.schemas import BOUNDARIES
from citydesk.sources.geojson import read_boundary_file
from tests.support import (
    NAN,
    assert_same_rows,
    box,
    frame,
    multi_polygon,
    polygon,
    collect_rows,
)

FEATURES = [
    (0, "แขวงA", "เขตX", polygon(box(0, 0, 4, 4), box(1, 1, 2, 2))),
    (1, "\tแขวงB\xa0", "X", polygon(box(3, 3, 6, 6)[::-1])),
    (2, "C", "X", multi_polygon([box(10, 0, 11, 1)], [box(12, 0, 13, 1)])),
    (3, "D", "X", polygon(box(4, 0, 6, 2))),
    (4, None, "X", polygon(box(-4, -4, -2, -2))),
    (5, "E", "X", polygon(box(-3, -3, -1, -1))),
    (6, "F", "X", None),
]

SUBDISTRICT_BY_POINT = {
    (0.5, 0.5): "A",
    (0.5, 1): "A",
    (3.5, 3.5): "A",
    (5, 5): "B",
    (4, 3.5): "B",
    (12.5, 0.5): "C",
    (-1.5, -1.5): "E",
    (-2.5, -2.5): None,
    (1.5, 1.5): None,
    (11.5, 0.5): None,
    (4, 1): None,
    (2, 4): None,
    (0, 0): None,
    (1, 1.5): None,
    (None, 1): None,
    (NAN, 0.5): None,
    (0.5, NAN): None,
    (-math.inf, 0.5): None,
    (1e300, 1e300): None,
}


def locate(spark, features, points, cell_size=None):
    index = AreaIndex(frame(spark, BOUNDARIES, features), cell_size)
    located_df = index.locate(frame(spark, "longitude double, latitude double", points))
    return collect_rows(located_df, "longitude", "latitude", "area.subdistrict")


def test_locate_handles_edges_holes_overlaps_multipolygons_and_unnamed_features(
    spark, either_plan
):
    expected = [(*point, name) for point, name in SUBDISTRICT_BY_POINT.items()]
    assert_same_rows(locate(spark, FEATURES, list(SUBDISTRICT_BY_POINT)), expected)


def test_locate_returns_first_matching_feature_regardless_of_polygon_size(spark):
    rings = [box(0, 0, 0.01, 0.01), box(0, -90, 180, 90), box(1, 1, 1.01, 1.01)]
    rings.append(box(-1.01, -1.01, -1, -1))
    features = [(n, str(n), "X", polygon(ring)) for n, ring in enumerate(rings)]
    expected = [
        (0.005, 0.005, "0"),
        (1.005, 1.005, "1"),
        (-1.005, -1.005, "3"),
        (-9, -9, None),
    ]
    assert_same_rows(locate(spark, features, expected), expected)


def is_strictly_inside(ring, x, y):
    """Check strict containment using northward ray casting with exact rational arithmetic."""
    x, y, inside = Fraction(x), Fraction(y), False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        in_bbox = min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2)
        if in_bbox and (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1):
            return False
        if (x1 > x) != (x2 > x) and y < y1 + (y2 - y1) * (x - x1) / (x2 - x1):
            inside = not inside
    return inside


@pytest.mark.parametrize("cell_size", [None, 0.01, 0.3, 1.0, 100.0])
def test_irregular_polygons_match_exact_arithmetic_for_any_cell_size(spark, cell_size):
    rng = random.Random(4)
    rings = []
    for _ in range(6):
        x, y = rng.randint(-6, 6), rng.randint(-6, 6)
        polar_coords = [(rng.randint(3, 9), step * math.tau / 12) for step in range(12)]
        vertices = [
            [x + int(r * math.cos(a)), y + int(r * math.sin(a))]
            for r, a in polar_coords
        ]
        rings.append([*vertices, vertices[0]])
    features = [(n, str(n), "X", polygon(ring)) for n, ring in enumerate(rings)]
    points = [(x / 2, y / 2) for x in range(-24, 25) for y in range(-24, 25)]
    expected = [
        (
            x,
            y,
            next(
                (
                    str(n)
                    for n, ring in enumerate(rings)
                    if is_strictly_inside(ring, x, y)
                ),
                None,
            ),
        )
        for x, y in points
    ]
    assert_same_rows(locate(spark, features, points, cell_size), expected)


def test_invalid_geometries_are_flagged_unusable_and_match_no_points(spark):
    square = box(0, 0, 1, 1)
    # Synthetic geometries, each with a single defect.
    geometries = [
        polygon(square)[:-5],
        polygon(square) + "x",
        polygon(square[:-1]),
        polygon([[0, 0], [1, 1], [0, 0]]),
        polygon([[0, 0], [1], [1, 1], [0, 0]]),
        polygon([[0, 0], ["a", 0], [1, 1], [0, 0]]),
        polygon(square, None),
        polygon(),
        multi_polygon(),
        multi_polygon(square),
        json.dumps({"type": "MultiLineString", "coordinates": [square]}),
        "",
    ]
    features = [(n, "S", "D", geometry) for n, geometry in enumerate(geometries)]
    summary_df = describe_features(parse_boundaries(frame(spark, BOUNDARIES, features)))
    assert {row[1:] for row in collect_rows(summary_df)} == {
        ("D", "S", False, *[None] * 7)
    }
    assert locate(spark, features, [(0.75, 0.25)]) == [(0.75, 0.25, None)]


def test_reads_geojson_file_as_boundaries_table(spark, tmp_path):
    features = [
        {
            "properties": {"SNAME": sname, "DNAME": dname},
            "geometry": json.loads(geometry or "null"),
        }
        for _, sname, dname, geometry in FEATURES
    ]
    path = tmp_path / "map.geojson"
    path.write_text(
        json.dumps({"type": "FeatureCollection", "features": features}, indent=1)
    )
    assert_same_rows(
        parse_boundaries(read_boundary_file(spark, str(path))),
        parse_boundaries(frame(spark, BOUNDARIES, FEATURES)),
    )
