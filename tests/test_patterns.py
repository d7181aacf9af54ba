"""Tests for hotspots, recurrence episodes, estimates and sampling against brute-force results."""

import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from citydesk.operators import categories, problem_page, selection, sketches
from citydesk.operators.hotspots import find_hotspots
from citydesk.operators.recurrence import find_recurring_problems
from citydesk.plans import export, patterns, shared_sql
from citydesk.schemas import COMPLAINT_STORE
from citydesk.sources.tables import read_table
from tests.support import (
    NAN,
    assert_same_rows,
    at,
    complaint,
    database,
    frame,
    collect_rows,
    collect_sorted_values,
)


def flood_fill_hotspots(points, cells_per_degree):
    cells = defaultdict(list)
    for latitude, longitude in points:
        if abs(latitude) <= 90 and abs(longitude) <= 180:
            cell = math.floor(cells_per_degree * longitude), math.floor(
                cells_per_degree * latitude
            )
            cells[cell].append((latitude, longitude))
    mean_count = fmean(map(len, cells.values()))
    unvisited = {
        cell for cell, cell_points in cells.items() if len(cell_points) > mean_count
    }
    while unvisited:
        component = [unvisited.pop()]
        for x, y in component:
            neighbours = unvisited & {
                (x + dx, y + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)
            }
            unvisited -= neighbours
            component += neighbours
        latitudes, longitudes = zip(
            *[point for cell in component for point in cells[cell]]
        )
        yield *min(component), len(component), len(latitudes), fmean(latitudes), fmean(
            longitudes
        )


def test_sample_hotspots_match_flood_fill(spark, tables_dir):
    points = collect_rows(
        read_table(spark, tables_dir, "complaint_store"), "latitude", "longitude"
    )
    expected = list(flood_fill_hotspots(points, 512))
    assert_same_rows(patterns.complaint_hotspots(spark, tables_dir), expected)


@pytest.mark.parametrize("tile_side, tile_growth", [(2, 4), (5, 3), (512, 8)])
def test_merges_irregular_hotspots_across_tile_boundaries(
    spark, tile_side, tile_growth
):
    rng = random.Random(5)
    grid_points = [(y + 0.5, x + 0.5) for x in range(-30, 30) for y in range(-30, 30)]
    polar_points = [(90.0 - x % 2, float(x)) for x in range(-180, 181)]
    dense_points = [point for point in grid_points if rng.random() < 0.4] + polar_points
    points = grid_points + dense_points * 4 + [(NAN, 0.0), (91.0, 0.0)] * 9
    df = frame(spark, "latitude double, longitude double", points)
    expected = list(flood_fill_hotspots(points, 1))
    assert_same_rows(find_hotspots(df, 1, tile_side, tile_growth), expected)


@pytest.mark.parametrize("points", [[], [(1.0, 1.0), (2.0, 2.0)]])
def test_no_hotspots_when_density_is_uniform(spark, points):
    assert (
        find_hotspots(frame(spark, "latitude double, longitude double", points)).count()
        == 0
    )


def test_gap_of_exactly_one_week_does_not_split_episode(spark):
    hours = [0, 168, 336, 504.001, 900, 900]
    reports = [
        complaint(timestamp=at(hour), categories=["road", "road"]) for hour in hours
    ]
    assert_same_rows(
        find_recurring_problems(frame(spark, COMPLAINT_STORE, reports)),
        [
            (1024, 1024, "road", at(0), at(336), 3),
            (1024, 1024, "road", at(900), at(900), 2),
        ],
    )


def test_explode_and_regroup_categories_round_trip(spark):
    rows = [
        complaint(categories=["b", "a", "b"], categories_idx=[1, 0, 1]),
        complaint("T-2"),
    ]
    complaints_df = frame(spark, COMPLAINT_STORE, rows)
    exploded_df = categories.explode_categories(complaints_df).repartition(4)
    assert_same_rows(categories.regroup_categories(exploded_df), complaints_df)


def test_explode_preserves_positions_and_returns_null_for_missing_indices(spark):
    rows = [complaint(categories=["", "a", None, "b"], categories_idx=[7, 3])]
    exploded_df = categories.explode_categories(frame(spark, COMPLAINT_STORE, rows))
    actual = collect_rows(exploded_df, "position", "category", "category_idx")
    assert actual == [(1, "a", 3), (3, "b", None)]


def test_map_centre_is_weighted_by_category_mentions_and_ignores_nan(spark):
    rows = [
        complaint(latitude=1.0, longitude=NAN, categories=["b", "a"]),
        complaint(latitude=4.0, longitude=NAN, categories=["b"]),
        complaint(latitude=99.0, categories=[]),
        complaint(district="Quiet", categories=[]),
    ]
    assert_same_rows(
        problem_page.build_problem_report(frame(spark, COMPLAINT_STORE, rows)),
        [
            ("North", 3, 3, ["b", "a"], ["#ff0000", "#008000"], 2.0, None),
            ("Quiet", 1, 0, [], [], None, None),
        ],
    )


def test_response_time_quantiles_are_within_one_percent_rank_error(spark, tables_dir):
    durations = database(tables_dir).execute(f"""
        SELECT district, list(hours ORDER BY hours) FROM (
            SELECT district, (epoch_us({shared_sql.parse_export_time("last_activity")})
                              - epoch_us({shared_sql.parse_export_time("reported_at")})) / 3.6e9 AS hours
            FROM complaint_export WHERE {shared_sql.RESOLVED}
        ) WHERE hours >= 0 GROUP BY district
    """)
    hours_by_district = dict(durations.fetchall())
    estimates = collect_rows(export.approx_response_times(spark, tables_dir))
    assert {row[0]: row[1] for row in estimates} == {
        d: len(hours) for d, hours in hours_by_district.items()
    }
    for district, count, *quantiles in estimates:
        for probability, estimate in zip((0.5, 0.9), quantiles):
            min_rank = max(math.floor((probability - 0.01) * count), 1)
            max_rank = min(math.ceil((probability + 0.01) * count) + 1, count)
            assert (
                hours_by_district[district][min_rank - 1]
                <= estimate
                <= hours_by_district[district][max_rank - 1]
            )


def test_distinct_location_estimates_are_within_five_percent(spark, tables_dir):
    exact_counts = database(tables_dir).execute("""
        SELECT district, count(*), count(DISTINCT (latitude, longitude))
            FILTER (NOT isnan(latitude) AND NOT isnan(longitude))
        FROM complaint_store GROUP BY district ORDER BY district
    """)
    estimates = sorted(
        collect_rows(patterns.approx_distinct_locations(spark, tables_dir))
    )
    for exact, estimate in zip(exact_counts.fetchall(), estimates, strict=True):
        assert estimate[:2] == exact[:2]
        assert abs(estimate[2] - exact[2]) <= max(2, 0.05 * exact[2])


def test_distinct_location_estimates_handle_high_cardinality_and_nan(spark):
    row_id = F.col("id")
    df = spark.range(300_000).select(
        F.when(row_id < 10, "Lost").otherwise("Big").alias("district"),
        F.when(row_id < 10, NAN).otherwise(row_id % 100_000).alias("latitude"),
        F.lit(0.0).alias("longitude"),
    )
    estimates = dict(
        collect_rows(sketches.estimate_distinct_locations(df), "district", "locations")
    )
    assert estimates == {"Lost": 0, "Big": pytest.approx(100_000, rel=0.05)}


def assert_frequent_values(estimates, values, support_denominator):
    exact_counts = Counter(value for value in values if value is not None)
    threshold = exact_counts.total() / support_denominator
    assert {
        value for value, count in exact_counts.items() if count >= threshold
    } <= estimates.keys()
    for value, estimated_count in estimates.items():
        assert exact_counts[value] >= threshold / 2
        assert 0 <= estimated_count - exact_counts[value] <= threshold / 2


def test_frequent_coordinates_in_sample_tables_are_within_error_bounds(
    spark, tables_dir
):
    coords = collect_sorted_values(
        read_table(spark, tables_dir, "complaint_export"), "coords"
    )
    estimates = dict(
        collect_rows(export.approx_frequent_coordinates(spark, tables_dir))
    )
    assert_frequent_values(estimates, coords, 2_000)


@pytest.mark.parametrize("size", [0, 1, 200_000])
def test_frequent_values_are_within_error_bounds_when_sketch_overflows(spark, size):
    value_col = F.floor(F.pow(F.rand(6), -4)).cast("string")
    df = spark.range(size, numPartitions=20).select(value_col.alias("value"))
    estimates = dict(collect_rows(sketches.find_frequent_values(df, "value", 200)))
    assert_frequent_values(estimates, collect_sorted_values(df, "value"), 200)


def test_samples_have_requested_size_and_unchanged_rows(spark, tables_dir):
    complaints_df = read_table(spark, tables_dir, "complaint_store")
    fraction_df = patterns.sample_fraction(spark, tables_dir)
    fixed_size_df = patterns.sample_rows(spark, tables_dir)
    assert abs(fraction_df.count() - complaints_df.count() / 10) <= 1.5 * math.sqrt(
        complaints_df.count()
    )
    assert (
        len(set(collect_sorted_values(fixed_size_df, "ticket_id")))
        == fixed_size_df.count()
        == 20
    )
    assert (
        fraction_df.exceptAll(complaints_df).count()
        == fixed_size_df.exceptAll(complaints_df).count()
        == 0
    )
    assert selection.sample_rows(fixed_size_df, 50, seed=1).count() == 20


@pytest.mark.parametrize(
    "draw, size", [(selection.sample_fraction, 0.1), (selection.sample_rows, 20)]
)
def test_samples_depend_on_the_seed_but_not_on_partitioning(spark, draw, size):
    df = spark.range(1_000).select(F.col("id").cast("string").alias("ticket_id"))
    sampled_ids = collect_sorted_values(draw(df, size, seed=1), "ticket_id")
    assert sampled_ids == collect_sorted_values(
        draw(df.repartition(3), size, seed=1), "ticket_id"
    )
    assert sampled_ids != collect_sorted_values(draw(df, size, seed=2), "ticket_id")
