"""Test reports on small synthetic datasets against manually calculated expected results."""

from datetime import date

import pytest

from citydesk.plans import (
    context,
    dashboard,
    downloads,
    export,
    loading,
    pages,
    patterns,
    prediction,
)
from tests.support import (
    assert_same_rows,
    at,
    complaint,
    make_download_row,
    make_export_row,
    write_tables,
)

GREEN_SPACE_CSV = (
    "id,dis_trict,amount,Area size (sq.m.),Area size district (sq.m.),Population,"
    "Green space ratio (sq.m./person),Percentage green space per district area\n"
    '1,เขต North,"1,200",10.5," 2,000 ",400,2.5, - \n'
    "2,เขตNorth,3,1,1,1,9,1\n"
    ",Total,1203,,,,,\n"
)
WASTE_CSV = 'dcode,garbage53,garbageperday53,garbageperday61\n10,"1,460",4,0\n99,x,,7\n'
DIRECTORY_CSV = (
    "District_Thai_Name,District_Geocode,SubDistrict_Thai_Name,SubDistrict_Area\n"
    'North,,Hill,"1,000"\nNorth,10,Hill,2\nNorth,10,Dale,\nSouth,20,,5\n,30,Lost,1\n'
)
FEBRUARY, APRIL = at(24 * 31), at(24 * 100)


@pytest.fixture(scope="module")
def town(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("town"),
        complaint_store=[
            complaint("1", categories=["road", "drain", "road"]),
            complaint("2", timestamp=FEBRUARY),
            complaint("3", timestamp=FEBRUARY, categories=["road", "light"]),
            complaint(
                "4", timestamp=APRIL, subdistrict="Dale", categories=["drain", "road"]
            ),
            complaint("5", district="Nowhere", categories=[]),
        ],
        dim_district=[
            ("North", "10", "N", "111", "Main St"),
            ("South", "20", "S", None, None),
        ],
        dim_subdistrict=[
            ("Hill", "H", "1.5", "2,000", " 1,333.3 ", "North", "N"),
            ("Hill", "H2", "0", "-", None, "South", "S"),
        ],
        pm_stations=[
            {"row_no": 2, "district_name": "North", "jan_average_pm25": "40"},
            {
                "row_no": 1,
                "district_name": "North",
                "jan_average_pm25": " - ",
                "feb_average_pm25": "10",
            },
        ],
        traffic_lights=[
            (1, "North Rd, North", 0.0, 0.0),
            (2, "North-South", 0.0, 0.0),
            (3, "north"),
        ],
        landed_files=[
            make_download_row(1, GREEN_SPACE_CSV, "green"),
            make_download_row(2, WASTE_CSV, "waste"),
            make_download_row(3, WASTE_CSV, "waste", status=503),
            make_download_row(4, DIRECTORY_CSV, "directory"),
        ],
        complaint_export=[
            make_export_row("a"),
            make_export_row("a", state="open", reported_at="2020-01-01 00:00:00"),
            make_export_row(
                "b",
                state=None,
                type="{light,road}",
                reported_at="2024-01-01 09:00:00+07:00",
            ),
            make_export_row(
                "c", state="open", comment="dark", reported_at="2024-01-01 05:00:00+07"
            ),
            *[make_export_row("x" * 21, district=None, type="{light}")] * 2,
            *[make_export_row("y" * 21, district="South", comment="")] * 2,
            make_export_row(None, type="{}"),
        ],
        model_terms=[(0, "", -1.0), (0, "dark", 1.0), (1, "", -1.0), (1, "hole", 2.0)],
    )


NULL_WASTE_ROWS = [(year, None, None) for year in range(54, 61)]

EXPECTED = {
    context.area_overview: [
        (
            "North",
            "Hill",
            3,
            "N",
            "10",
            "111",
            "Main St",
            "H",
            1.5,
            2_000,
            1_333.3,
            [None, 10.0, *[None] * 10],
            2,
        ),
        (
            "North",
            "Dale",
            1,
            "N",
            "10",
            "111",
            "Main St",
            *[None] * 4,
            [None, 10.0, *[None] * 10],
            2,
        ),
        ("Nowhere", "Hill", 1, *[None] * 9, 0),
    ],
    context.district_scorecard: [
        ("North", 4, 2, 25.0, 2.5, 0.0),
        ("South", 0, 1, None, None, None),
    ],
    context.complaints_per_capita: [
        ("North", "Hill", 3, 2_000, 1.5, 1.5, 2.0),
        ("South", "Hill", 0, None, 0.0, None, None),
    ],
    context.clean_green_space: [
        ("North", 1_200, 10.5, 2_000.0, 400, 2.5, None),
        ("North", 3, 1.0, 1.0, 1, 9.0, 1.0),
    ],
    context.waste_by_year: [
        *[
            ("10", "North", *year)
            for year in [(53, 1_460.0, 4.0), *NULL_WASTE_ROWS, (61, None, 0.0)]
        ],
        *[
            ("99", None, *year)
            for year in [(53, None, None), *NULL_WASTE_ROWS, (61, None, 7.0)]
        ],
    ],
    patterns.category_pairs: [
        ("drain", "road", 2, 2, 4, 1.0),
        ("light", "road", 1, 1, 4, 1.0),
    ],
    patterns.monthly_category_trend: [
        ("North", "road", date(2024, 1, 1), 1, 0, 1),
        ("North", "road", date(2024, 2, 1), 2, 1, 1),
        ("North", "road", date(2024, 4, 1), 1, 0, 1),
        ("North", "drain", date(2024, 1, 1), 1, 0, 1),
        ("North", "drain", date(2024, 4, 1), 1, 0, 1),
        ("North", "light", date(2024, 2, 1), 1, 0, 1),
    ],
    export.resolution_backlog: [
        ("North", 3, 1, 2, 1 / 3, at(2)),
        ("South", 1, 1, 0, 1.0, None),
        (None, 1, 1, 0, 1.0, None),
    ],
    prediction.classifier_quality: [
        ("light", 0, 0, 1, 3, 0.0, 0.0),
        ("road", 1, 3, 2, 3, 0.6, 0.5),
    ],
    loading.load_rejects: [
        (
            "y" * 21,
            "",
            at(10),
            "before.jpg",
            "after.jpg",
            13.75,
            100.5,
            "South",
            "Hill",
            ["road"],
            [1.0],
            "id_too_long",
        ),
    ],
    pages.directory_to_dimensions: [
        ("North", *[None] * 4, "Hill", None, "1,000", None, None),
        ("North", *[None] * 4, "Dale", *[None] * 4),
        ("South", "20", *[None] * 8),
    ],
}


@pytest.mark.parametrize("query", EXPECTED)
def test_report_matches_expected_rows(spark, town, query):
    assert_same_rows(query(spark, town), EXPECTED[query])


def test_district_top_categories_ignore_subdistrict_and_category_filters(spark, town):
    district_summary = (8, ["road", "drain", "light"], [5, 2, 1])
    activity_df = dashboard.area_activity(
        spark, town, subdistrict="Hill", categories=["drain", "light"]
    )
    assert_same_rows(
        activity_df,
        [
            ("North", "Hill", 3, FEBRUARY, 2, *district_summary),
            ("Nowhere", "Hill", 1, at(), 0, 0, [], []),
        ],
    )


def test_landing_preserves_single_column_null_rows_and_duplicate_column_names(
    spark, tmp_path
):
    files = [
        make_download_row(1, 'id\n1\n""\n2\n', "green"),
        make_download_row(2, "Area,area,a,a\n1,,3,4\n", "waste"),
    ]
    landed_df = downloads.land_open_data(
        spark, write_tables(tmp_path, landed_files=files)
    )
    expected_column_stats = [
        ("fact_green", "id", 3, 2),
        ("fact_waste", "Area", 1, 1),
        ("fact_waste", "area", 1, 0),
        ("fact_waste", "a", 1, 2),
    ]
    assert_same_rows(
        landed_df.filter("row_count > 0"),
        [
            (dataset, file_format, *stats)
            for dataset, *stats in expected_column_stats
            for file_format in ("parquet", "csv")
        ],
    )
