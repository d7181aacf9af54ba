"""Enrich complaints with district and subdistrict attributes.

Reports aggregate complaints by area before joining, so both sides of each join have one row per
area and cannot be skewed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citydesk.functions.numbers import parse_grouped_count, parse_grouped_number
from citydesk.operators import open_data
from citydesk.operators.joins import lookup_join
from citydesk.operators.ranking import get_first_per_key
from citydesk.sources.downloads import FILE_ORDER

AREA = ["district", "subdistrict"]


def district_facts(dim_district: DataFrame) -> DataFrame:
    """Select each district's English name, codes and office address."""
    return dim_district.select(
        F.col("district_name").alias("district"),
        "district_english_name",
        "district_geocode",
        "district_postal_code",
        "district_office_address",
    )


def subdistrict_facts(dim_subdistrict: DataFrame) -> DataFrame:
    """Select each subdistrict's English name and parsed area, population and density.

    Subdistrict names are not unique, so the join key is ``AREA``.
    """
    return dim_subdistrict.select(
        F.col("district_name").alias("district"),
        F.col("subdistrict_name").alias("subdistrict"),
        "subdistrict_english_name",
        parse_grouped_number(F.col("subdistrict_area")).alias("area"),
        parse_grouped_count(F.col("subdistrict_population_2566")).alias("population"),
        parse_grouped_number(F.col("subdistrict_density_2566")).alias("density"),
    )


def with_area_facts(
    df: DataFrame, dim_district: DataFrame, dim_subdistrict: DataFrame
) -> DataFrame:
    """Append district and subdistrict attributes to each row. Unmatched rows get nulls."""
    joined_df = lookup_join(df, district_facts(dim_district), ["district"])
    joined_df = lookup_join(joined_df, subdistrict_facts(dim_subdistrict), AREA)
    return joined_df.select(
        *df.columns, *[c for c in joined_df.columns if c not in df.columns]
    )


def _count_complaints(complaints: DataFrame, group_cols: list[str]) -> DataFrame:
    return complaints.groupBy(group_cols).agg(F.count("*").alias("complaints"))


def _count_lights(lights: DataFrame, districts: DataFrame) -> DataFrame:
    matches = open_data.match_lights_to_districts(lights, districts)
    return matches.groupBy("district").agg(F.count("*").alias("traffic_lights"))


def area_overview(
    complaints: DataFrame,
    dim_district: DataFrame,
    dim_subdistrict: DataFrame,
    stations: DataFrame,
    lights: DataFrame,
) -> DataFrame:
    """Build the dashboard overview for every area that has complaints."""
    air_quality = open_data.get_first_station_averages(stations).drop("row_no")
    overview = with_area_facts(
        _count_complaints(complaints, AREA), dim_district, dim_subdistrict
    )
    return (
        overview.join(air_quality, "district", "left")
        .join(_count_lights(lights, complaints), "district", "left")
        .fillna({"traffic_lights": 0})
    )


def complaints_per_capita(
    complaints: DataFrame, dim_subdistrict: DataFrame
) -> DataFrame:
    """Compute each known subdistrict's complaints per 1,000 residents and per square kilometre."""
    joined_df = subdistrict_facts(dim_subdistrict).join(
        _count_complaints(complaints, AREA), AREA, "left"
    )
    return joined_df.fillna({"complaints": 0}).select(
        *AREA,
        "complaints",
        "population",
        "area",
        F.try_divide(F.col("complaints") * 1000.0, "population").alias(
            "per_1000_residents"
        ),
        F.try_divide("complaints", "area").alias("per_sq_km"),
    )


def district_scorecard(
    dim_district: DataFrame,
    complaints: DataFrame,
    stations: DataFrame,
    lights: DataFrame,
    downloads: DataFrame,
) -> DataFrame:
    """Report complaints, traffic lights, PM2.5, green space and latest daily waste by district.

    Every known district is included. If a file lists a district twice, the first record is used.
    """
    districts = dim_district.select("district_name", "district_geocode").toDF(
        "district", "dcode"
    )
    green_space = open_data.parse_green_space(downloads, FILE_ORDER).select(
        *FILE_ORDER, "district", F.col("sqm_per_person").alias("green_sqm_per_person")
    )
    waste = open_data.unpivot_waste_years(
        downloads, open_data.WASTE_YEARS[-1:], FILE_ORDER
    )
    return (
        districts.join(_count_complaints(complaints, ["district"]), "district", "left")
        .join(_count_lights(lights, districts), "district", "left")
        .join(open_data.mean_pm25(stations), "district", "left")
        .join(
            get_first_per_key(green_space, ["district"], FILE_ORDER), "district", "left"
        )
        .join(get_first_per_key(waste, ["dcode"], FILE_ORDER), "dcode", "left")
        .select(
            "district",
            "complaints",
            "traffic_lights",
            "mean_pm25",
            "green_sqm_per_person",
            "garbage_per_day",
        )
        .fillna({"complaints": 0, "traffic_lights": 0})
    )
