"""Queries for district reference data and complaint enrichment."""

from pyspark.sql import DataFrame, SparkSession

from citydesk.operators import area_facts, open_data
from citydesk.sources.tables import read_table, read_tables


def enrich_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich every stored complaint with its district and subdistrict attributes."""
    complaints, *dimensions = read_tables(
        spark, tables_dir, "complaint_store", "dim_district", "dim_subdistrict"
    )
    return area_facts.with_area_facts(
        complaints.select("ticket_id", *area_facts.AREA), *dimensions
    )


def area_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each area's dashboard overview: names, codes, population, PM2.5 and traffic lights."""
    tables = (
        "complaint_store",
        "dim_district",
        "dim_subdistrict",
        "pm_stations",
        "traffic_lights",
    )
    return area_facts.area_overview(*read_tables(spark, tables_dir, *tables))


def complaints_per_capita(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each subdistrict's complaints per thousand residents and per square kilometre."""
    tables = ("complaint_store", "dim_subdistrict")
    return area_facts.complaints_per_capita(*read_tables(spark, tables_dir, *tables))


def district_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return complaint, PM2.5, green space, waste and traffic light metrics per district."""
    tables = (
        "dim_district",
        "complaint_store",
        "pm_stations",
        "traffic_lights",
        "landed_files",
    )
    return area_facts.district_scorecard(*read_tables(spark, tables_dir, *tables))


def district_traffic_lights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match each district to the traffic lights whose location text contains its name."""
    lights, dim_district = read_tables(
        spark, tables_dir, "traffic_lights", "dim_district"
    )
    return open_data.match_lights_to_districts(
        lights, area_facts.district_facts(dim_district)
    )


def station_pm_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpivot the wide PM2.5 table into one typed row per station and month."""
    return open_data.unpivot_station_months(
        read_table(spark, tables_dir, "pm_stations")
    )


def district_pm_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the monthly PM2.5 series of each district's first station, with chart labels."""
    return open_data.build_district_pm_series(
        read_table(spark, tables_dir, "pm_stations")
    )


def clean_green_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the green-space file into typed metrics per district."""
    return open_data.parse_green_space(read_table(spark, tables_dir, "landed_files"))


def waste_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpivot the wide waste file into a yearly series per district."""
    tables = ("landed_files", "dim_district")
    return open_data.get_waste_by_district(*read_tables(spark, tables_dir, *tables))
