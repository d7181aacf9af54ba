"""Queries that build the district directory from encyclopedia pages and a previous crawl's CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citydesk.jobs.directory import land_directory, write_dimensions
from citydesk.operators import directory
from citydesk.sources.files import read_parquet
from citydesk.sources.tables import read_table, read_tables
from citydesk.workspace import make_unique_path


def _read_district_pages(
    spark: SparkSession, tables_dir: str, *parts: str
) -> DataFrame:
    pages = read_table(spark, tables_dir, "district_pages")
    return directory.parse_pages(pages.filter(~F.col("is_index")), *parts)


def extract_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract district page links from the layout tables of the index pages."""
    return directory.extract_district_links(
        read_table(spark, tables_dir, "district_pages")
    )


def extract_infobox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract names, codes, address, population and density from district pages with a title."""
    pages = _read_district_pages(spark, tables_dir, "title", "infobox")
    return pages.filter(F.col("title").isNotNull()).select(
        "url", *directory.extract_infobox_fields()
    )


def extract_section_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract each page's worship, education, heritage, commerce, transport and agency lists."""
    return _read_district_pages(spark, tables_dir, "sections").select(
        "url", *directory.extract_place_lists()
    )


def extract_subdistrict_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the rows of each district page's subdistrict table."""
    pages = directory.with_subdistricts(
        _read_district_pages(spark, tables_dir, "data_table")
    )
    return pages.select("url", F.inline_outer("subdistricts")).filter(
        F.col("position") > 0
    )


def district_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the district/subdistrict directory from linked pages and save it as Parquet and CSV."""
    output_dir = make_unique_path(spark, "directory")
    land_directory(read_table(spark, tables_dir, "district_pages"), output_dir)
    return read_parquet(spark, f"{output_dir}/parquet")


def directory_skipped_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the links the directory skips because they are broken or the page has no title."""
    output_dir = make_unique_path(spark, "directory")
    land_directory(read_table(spark, tables_dir, "district_pages"), output_dir)
    return read_parquet(spark, f"{output_dir}/skipped")


def directory_to_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and join the dashboard's district/subdistrict dimensions from the previous crawl."""
    output_dir = make_unique_path(spark, "dimensions")
    write_dimensions(read_table(spark, tables_dir, "landed_files"), output_dir)
    districts, subdistricts = read_tables(
        spark, output_dir, "dim_district", "dim_subdistrict"
    )
    return districts.join(
        subdistricts.drop("district_english_name"), "district_name", "left"
    )


def parse_directory_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the previous crawl's records with their six stringified lists parsed into arrays."""
    return directory.parse_directory_records(
        read_table(spark, tables_dir, "landed_files")
    )


def district_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each district's notable places from the previous crawl, or a placeholder if none."""
    return directory.get_district_places(read_table(spark, tables_dir, "landed_files"))
