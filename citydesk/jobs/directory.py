"""Building the district-by-subdistrict directory from fetched pages."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citydesk.jobs.concurrency import run_concurrently
from citydesk.jobs.reporting import reported
from citydesk.operators import directory
from citydesk.operators.joins import skew_join
from citydesk.sources.files import write_parquet, write_parquet_and_csv
from citydesk.sources.tables import table_path
from citydesk.workspace import materialize


@dataclass(frozen=True)
class DirectoryReport:
    rows_written: int
    links_skipped: int


@dataclass(frozen=True)
class DimensionsReport:
    districts: int
    subdistricts: int


def land_directory(
    pages: DataFrame, output_dir: str, site_root: str = directory.SITE_ROOT
) -> DirectoryReport:
    """Join index page links to their target pages and write one row per link and subdistrict.

    A page without subdistricts still produces one row. Dead links and links to untitled pages are
    written to ``output_dir/skipped``. Pages are parsed before the join, so only the extracted
    fields are shuffled. The join result is materialized to avoid reparsing for each output.
    """
    links = materialize(directory.extract_district_links(pages, site_root), "links")
    parsed_pages = directory.parse_pages(
        pages, "title", "infobox", "sections", "data_table"
    )
    page_fields = directory.with_subdistricts(parsed_pages).select(
        "url",
        *directory.extract_infobox_fields(),
        *directory.extract_place_lists(),
        "subdistricts",
        F.lit(True).alias("fetched"),
    )
    joined = materialize(
        skew_join(links, page_fields, ["url"]).select(
            "index_url", "title", *page_fields.columns
        ),
        "followed-links",
    )
    has_title = F.col("thai_name").isNotNull()
    rows = joined.filter(has_title).select("*", F.inline_outer("subdistricts"))
    reason = F.when(F.col("fetched"), "untitled").otherwise("dead")
    skipped = joined.filter(~has_title).select(*links.columns, reason.alias("reason"))
    counts = run_concurrently(
        pages.sparkSession,
        lambda: write_parquet_and_csv(
            rows.drop("title", "subdistricts", "fetched"), output_dir
        ),
        lambda: write_parquet(skipped, f"{output_dir}/skipped"),
    )
    return reported(DirectoryReport(*counts))


def write_dimensions(downloads: DataFrame, tables_dir: str) -> DimensionsReport:
    """Overwrite the ``dim_district`` and ``dim_subdistrict`` tables from the directory CSV."""
    districts, subdistricts = directory.build_area_dimensions(downloads)
    counts = run_concurrently(
        downloads.sparkSession,
        lambda: write_parquet(districts, table_path(tables_dir, "dim_district")),
        lambda: write_parquet(subdistricts, table_path(tables_dir, "dim_subdistrict")),
    )
    return reported(DimensionsReport(*counts))
