"""Parse the district directory from encyclopedia pages or from the CSV of a previous crawl."""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citydesk.functions.columns import evaluate_once
from citydesk.functions.numbers import (
    ascii_digits,
    parse_grouped_count,
    parse_grouped_number,
)
from citydesk.functions.printed_lists import parse_printed_list
from citydesk.functions.text import (
    DISTRICT_WORD,
    drop_name_prefix,
    fill_placeholder,
    first_match,
    trim_white_space,
)
from citydesk.operators.ranking import get_first_per_key
from citydesk.operators.sizing import repartition_if_small
from citydesk.schemas import DIM_DISTRICT, DIM_SUBDISTRICT
from citydesk.sources.downloads import (
    FILE_ORDER,
    parse_csv_records,
    get_successful_downloads,
)
from citydesk.sources.html import extract_page_parts
from citydesk.workspace import materialize

SITE_ROOT = "https://wiki.example"

# Romanised district names start with the romanised word for "district".
ROMANIZED_DISTRICT_PREFIX = "Khet "

# Thai labels and units used to identify infobox rows.
ROMANIZED_NAME_LABEL = "อักษรโรมัน"
POSTAL_CODE_LABEL = "รหัสไปรษณีย์"
GEOCODE_LABEL = "รหัสภูมิศาสตร์"
ADDRESS_LABEL = "ที่อยู่"
TOTAL_LABEL = "ทั้งหมด"
POPULATION_UNIT = "คน"
DENSITY_LABEL = "ความหนาแน่น"
DENSITY_UNIT = "คน/ตร.กม."

# Heading keywords that identify each topic's list of places.
TOPIC_KEYWORDS = {
    "worship": ("วัด", "มัสยิด", "ศาลเจ้า"),
    "education": ("โรงเรียน", "มหาวิทยาลัย", "วิทยาลัยของรัฐ", "สถาบันการศึกษา"),
    "heritage": ("วัง", "อนุสาวรีย์"),
    "commerce": ("ตลาด", "ศูนย์การค้า"),
    "transport": ("คมนาคม",),
    "agencies": ("ราชการ", "หน่วยงาน"),
}

# Column headers of a page's subdistrict table.
SUBDISTRICT_HEADERS = {
    "sub_thai_name": "อักษรไทย",
    "sub_english_name": "อักษรโรมัน",
    "sub_area": "พื้นที่ (ตร.กม.)",
    "sub_population": "จำนวนประชากร (ธันวาคม 2566)",
    "sub_density": "ความหนาแน่นประชากร (ธันวาคม 2566)",
}

# District name and place list columns in the CSV of a previous crawl.
CSV_NAME_COLUMN = "District_Thai_Name"
CSV_LIST_COLUMNS = {
    "worship": "District_Place_of_worship",
    "education": "District_Education_location",
    "heritage": "District_Cultural_heritage",
    "commerce": "District_Commercial_areas",
    "transport": "District_Transportation",
    "agencies": "District_Agency",
}
DASHBOARD_TOPICS = ("worship", "education", "heritage", "commerce", "transport")

# Source columns in that CSV for the dashboard's area dimension tables.
CSV_DIMENSION_COLUMNS = {
    "district_name": CSV_NAME_COLUMN,
    "district_geocode": "District_Geocode",
    "district_english_name": "District_English_Name",
    "district_postal_code": "District_Postal_Code",
    "district_office_address": "District_Office_Address",
    "subdistrict_name": "SubDistrict_Thai_Name",
    "subdistrict_english_name": "SubDistrict_English_Name",
    "subdistrict_area": "SubDistrict_Area",
    "subdistrict_population_2566": "SubDistrict_Population_2566",
    "subdistrict_density_2566": "SubDistrict_Density_2566",
}


def parse_pages(pages: DataFrame, *parts: str) -> DataFrame:
    """Parse each fetched page once into ``url`` and ``parts`` (see ``sources.html.PART_EXTRACTORS``)."""
    fetched = repartition_if_small(pages.filter(F.col("html").isNotNull()))
    parsed = fetched.select(
        "url", evaluate_once(extract_page_parts(F.col("html"), parts)).alias("parts")
    )
    return parsed.select("url", "parts.*")


def extract_district_links(pages: DataFrame, site_root: str = SITE_ROOT) -> DataFrame:
    """Extract links with a title and href from index page layout tables, keeping duplicates."""
    return (
        parse_pages(pages.filter("is_index"), "links")
        .select(F.col("url").alias("index_url"), F.inline("links"))
        .filter((F.col("title") != "") & (F.col("href") != ""))
        .select("index_url", "title", F.concat(F.lit(site_root), "href").alias("url"))
    )


def extract_infobox_fields() -> list[Column]:
    """Return columns for a district's names, codes, address, population and density.

    The Thai name comes from the page ``title``; other fields use the last matching ``infobox`` row.
    """

    def last_non_null(extract: Callable[[Column], Column]) -> Column:
        return F.try_element_at(
            F.array_compact(F.transform("infobox", extract)), F.lit(-1)
        )

    def get_cell_by_header(label: str) -> Column:
        return last_non_null(
            lambda row: F.when(row["header"].contains(label), row["cell"])
        )

    def extract_after_label(label: str, pattern: str) -> Column:
        return last_non_null(
            lambda row: first_match(row["text"], rf"{label}\s*{pattern}")
        )

    def extract_population(row: Column) -> Column:
        is_total = row["text"].contains(TOTAL_LABEL) & row["text"].contains(
            POPULATION_UNIT
        )
        return F.when(is_total, first_match(row["cell"], r"([\d,]+)"))

    density = extract_after_label(
        DENSITY_LABEL, rf"([\d,.]+)\s*{re.escape(DENSITY_UNIT)}"
    )
    romanized_name = get_cell_by_header(ROMANIZED_NAME_LABEL)
    return [
        drop_name_prefix(F.col("title"), len(DISTRICT_WORD)).alias("thai_name"),
        drop_name_prefix(romanized_name, len(ROMANIZED_DISTRICT_PREFIX)).alias(
            "english_name"
        ),
        extract_after_label(POSTAL_CODE_LABEL, r"(\d{5})").alias("postal_code"),
        extract_after_label(GEOCODE_LABEL, r"(\d+)").alias("geocode"),
        trim_white_space(get_cell_by_header(ADDRESS_LABEL)).alias("office_address"),
        parse_grouped_count(ascii_digits(last_non_null(extract_population))).alias(
            "population"
        ),
        parse_grouped_number(ascii_digits(density)).alias("density"),
    ]


def extract_place_lists() -> list[Column]:
    """Return one column per topic with the items of ``sections`` whose heading matches a keyword."""

    def extract_items(keywords: tuple[str, ...]) -> Column:
        matching = F.filter(
            "sections", lambda section: section["heading"].rlike("|".join(keywords))
        )
        return F.flatten(matching["items"])

    return [
        extract_items(keywords).alias(topic)
        for topic, keywords in TOPIC_KEYWORDS.items()
    ]


def with_subdistricts(pages: DataFrame) -> DataFrame:
    """Parse ``data_table`` into ``subdistricts``: structs of ``position`` and five string fields.

    The table's first column is a row number and is skipped. For duplicate headers, the last one
    with a cell in the row is used. A missing header or cell yields an empty string. The result is
    null if there are no headers.
    """

    def get_cell_by_header(header: str, cells: Column) -> Column:
        matching = F.filter(
            cells, lambda _, index: F.get("headers", index - 1) == header
        )
        return F.coalesce(
            trim_white_space(F.try_element_at(matching, F.lit(-1))), F.lit("")
        )

    def parse_row(cells: Column, row_index: Column) -> Column:
        fields = [
            get_cell_by_header(header, cells).alias(name)
            for name, header in SUBDISTRICT_HEADERS.items()
        ]
        return F.struct((row_index + 1).alias("position"), *fields)

    data_headers = F.slice("data_table.headers", 2, len(SUBDISTRICT_HEADERS))
    data_rows = F.filter(
        "data_table.rows", lambda cells, index: (index > 0) & (F.size(cells) > 0)
    )
    return (
        pages.withColumn("headers", F.transform(data_headers, trim_white_space))
        .withColumn(
            "subdistricts",
            F.when(F.size("headers") > 0, F.transform(data_rows, parse_row)),
        )
        .drop("data_table", "headers")
    )


def parse_directory_records(downloads: DataFrame) -> DataFrame:
    """Parse the directory CSV, converting its six stringified list columns to arrays."""
    columns = [CSV_NAME_COLUMN, *CSV_LIST_COLUMNS.values()]
    records = parse_csv_records(
        get_successful_downloads(downloads, "directory"), columns, FILE_ORDER
    ).select(
        *FILE_ORDER,
        F.col(CSV_NAME_COLUMN).alias("district"),
        *[
            parse_printed_list(F.col(name)).alias(topic)
            for topic, name in CSV_LIST_COLUMNS.items()
        ],
    )
    return records.withColumn("first_worship", F.get("worship", 0))


def get_district_places(downloads: DataFrame) -> DataFrame:
    """Return the stringified lists of each district's first record, with placeholders if missing."""
    columns = [
        CSV_NAME_COLUMN,
        *[CSV_LIST_COLUMNS[topic] for topic in DASHBOARD_TOPICS],
    ]
    records = (
        parse_csv_records(
            get_successful_downloads(downloads, "directory"), columns, FILE_ORDER
        )
        .toDF(*FILE_ORDER, "district", *DASHBOARD_TOPICS)
        .filter(F.col("district").isNotNull())
    )
    return get_first_per_key(records, ["district"], FILE_ORDER).select(
        "district",
        *[fill_placeholder(F.col(topic)).alias(topic) for topic in DASHBOARD_TOPICS],
    )


def build_area_dimensions(downloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the district and subdistrict dimensions from each area's first directory record."""
    records = (
        parse_csv_records(
            get_successful_downloads(downloads, "directory"),
            [*CSV_DIMENSION_COLUMNS.values()],
            FILE_ORDER,
        )
        .toDF(*FILE_ORDER, *CSV_DIMENSION_COLUMNS)
        .filter(F.col("district_name").isNotNull())
    )
    areas = get_first_per_key(
        records, ["district_name", "subdistrict_name"], FILE_ORDER
    )
    areas = materialize(areas, "directory-areas")
    return (
        get_first_per_key(areas, ["district_name"], FILE_ORDER).select(
            DIM_DISTRICT.names
        ),
        areas.filter(F.col("subdistrict_name").isNotNull()).select(
            DIM_SUBDISTRICT.names
        ),
    )
