"""Parse the city's open data into typed tables: PM2.5, traffic lights, green space and waste."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citydesk.functions.columns import literal_array, named
from citydesk.functions.numbers import (
    parse_grouped_count,
    parse_grouped_number,
    parse_number,
)
from citydesk.functions.text import DISTRICT_WORD, strip_area_word
from citydesk.operators.joins import lookup_join
from citydesk.operators.ranking import get_first_per_key, add_row_numbers
from citydesk.operators.substrings import join_contained_terms
from citydesk.schemas import MONTHS, PM_MEASURES, PM_STATIONS
from citydesk.sources.downloads import (
    FILE_ORDER,
    parse_csv_records,
    get_successful_downloads,
)

# Standard Thai month abbreviations, January first.
MONTH_LABELS = "ม.ค. ก.พ. มี.ค. เม.ย. พ.ค. มิ.ย. ก.ค. ส.ค. ก.ย. ต.ค. พ.ย. ธ.ค.".split()

# (output column, source header, parser) for each metric in the green-space file.
GREEN_SPACE_METRICS = (
    ("sites", "amount", parse_grouped_count),
    ("green_sqm", "Area size (sq.m.)", parse_grouped_number),
    ("district_sqm", "Area size district (sq.m.)", parse_grouped_number),
    ("population", "Population", parse_grouped_count),
    ("sqm_per_person", "Green space ratio (sq.m./person)", parse_grouped_number),
    ("green_percent", "Percentage green space per district area", parse_grouped_number),
)

# The waste file uses the last two digits of the Buddhist Era year.
WASTE_YEARS = range(53, 62)


def parse_stations_csv(files: DataFrame) -> DataFrame:
    """Parse downloaded CSVs into the station table, mapping ``PM2.5`` in headers to ``pm25``."""
    columns = [name for name in PM_STATIONS.names if name != "row_no"]
    headers = [name.replace("pm25", "PM2.5") for name in columns]
    records = parse_csv_records(files, headers, FILE_ORDER).toDF(*FILE_ORDER, *columns)
    return add_row_numbers(records, [], FILE_ORDER, "row_no").select(PM_STATIONS.names)


def get_raw_monthly_values(measure: str) -> Column:
    """Return an array of the twelve unparsed values for one of ``PM_MEASURES``, January first."""
    return F.array(*[f"{month}_{PM_MEASURES[measure]}" for month in MONTHS])


def unpivot_station_months(stations: DataFrame) -> DataFrame:
    """Unpivot to twelve typed rows per station, dropping blank and footnote rows (no numeric ID)."""
    monthly_values = F.arrays_zip(
        *[get_raw_monthly_values(measure).alias(measure) for measure in PM_MEASURES]
    )
    return (
        stations.filter(F.col("id").rlike(r"\A *[0-9]+ *\z"))
        .select(
            "row_no",
            "district_name",
            "location",
            F.posexplode(monthly_values).alias("place", "texts"),
        )
        .select(
            "row_no",
            (F.col("place") + 1).alias("month_no"),
            F.col("district_name").alias("district"),
            "location",
            *[
                parse_number(F.col("texts")[measure]).alias(measure)
                for measure in PM_MEASURES
            ],
        )
    )


def get_first_station_averages(stations: DataFrame) -> DataFrame:
    """Return each district's first station row with its twelve monthly ``pm_averages``."""
    station_averages = stations.filter(F.col("district_name").isNotNull()).select(
        F.col("district_name").alias("district"),
        "row_no",
        get_raw_monthly_values("average").alias("pm_averages"),
    )
    first_stations = get_first_per_key(station_averages, ["district"], ["row_no"])
    return first_stations.withColumn(
        "pm_averages", F.transform("pm_averages", parse_number)
    )


def build_district_pm_series(stations: DataFrame) -> DataFrame:
    """Explode :func:`get_first_station_averages` into twelve labelled rows per district for charts."""
    monthly_averages = get_first_station_averages(stations).select(
        "*", F.posexplode("pm_averages").alias("place", "average_pm25")
    )
    return monthly_averages.select(
        "district",
        (F.col("place") + 1).alias("month_no"),
        literal_array(MONTH_LABELS, "string")[F.col("place")].alias("month_label"),
        "average_pm25",
        "row_no",
    )


def mean_pm25(stations: DataFrame) -> DataFrame:
    """Compute each district's unweighted mean of the monthly averages across all its stations."""
    monthly_averages = stations.select(
        F.col("district_name").alias("district"),
        F.explode(get_raw_monthly_values("average")).alias("text"),
    )
    mean = F.avg(parse_grouped_number(F.col("text")))
    return monthly_averages.groupBy("district").agg(mean.alias("mean_pm25"))


def match_lights_to_districts(lights: DataFrame, districts: DataFrame) -> DataFrame:
    """Join each traffic light to every ``district`` whose name is a substring of its location."""
    district_names = districts.select("district").dropna().distinct()
    return join_contained_terms(
        lights, "location_traffic_light", district_names
    ).select(
        "district",
        "row_no",
        F.col("location_traffic_light").alias("location"),
        F.col("lat").alias("latitude"),
        F.col("long").alias("longitude"),
    )


def parse_green_space(
    downloads: DataFrame, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse green-space metrics per district, dropping the total row, which has no ID."""
    headers = ["id", "dis_trict", *[header for _, header, _ in GREEN_SPACE_METRICS]]
    records = parse_csv_records(
        get_successful_downloads(downloads, "green"), headers, keep_columns
    )
    return records.filter(F.col("id").isNotNull()).select(
        *keep_columns,
        strip_area_word(F.col("dis_trict"), DISTRICT_WORD).alias("district"),
        *[
            parse(named(header)).alias(name)
            for name, header, parse in GREEN_SPACE_METRICS
        ],
    )


def unpivot_waste_years(
    downloads: DataFrame,
    years: Sequence[int] = WASTE_YEARS,
    keep_columns: Sequence[str] = (),
) -> DataFrame:
    """Unpivot the wide waste file to one row per record and year; ``dcode`` is the district geocode."""
    headers_by_year = {
        year: (f"garbage{year}", f"garbageperday{year}") for year in years
    }
    headers = [
        "dcode",
        *[header for pair in headers_by_year.values() for header in pair],
    ]
    year_structs = [
        F.expr(f"struct({year} AS year_no, {total} AS total, {daily} AS daily)")
        for year, (total, daily) in headers_by_year.items()
    ]
    records = parse_csv_records(
        get_successful_downloads(downloads, "waste"), headers, keep_columns
    )
    return records.select(
        *keep_columns, "dcode", F.inline(F.array(*year_structs))
    ).select(
        *keep_columns,
        "dcode",
        "year_no",
        parse_grouped_number(F.col("total")).alias("garbage"),
        parse_grouped_number(F.col("daily")).alias("garbage_per_day"),
    )


def get_waste_by_district(downloads: DataFrame, dim_district: DataFrame) -> DataFrame:
    """Join :func:`unpivot_waste_years` to district names; unmatched geocodes get a null name."""
    district_names = dim_district.select("district_geocode", "district_name").toDF(
        "dcode", "district"
    )
    return lookup_join(
        unpivot_waste_years(downloads), district_names, ["dcode"]
    ).select("dcode", "district", "year_no", "garbage", "garbage_per_day")
