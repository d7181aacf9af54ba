"""DuckDB reference SQL for the queries in ``context``."""

from citydesk.plans import shared_sql as shared
from citydesk.plans.shared_sql import (
    get_csv_field,
    parse_grouped_count,
    grouped_number,
    number,
)

_MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()

_DISTRICTS = """(
    SELECT district_name AS district, district_english_name, district_geocode, district_postal_code,
           district_office_address
    FROM dim_district
)"""

_SUBDISTRICTS = f"""(
    SELECT district_name AS district, subdistrict_name AS subdistrict, subdistrict_english_name,
           {grouped_number("subdistrict_area")} AS area,
           {parse_grouped_count("subdistrict_population_2566")} AS population,
           {grouped_number("subdistrict_density_2566")} AS density
    FROM dim_subdistrict
)"""

_LIGHT_COUNT = """(
    SELECT count(*) FROM traffic_lights WHERE contains(location_traffic_light, district)
)"""

_GREEN_SPACE = f"""(
    SELECT file_id, record_no,
           {shared.trim_whitespace(f"replace({get_csv_field('dis_trict')}, 'เขต', '')")} AS district,
           {parse_grouped_count(get_csv_field("amount"))} AS sites,
           {grouped_number(get_csv_field("Area size (sq.m.)"))} AS green_sqm,
           {grouped_number(get_csv_field("Area size district (sq.m.)"))} AS district_sqm,
           {parse_grouped_count(get_csv_field("Population"))} AS population,
           {grouped_number(get_csv_field("Green space ratio (sq.m./person)"))} AS sqm_per_person,
           {grouped_number(get_csv_field("Percentage green space per district area"))} AS green_percent,
           {get_csv_field("id")} AS id
    FROM {shared.CSV_RECORDS} WHERE dataset = 'green'
)"""

_WASTE = f"""(
    SELECT file_id, record_no, {get_csv_field("dcode")} AS dcode, year_no,
           {grouped_number("fields[list_position(header, 'garbage' || year_no)]")} AS garbage,
           {grouped_number("fields[list_position(header, 'garbageperday' || year_no)]")}
               AS garbage_per_day
    FROM (SELECT *, unnest(range(53, 62))::INT AS year_no FROM {shared.CSV_RECORDS}
          WHERE dataset = 'waste')
)"""


def _build_monthly_array(suffix: str, parse=number) -> str:
    return "[" + ", ".join(parse(f"{month}_{suffix}") for month in _MONTHS) + "]"


ENRICH_COMPLAINTS = f"""
    SELECT * FROM (SELECT ticket_id, district, subdistrict FROM complaint_store)
    LEFT JOIN {_DISTRICTS} USING (district) LEFT JOIN {_SUBDISTRICTS} USING (district, subdistrict)
"""

AREA_OVERVIEW = f"""
    SELECT *,
           (SELECT arg_min({_build_monthly_array("average_pm25")}, row_no) FROM pm_stations
            WHERE district_name = district) AS pm_averages,
           {_LIGHT_COUNT} AS traffic_lights
    FROM (SELECT district, subdistrict, count(*) AS complaints FROM complaint_store GROUP BY ALL)
    LEFT JOIN {_DISTRICTS} USING (district) LEFT JOIN {_SUBDISTRICTS} USING (district, subdistrict)
"""

COMPLAINTS_PER_CAPITA = f"""
    SELECT district, subdistrict, count(ticket_id) AS complaints, population, area,
           1000 * complaints / nullif(population, 0) AS per_1000_residents,
           complaints / nullif(area, 0) AS per_sq_km
    FROM {_SUBDISTRICTS} LEFT JOIN complaint_store USING (district, subdistrict)
    GROUP BY district, subdistrict, population, area
"""

DISTRICT_SCORECARD = f"""
    SELECT district,
           (SELECT count(*) FROM complaint_store WHERE district = known.district) AS complaints,
           {_LIGHT_COUNT} AS traffic_lights,
           (SELECT list_avg(flatten(list({_build_monthly_array("average_pm25", grouped_number)})))
            FROM pm_stations WHERE district_name = district) AS mean_pm25,
           (SELECT first(sqm_per_person ORDER BY file_id, record_no) FROM {_GREEN_SPACE}
            WHERE district = known.district) AS green_sqm_per_person,
           (SELECT first(garbage_per_day ORDER BY file_id, record_no) FROM {_WASTE}
            WHERE dcode = district_geocode AND year_no = 61) AS garbage_per_day
    FROM {_DISTRICTS} AS known
"""

DISTRICT_TRAFFIC_LIGHTS = """
    SELECT district_name AS district, row_no, location_traffic_light AS location,
           lat AS latitude, long AS longitude
    FROM dim_district JOIN traffic_lights ON contains(location_traffic_light, district_name)
"""

STATION_PM_MONTHS = f"""
    SELECT row_no, unnest(range(1, 13))::INT AS month_no, district_name AS district, location,
           unnest({_build_monthly_array("lowest_pm25")}) AS lowest,
           unnest({_build_monthly_array("highest_pm25")}) AS highest,
           unnest({_build_monthly_array("average_pm25")}) AS average,
           unnest({_build_monthly_array("day_exceeding_month")}) AS days_exceeding
    FROM pm_stations WHERE trim(id, ' ') SIMILAR TO '[0-9]+'
"""

DISTRICT_PM_SERIES = f"""
    SELECT district_name AS district, unnest(range(1, 13))::INT AS month_no,
           unnest(['ม.ค.', 'ก.พ.', 'มี.ค.', 'เม.ย.', 'พ.ค.', 'มิ.ย.',
                   'ก.ค.', 'ส.ค.', 'ก.ย.', 'ต.ค.', 'พ.ย.', 'ธ.ค.']) AS month_label,
           unnest({_build_monthly_array("average_pm25")}) AS average_pm25, row_no
    FROM pm_stations
    WHERE district_name IS NOT NULL
      AND row_no IN (SELECT min(row_no) FROM pm_stations GROUP BY district_name)
"""

CLEAN_GREEN_SPACE = f"SELECT * EXCLUDE (file_id, record_no, id) FROM {_GREEN_SPACE} WHERE id IS NOT NULL"

WASTE_BY_YEAR = f"""
    SELECT dcode, district_name AS district, year_no, garbage, garbage_per_day
    FROM {_WASTE} LEFT JOIN dim_district ON dcode = district_geocode
"""
