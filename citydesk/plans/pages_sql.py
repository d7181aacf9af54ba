"""DuckDB SQL equivalents of the queries in ``pages`` that do not parse HTML."""

from citydesk.plans import shared_sql as shared


def _get_field_or_placeholder(header: str) -> str:
    field = shared.get_csv_field(header)
    is_missing = f"coalesce({shared.trim_whitespace(field)}, '') IN ('', '[]', 'na', 'NA', '-', 'NaN')"
    return f"if({is_missing}, 'ไม่มี', {field})"


DISTRICT_PLACES = f"""
    SELECT {shared.get_csv_field("District_Thai_Name")} AS district,
           {_get_field_or_placeholder("District_Place_of_worship")} AS worship,
           {_get_field_or_placeholder("District_Education_location")} AS education,
           {_get_field_or_placeholder("District_Cultural_heritage")} AS heritage,
           {_get_field_or_placeholder("District_Commercial_areas")} AS commerce,
           {_get_field_or_placeholder("District_Transportation")} AS transport
    FROM {shared.CSV_RECORDS} WHERE dataset = 'directory' AND district IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY district ORDER BY file_id, record_no) = 1
"""


def _select_csv_fields(*headers: str) -> str:
    return ", ".join(
        f"{shared.get_csv_field(header)} AS {header.lower()}" for header in headers
    )


DIRECTORY_TO_DIMENSIONS = f"""
    WITH records AS MATERIALIZED (
        SELECT *, {shared.get_csv_field("District_Thai_Name")} AS district_name,
               {shared.get_csv_field("SubDistrict_Thai_Name")} AS subdistrict_name
        FROM {shared.CSV_RECORDS} WHERE dataset = 'directory' AND district_name IS NOT NULL
    ), districts AS (
        SELECT district_name, {_select_csv_fields("District_Geocode", "District_English_Name")},
               {_select_csv_fields("District_Postal_Code", "District_Office_Address")}
        FROM records
        QUALIFY row_number() OVER (PARTITION BY district_name ORDER BY file_id, record_no) = 1
    ), subdistricts AS (
        SELECT district_name, subdistrict_name,
               {_select_csv_fields("SubDistrict_English_Name", "SubDistrict_Area")},
               {_select_csv_fields("SubDistrict_Population_2566", "SubDistrict_Density_2566")}
        FROM records WHERE subdistrict_name IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY district_name, subdistrict_name ORDER BY file_id, record_no
        ) = 1
    )
    SELECT * FROM districts LEFT JOIN subdistricts USING (district_name)
"""
