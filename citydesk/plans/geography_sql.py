"""DuckDB SQL equivalents of the queries in ``geography``."""

from citydesk.plans import shared_sql as shared

LOAD_BOUNDARIES = f"""
    SELECT feature_no, district, subdistrict, vertices IS NOT NULL AS usable,
           shape.* EXCLUDE (feature_no)
    FROM {shared.MAP_FEATURES} LEFT JOIN (
        SELECT feature_no, max(polygon_no)::INT AS polygons,
               (count(DISTINCT (polygon_no, ring_no)) FILTER (ring_no > 1))::INT AS holes,
               (count(*) + count(DISTINCT (polygon_no, ring_no)))::INT AS vertices,
               min(x1) AS min_longitude, max(x1) AS max_longitude,
               min(y1) AS min_latitude, max(y1) AS max_latitude
        FROM {shared.MAP_EDGES} GROUP BY feature_no
    ) AS shape USING (feature_no)
"""

CHECK_RECORDED_AREAS = f"""
    SELECT ticket_id, district, subdistrict, e_district, e_subdistrict,
           district = e_district AND subdistrict = e_subdistrict AS agrees
    FROM complaint_store
    LEFT JOIN {shared.locate_points("complaint_store")} USING (longitude, latitude)
"""

LOCATION_MATCH_RATE = f"""
    SELECT count(*) AS records_processed, count(e_district) AS records_with_valid_location,
           if(count(*) = 0, 0, count(e_district) / count(*)) AS location_match_rate
    FROM untagged_queue
    LEFT JOIN {shared.locate_points("untagged_queue")} USING (longitude, latitude)
"""

LOCATE_TRAFFIC_LIGHTS = f"""
    WITH lights AS (SELECT row_no, lat AS latitude, long AS longitude FROM traffic_lights)
    SELECT lights.*, e_subdistrict, e_district
    FROM lights LEFT JOIN {shared.locate_points("lights")} USING (longitude, latitude)
"""

BACKFILL_MISSING_AREAS = f"""
    WITH lacking AS (
        SELECT *, TRY_CAST(split_part(coords, ',', 1) AS DOUBLE) AS longitude,
               TRY_CAST(split_part(coords, ',', 2) AS DOUBLE) AS latitude
        FROM complaint_export WHERE district IS NULL OR subdistrict IS NULL
    )
    SELECT ticket_id, coords, coalesce(e_district, district) AS district,
           coalesce(e_subdistrict, subdistrict) AS subdistrict, e_district IS NOT NULL AS recovered
    FROM lacking LEFT JOIN {shared.locate_points("lacking")} USING (longitude, latitude)
"""
