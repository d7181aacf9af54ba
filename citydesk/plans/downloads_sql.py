"""DuckDB reference SQL for the queries in ``downloads``."""

from citydesk.plans import shared_sql as shared

SNAPSHOT_EXPORT = f"""
    SELECT fetched_at AS snapshot_ts, count(*) AS files, sum(strlen(body))::BIGINT AS size_bytes,
           fetched_at = {shared.LATEST_EXPORT_TIME} AS is_latest
    FROM {shared.SUCCESSFUL_DOWNLOADS} WHERE dataset = 'export' GROUP BY fetched_at
"""

LAND_EXPORT = f"SELECT * FROM {shared.LATEST_EXPORT_RECORDS}"

AUDIT_CSV_RECORDS = f"""
    SELECT files.fetched_at AS snapshot_ts, count(fields) AS records,
           count(*) FILTER (len(fields) = len(header)) AS well_formed,
           count(*) FILTER (len(fields) < len(header)) AS too_few,
           count(*) FILTER (len(fields) > len(header)) AS too_many,
           count(*) FILTER (len(fields) = len(header) AND chr(10) IN array_to_string(fields, ''))
               AS multi_line
    FROM {shared.SUCCESSFUL_DOWNLOADS} AS files
    LEFT JOIN (SELECT * FROM {shared.CSV_LINES} WHERE line_no > 1) USING (file_id)
    WHERE files.dataset = 'export' GROUP BY files.fetched_at
"""

SNAPSHOT_CHANGES = f"""
    WITH tickets AS MATERIALIZED (
        SELECT fetched_at, ticket_id, count(*) FILTER ({shared.RESOLVED}) > 0 AS resolved,
               list_sort(list(DISTINCT json_array(
                   type, comment, photo, photo_after, coords, district,
                   subdistrict, state, last_activity, reported_at)::VARCHAR)) AS records
        FROM {shared.EXPORT_RECORDS} WHERE ticket_id IS NOT NULL GROUP BY ALL
    ), older AS (
        SELECT * FROM tickets WHERE fetched_at = (
            SELECT max(fetched_at) FROM {shared.SUCCESSFUL_DOWNLOADS}
            WHERE dataset = 'export' AND fetched_at < {shared.LATEST_EXPORT_TIME}
        )
    ), newer AS (SELECT * FROM tickets WHERE fetched_at = {shared.LATEST_EXPORT_TIME})
    SELECT ticket_id,
           CASE WHEN older.records IS NULL THEN 'added' WHEN newer.records IS NULL THEN 'removed'
                ELSE 'changed' END AS change,
           older.resolved AS was_resolved, newer.resolved AS is_resolved
    FROM older FULL JOIN newer USING (ticket_id) WHERE older.records IS DISTINCT FROM newer.records
"""

INGEST_FEED = f"""
    SELECT file_id, fetched_at, payload IS NOT NULL AS accepted, strlen(payload) AS size_bytes,
           CASE WHEN json_type(payload, '$.features') = 'ARRAY'
                THEN json_array_length(payload, '$.features')::INT END AS features_count,
           payload IS NOT NULL
               AND row_number() OVER (ORDER BY payload IS NULL, fetched_at DESC, file_id DESC) = 1
               AS is_latest
    FROM {shared.FEED_POLLS}
"""

FETCH_FEED_POLLS = f"""
    SELECT requested_at, file_id, fetched_at, payload
    FROM (SELECT DISTINCT fetched_at AS requested_at FROM {shared.FEED_POLLS})
    ASOF LEFT JOIN (
        SELECT * FROM {shared.FEED_POLLS} WHERE payload IS NOT NULL
        QUALIFY file_id = max(file_id) OVER (PARTITION BY fetched_at)
    ) ON requested_at >= fetched_at
"""

FEED_FEATURES = f"SELECT * EXCLUDE (fetched_at) FROM {shared.FEED_FEATURE_RECORDS}"

# One row per column of each well-formed line; ``value`` is null for the header line.
_CSV_CELLS = f"""(
    SELECT dataset, line_no, column_name, if(line_no > 1, nullif(field, ''), NULL) AS value
    FROM (SELECT dataset, line_no, unnest(header) AS column_name, unnest(fields) AS field
          FROM {shared.CSV_LINES} WHERE len(fields) = len(header))
)"""

INFER_CSV_TYPES = rf"""
    SELECT dataset, column_name,
           CASE WHEN bool_and(value SIMILAR TO '[+-]?\d+') THEN 'integer'
                WHEN bool_and(value SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)') THEN 'double'
                WHEN bool_and(value = coalesce(TRY_CAST(value AS DATE)::VARCHAR, '')) THEN 'date'
                ELSE 'string' END AS inferred_type,
           count(value) AS non_null
    FROM {_CSV_CELLS} WHERE dataset IN ('green', 'waste', 'traffic', 'directory') GROUP BY ALL
"""

_TRAFFIC_COLUMNS = (
    "survey_date",
    "junction",
    "time_band",
    "cars",
    "trucks",
    "buses",
    "note",
)

UNION_MONTHLY_TRAFFIC = f"""
    SELECT {", ".join(f"{shared.get_csv_field(name)} AS {name}" for name in _TRAFFIC_COLUMNS)}
    FROM {shared.CSV_RECORDS} WHERE dataset = 'traffic'
"""


def _count_non_empty_values(dataset: str, table: str) -> str:
    return f"""
        SELECT '{dataset}' AS dataset, column_name, row_count, filled FROM (
            UNPIVOT (SELECT count(*) AS row_count,
                            count(nullif(COLUMNS(* EXCLUDE (row_no))::VARCHAR, '')) FROM {table})
            ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE filled
        )
    """


LAND_OPEN_DATA = f"""
    SELECT dataset, unnest(['parquet', 'csv']) AS format, column_name, row_count, filled FROM (
        {_count_non_empty_values("fact_pm", "pm_stations")}
        UNION ALL {_count_non_empty_values("fact_traffic", "traffic_lights")}
        UNION ALL
        SELECT 'fact_' || dataset, column_name, row_count, count(value)
        FROM {_CSV_CELLS} JOIN (
            SELECT dataset, count_if(line_no > 1 AND len(fields) = len(header))::BIGINT AS row_count
            FROM {shared.CSV_LINES} GROUP BY dataset
        ) USING (dataset)
        WHERE dataset IN ('green', 'waste') GROUP BY ALL
    )
"""
