"""DuckDB SQL equivalents of the queries in ``loading``."""

from citydesk.plans import shared_sql as shared

_CLEANED = shared.cleaned("complaint_export")

_ID_TOO_LONG = "length(ticket_id) > 20"
_AREA_TOO_LONG = "(length(district) > 128 OR length(subdistrict) > 128)"
_CATEGORY_TOO_LONG = "list_max([length(item) FOR item IN categories]) > 128"


def _select_distinct_valid_rows(relation: str) -> str:
    return f"""(
        SELECT DISTINCT * FROM {relation}
        WHERE NOT ({_ID_TOO_LONG} OR {_AREA_TOO_LONG} OR {_CATEGORY_TOO_LONG})
    )"""


def _drop_conflicting_tickets(relation: str) -> str:
    return (
        f"(SELECT * FROM {relation} QUALIFY count(*) OVER (PARTITION BY ticket_id) = 1)"
    )


LOAD_COMPLAINT_STORE = f"""
    SELECT * FROM {shared.STORE}
    UNION ALL
    SELECT * FROM {_drop_conflicting_tickets(_select_distinct_valid_rows(_CLEANED))}
    WHERE ticket_id NOT IN (SELECT ticket_id FROM complaint_store)
"""

EXPORT_FILES_TO_STORE = f"""
    WITH landed AS MATERIALIZED {shared.LATEST_EXPORT_RECORDS}
    SELECT * FROM {_drop_conflicting_tickets(_select_distinct_valid_rows(shared.cleaned("landed")))}
"""

LOAD_REJECTS = f"""
    SELECT * REPLACE (coalesce(reason, 'conflicting_rows') AS reason) FROM (
        SELECT *, CASE WHEN {_ID_TOO_LONG} THEN 'id_too_long'
                       WHEN {_AREA_TOO_LONG} THEN 'area_too_long'
                       WHEN {_CATEGORY_TOO_LONG} THEN 'category_too_long' END AS reason
        FROM (SELECT DISTINCT * FROM {_CLEANED})
        QUALIFY reason IS NOT NULL OR count(*) OVER (PARTITION BY ticket_id, reason) > 1
    )
"""


def _build_upsert_query(target: str) -> str:
    return f"""
        WITH latest AS (
            SELECT * FROM {_select_distinct_valid_rows(_CLEANED)}
            QUALIFY timestamp = max(timestamp) OVER (PARTITION BY ticket_id)
        ), applied AS (
            SELECT candidate.*, if(stored.ticket_id IS NULL, 'inserted', 'updated') AS action
            FROM {_drop_conflicting_tickets("latest")} AS candidate
            LEFT JOIN {target} AS stored ON candidate.ticket_id = stored.ticket_id
            WHERE stored.ticket_id IS NULL OR candidate.timestamp > stored.timestamp
        )
        SELECT * FROM applied
        UNION ALL
        SELECT *, 'kept' FROM {target} WHERE ticket_id NOT IN (SELECT ticket_id FROM applied)
    """


UPSERT_COMPLAINT_STORE = _build_upsert_query(shared.STORE)

STORE_TO_DASHBOARD = f"""
    WITH loaded AS MATERIALIZED ({LOAD_COMPLAINT_STORE}),
    merged AS MATERIALIZED ({_build_upsert_query("loaded")}),
    posts AS MATERIALIZED (
        SELECT DISTINCT * FROM submissions WHERE COLUMNS(* EXCLUDE (image_after)) IS NOT NULL
    ), streamed AS MATERIALIZED (
        SELECT district, subdistrict, timestamp, categories FROM merged
        UNION ALL
        SELECT e_district, e_subdistrict, timezone('UTC', submitted_at),
               [name FOR name IN predicted IF length(name) <= 128]
        FROM posts JOIN {shared.locate_points("posts")} USING (longitude, latitude)
        JOIN {shared.score_texts("posts")} USING (complaint)
    )
    SELECT 'loaded' AS stage, * FROM {shared.summarize_area_activity("loaded")}
    UNION ALL SELECT 'merged', * FROM {shared.summarize_area_activity("merged")}
    UNION ALL SELECT unnest(['streamed', 'compacted']), * FROM {shared.summarize_area_activity("streamed")}
"""

VALIDATE_KEYED_APPEND = f"""
    SELECT ticket_id, rule, count(*) AS bad_rows
    FROM (
        UNPIVOT (
            SELECT ticket_id, {_ID_TOO_LONG} AS id_too_long, {_AREA_TOO_LONG} AS area_too_long,
                   {_CATEGORY_TOO_LONG} AS category_too_long,
                   count(*) OVER (PARTITION BY ticket_id) > 1 AS repeated_key,
                   ticket_id IN (SELECT ticket_id FROM complaint_store) AS already_stored
            FROM {_CLEANED}
        ) ON COLUMNS(* EXCLUDE (ticket_id)) INTO NAME rule VALUE broken
    ) WHERE broken GROUP BY ALL
"""

REINDEX_CATEGORIES = f"""
    SELECT ticket_id, categories, new_idx AS categories_idx,
           new_idx <> stored.categories_idx AS changed
    FROM {shared.add_category_indices("complaint_store")} AS stored
"""
