"""DuckDB SQL equivalents of the queries in ``export``."""

from citydesk.plans import shared_sql as shared

_PARSED = shared.parse_export("complaint_export")
_CATEGORIZED = shared.categorized("complaint_export")
_CLEANED = shared.cleaned("complaint_export")

PROFILE_EXPORT = """
    SELECT column_name, position, data_type, row_count, non_null, row_count - non_null AS null_count
    FROM (
        UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM complaint_export)
        ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE non_null
    ) JOIN (
        SELECT name AS column_name, cid AS position,
               if(type = 'VARCHAR', 'string', type) AS data_type
        FROM pragma_table_info('complaint_export')
    ) USING (column_name)
"""

PARSE_EXPORT_FIELDS = f"SELECT * FROM {_PARSED}"

CLEAN_COMPLAINTS = f"SELECT * FROM {_CLEANED}"

UNCATEGORIZED_COMPLAINTS = f"""
    SELECT * EXCLUDE (state, categories) FROM {_PARSED}
    WHERE {shared.RESOLVED} AND image_after IS NOT NULL AND len(categories) = 0
"""

NULL_COUNTS = rf"""
    SELECT count(*) - count(COLUMNS('(.*)')) AS '\1_null_count'
    FROM (SELECT * RENAME (new_idx AS categories_idx)
          FROM {shared.add_category_indices(_CATEGORIZED)})
"""

DROP_AUDIT = f"""
    SELECT *, categorized_rows - kept_rows AS dropped_rows FROM (
        SELECT count(*) AS raw_rows,
               count(photo_after) FILTER ({shared.RESOLVED}) AS resolved_rows,
               (SELECT count(*) FROM {_CATEGORIZED}) AS categorized_rows,
               (SELECT count(*) FROM {_CLEANED}) AS kept_rows
        FROM complaint_export
    )
"""

EXPORT_TOP_CATEGORIES = (
    f"SELECT * FROM {shared.rank_categories(_CLEANED)} WHERE rank <= 3"
)

CATEGORY_VOCABULARY = f"""
    SELECT category, whole.category_idx, resolved.category_idx AS resolved_idx,
           whole.category_idx IS NOT DISTINCT FROM resolved.category_idx AS same_idx
    FROM {shared.EXPORT_VOCABULARY} AS whole
    LEFT JOIN {shared.build_vocabulary(_CATEGORIZED)} AS resolved USING (category)
"""

RESOLUTION_BACKLOG = f"""
    SELECT district, count(DISTINCT ticket_id) AS tickets,
           count(DISTINCT ticket_id) FILTER (resolved) AS resolved_tickets,
           count(DISTINCT ticket_id) FILTER (NOT resolved) AS open_tickets,
           resolved_tickets / tickets AS resolved_share,
           min({shared.parse_export_time("reported_at")}) FILTER (NOT resolved) AS oldest_open
    FROM (
        SELECT *, count(*) FILTER ({shared.RESOLVED}) OVER (PARTITION BY district, ticket_id) > 0
                      AS resolved
        FROM complaint_export WHERE ticket_id IS NOT NULL
    ) GROUP BY district
"""
