"""DuckDB SQL equivalents of the exact (non-approximate) queries in ``patterns``."""

from citydesk.plans import shared_sql as shared

_WITH_VALID_COORDINATES = f"(SELECT * FROM {shared.STORE} WHERE abs(latitude) <= 90 AND abs(longitude) <= 180)"

EXPLODE_CATEGORIES = f"""
    SELECT ticket_id, (place - 1)::INT AS position, category,
           categories_idx[place]::INT AS category_idx,
           timestamp, district, subdistrict
    FROM (SELECT *, unnest(categories) AS category, generate_subscripts(categories, 1) AS place
          FROM {shared.STORE})
    WHERE category <> ''
"""

REGROUP_CATEGORIES = f"""
    SELECT ticket_id, timestamp, district, subdistrict,
           list(category ORDER BY position) AS categories,
           list(category_idx::FLOAT ORDER BY position) AS categories_idx
    FROM ({EXPLODE_CATEGORIES}) GROUP BY ALL
"""

MONTHLY_CATEGORY_TREND = f"""
    WITH counts AS (
        SELECT district, category, date_trunc('month', timestamp)::DATE AS month,
               count(DISTINCT ticket_id) AS complaints
        FROM (SELECT *, unnest(categories) AS category FROM {shared.STORE}) GROUP BY ALL
    )
    SELECT counts.*, coalesce(earlier.complaints, 0) AS previous_complaints,
           counts.complaints - previous_complaints AS change
    FROM counts LEFT JOIN counts AS earlier
        ON earlier.district = counts.district AND earlier.category = counts.category
       AND earlier.month + INTERVAL 1 MONTH = counts.month
"""

CATEGORY_PAIRS = """
    WITH members AS (
        SELECT *, count(*) OVER (PARTITION BY category) AS complaints
        FROM (SELECT DISTINCT ticket_id, unnest(categories) AS category FROM complaint_store)
    )
    SELECT *, together * (SELECT count(DISTINCT ticket_id) FROM members)
                  / (complaints_a * complaints_b) AS lift
    FROM (
        SELECT a.category AS category_a, b.category AS category_b, count(*) AS together,
               a.complaints AS complaints_a, b.complaints AS complaints_b
        FROM members AS a JOIN members AS b ON a.ticket_id = b.ticket_id AND a.category < b.category
        GROUP BY ALL
    )
"""

RECURRING_PROBLEMS = f"""
    WITH reports AS (
        SELECT floor(2048 * longitude)::BIGINT AS cell_x, floor(2048 * latitude)::BIGINT AS cell_y,
               unnest(list_distinct(categories)) AS category, timestamp
        FROM {_WITH_VALID_COORDINATES}
    ), gaps AS (
        SELECT *, timestamp > lag(timestamp) OVER spot + INTERVAL 168 HOURS AS after_gap
        FROM reports
        WINDOW spot AS (PARTITION BY cell_x, cell_y, category ORDER BY timestamp)
    ), episodes AS (
        SELECT *, count(*) FILTER (after_gap) OVER spot AS episode FROM gaps
        WINDOW spot AS (PARTITION BY cell_x, cell_y, category ORDER BY timestamp)
    )
    SELECT cell_x, cell_y, category, min(timestamp) AS first_at, max(timestamp) AS last_at,
           count(*) AS complaints
    FROM episodes GROUP BY cell_x, cell_y, category, episode HAVING count(*) >= 2
"""
