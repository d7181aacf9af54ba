"""DuckDB reference SQL for the queries in ``dashboard``, using their default arguments."""

from citydesk.plans import shared_sql as shared

_AREA_FILTER = "district = 'ลูมาริน' AND subdistrict = 'โนวาเซน'"
_RANKED_CATEGORIES = shared.rank_categories("complaint_store")
_HEX_COLORS = "['#ff0000', '#008000', '#0000ff', '#a0a0a0']"

_MENTIONS = """(
    SELECT *, unnest(categories) AS category,
           (generate_subscripts(categories, 1) - 1)::INT AS position
    FROM complaint_store
)"""

FILTER_OPTIONS = """
    SELECT *, row_number() OVER (PARTITION BY kind, parent ORDER BY choice)::INT AS position FROM (
        SELECT 'district' AS kind, '' AS parent, district AS choice FROM complaint_store
        UNION SELECT 'subdistrict', district, subdistrict FROM complaint_store
        UNION SELECT 'category', '', unnest(categories) FROM complaint_store
    )
"""

FILTER_COMPLAINTS = f"""
    SELECT * FROM {shared.STORE} WHERE {_AREA_FILTER} AND list_has_any(categories, ['ถนน', 'น้ำขัง'])
"""

PREVIEW_COMPLAINTS = f"""
    SELECT *, row_number() OVER (ORDER BY ticket_id)::INT AS position
    FROM {shared.STORE} WHERE {_AREA_FILTER} QUALIFY position <= 100
"""

COUNT_MATCHING = """
    SELECT 'ลูมาริน' AS district, 'ถนน' AS category, count(*) AS complaints
    FROM complaint_store AS stored
    WHERE stored.district = 'ลูมาริน' AND list_contains(categories, 'ถนน')
"""

CATEGORY_COUNTS = (
    f"SELECT district, category, mentions, rank AS position FROM {_RANKED_CATEGORIES}"
)

TOP_CATEGORIES = f"SELECT * FROM {_RANKED_CATEGORIES} WHERE rank <= 3"

MAP_POINTS = f"""
    SELECT ticket_id, position, district, latitude, longitude, category, complaint AS description,
           image AS before_image, image_after AS after_image,
           [[255, 0, 0], [0, 128, 0], [0, 0, 255], [160, 160, 160]][least(rank, 4)] AS color,
           {_HEX_COLORS}[least(rank, 4)] AS color_hex
    FROM {_MENTIONS} JOIN {_RANKED_CATEGORIES} USING (district, category)
"""

DISTRICT_PROBLEM_REPORT = f"""
    SELECT district, complaints, mentions, coalesce(leaders, []) AS top_categories,
           {_HEX_COLORS}[:len(top_categories)] AS legend_colors, center_latitude, center_longitude
    FROM (
        SELECT district, count(*) AS complaints, sum(len(categories))::BIGINT AS mentions
        FROM complaint_store GROUP BY district
    ) LEFT JOIN (
        SELECT district, list(category ORDER BY rank) AS leaders FROM {_RANKED_CATEGORIES}
        WHERE rank <= 3 GROUP BY district
    ) USING (district) LEFT JOIN (
        SELECT district, avg(latitude) FILTER (NOT isnan(latitude)) AS center_latitude,
               avg(longitude) FILTER (NOT isnan(longitude)) AS center_longitude
        FROM {_MENTIONS} GROUP BY district
    ) USING (district)
"""

AREA_ACTIVITY = f"SELECT * FROM {shared.summarize_area_activity(shared.STORE)}"
