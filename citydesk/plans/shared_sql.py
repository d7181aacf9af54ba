"""DuckDB SQL fragments shared by the reference queries.

They reimplement the rules as simply as possible, using different techniques from the Spark code
and none of its constants, so that comparing the two is an independent check.
"""

RESOLVED = "state = 'เสร็จสิ้น'"


def trim_whitespace(text: str) -> str:
    return rf"regexp_replace({text}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def number(text: str) -> str:
    return f"CASE WHEN isfinite(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS DOUBLE) END"


def grouped_number(text: str) -> str:
    return number(f"replace({text}, ',', '')")


def parse_grouped_count(text: str) -> str:
    return f"TRY_CAST({grouped_number(text)} AS BIGINT)"


def parse_export_time(text: str) -> str:
    """Parse an export time string into a UTC ``TIMESTAMP``."""
    stripped = rf"regexp_replace({text}, '\+\d\d$', '')"
    return rf"""CASE
        WHEN NOT regexp_matches({text}, '^\d{{4}}-\d\d-\d\d[ T]\d\d:\d\d') THEN NULL
        WHEN regexp_matches({stripped}, ':.*[+-]') THEN timezone('UTC', TRY_CAST({stripped} AS TIMESTAMPTZ))
        ELSE TRY_CAST({stripped} AS TIMESTAMP) END"""


def get_csv_field(name: str) -> str:
    """Look up a field by header name in a row of ``CSV_RECORDS``."""
    return f"nullif(fields[list_position(header, '{name}')], '')"


def locate_points(points: str) -> str:
    """Look up area names for each distinct ``longitude``/``latitude``, dropping unmatched points."""
    return f"""(
        WITH sides AS (
            SELECT *, (x2 - x1) * (latitude - y1) - (y2 - y1) * (longitude - x1) AS side
            FROM (SELECT DISTINCT longitude, latitude FROM {points} WHERE isfinite(longitude))
            JOIN {MAP_EDGES} ON latitude BETWEEN least(y1, y2) AND greatest(y1, y2)
        ), rings AS (
            SELECT longitude, latitude, feature_no, polygon_no, ring_no,
                   count_if((y1 > latitude) <> (y2 > latitude) AND (side > 0) = (y2 > y1)) % 2 = 1
                       AS inside,
                   bool_or(side = 0 AND longitude BETWEEN least(x1, x2) AND greatest(x1, x2))
                       AS on_edge
            FROM sides GROUP BY ALL
        ), containing AS (
            SELECT longitude, latitude, feature_no FROM rings
            GROUP BY longitude, latitude, feature_no, polygon_no
            HAVING bool_or(ring_no = 1 AND inside)
               AND NOT bool_or(on_edge OR (ring_no > 1 AND inside))
        )
        SELECT longitude, latitude, district AS e_district, subdistrict AS e_subdistrict
        FROM (SELECT longitude, latitude, min(feature_no) AS feature_no
              FROM containing GROUP BY ALL)
        JOIN {MAP_FEATURES} USING (feature_no)
        WHERE district IS NOT NULL AND subdistrict IS NOT NULL
    )"""


def score_texts(relation: str) -> str:
    """Compute the supplied model's logits and predictions for each distinct ``complaint``."""
    return f"""(
        SELECT complaint, list(logit ORDER BY output_no) AS logits,
               coalesce(list(output_no::INT ORDER BY output_no) FILTER (logit >= 0), [])
                   AS predicted_idx,
               coalesce(list(category ORDER BY output_no)
                        FILTER (logit >= 0 AND category IS NOT NULL), [])
                   AS predicted
        FROM (
            SELECT complaint, output_no, sum(if(contains(complaint, term), weight, 0)) AS logit
            FROM (SELECT DISTINCT complaint FROM {relation}), model_terms GROUP BY ALL
        ) LEFT JOIN {EXPORT_VOCABULARY} ON output_no = category_idx
        GROUP BY complaint
    )"""


def build_vocabulary(relation: str) -> str:
    return f"""(
        SELECT category, (row_number() OVER (ORDER BY category) - 1)::INT AS category_idx
        FROM (SELECT DISTINCT unnest(categories) AS category FROM {relation})
    )"""


def add_category_indices(relation: str) -> str:
    """Add ``new_idx``: each row's category indices in a vocabulary built from ``relation``."""
    return f"""(
        SELECT * EXCLUDE (labels),
               [(list_position(labels, item) - 1)::FLOAT FOR item IN categories] AS new_idx
        FROM (SELECT *, (SELECT list_sort(list(category)) FROM {build_vocabulary(relation)}) AS labels
              FROM {relation})
    )"""


def rank_categories(relation: str, partition_by: str = "district") -> str:
    return f"""(
        SELECT {partition_by},
               row_number() OVER (PARTITION BY {partition_by} ORDER BY count(*) DESC, category)::INT AS rank,
               category, count(*) AS mentions
        FROM (SELECT {partition_by}, unnest(categories) AS category FROM {relation}) GROUP BY {partition_by}, category
    )"""


def summarize_area_activity(relation: str) -> str:
    return f"""(
        SELECT areas.*, coalesce(total, 0) AS district_mentions,
               coalesce(names, []) AS top_categories, coalesce(counts, []) AS top_mentions
        FROM (
            SELECT district, subdistrict, count(*) AS complaints, max(timestamp) AS latest_at,
                   count(*) FILTER (list_has_any(categories, ['ถนน', 'น้ำขัง'])) AS matching
            FROM {relation} GROUP BY ALL
        ) AS areas LEFT JOIN (
            SELECT district, sum(mentions)::BIGINT AS total,
                   list(category ORDER BY rank)[:3] AS names,
                   list(mentions ORDER BY rank)[:3] AS counts
            FROM {rank_categories(relation)} GROUP BY district
        ) USING (district)
    )"""


def parse_export(export: str) -> str:
    return f"""(
        SELECT ticket_id, comment AS complaint, {parse_export_time("last_activity")} AS timestamp,
               photo AS image, photo_after AS image_after,
               TRY_CAST(split_part(coords, ',', 2) AS DOUBLE) AS latitude,
               TRY_CAST(split_part(coords, ',', 1) AS DOUBLE) AS longitude,
               district, subdistrict, state,
               [trim(item, ' ')
                FOR item IN string_split(regexp_extract(type, '(?s)[{{](.*)[}}]', 1), ',')
                IF trim(item, ' ') <> ''] AS categories
        FROM {export}
    )"""


def categorized(export: str) -> str:
    return f"""(
        SELECT * EXCLUDE (state) FROM {parse_export(export)}
        WHERE {RESOLVED} AND image_after IS NOT NULL AND len(categories) > 0
    )"""


def cleaned(export: str) -> str:
    return f"""(
        SELECT * RENAME (new_idx AS categories_idx)
        FROM {add_category_indices(categorized(export))} WHERE COLUMNS(*) IS NOT NULL
    )"""


STORE = (
    "(SELECT * REPLACE (timezone('UTC', timestamp) AS timestamp) FROM complaint_store)"
)
QUEUE = (
    "(SELECT * REPLACE (timezone('UTC', timestamp) AS timestamp) FROM untagged_queue)"
)
DOWNLOADS = (
    "(SELECT * REPLACE (timezone('UTC', fetched_at) AS fetched_at) FROM landed_files)"
)
SUCCESSFUL_DOWNLOADS = (
    f"(SELECT * FROM {DOWNLOADS} WHERE status = 200 AND body IS NOT NULL)"
)
LATEST_EXPORT_TIME = (
    f"(SELECT max(fetched_at) FROM {SUCCESSFUL_DOWNLOADS} WHERE dataset = 'export')"
)

EXPORT_VOCABULARY = build_vocabulary(parse_export("complaint_export"))

# One row per line of each CSV download; the header is line 1.
CSV_LINES = rf"""(
    SELECT *, first(fields) OVER (PARTITION BY file_id ORDER BY line_no) AS header
    FROM (
        SELECT file_id, dataset, fetched_at, line_no,
               [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
                FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*")+|[^,]*),', 1)] AS fields
        FROM (
            SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
            FROM (SELECT * EXCLUDE (body), regexp_extract_all(body, '(?:"[^"]*"|[^"\n])+') AS lines
                  FROM {SUCCESSFUL_DOWNLOADS} WHERE dataset <> 'feed')
        )
    )
)"""

CSV_RECORDS = f"""(
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_no)::INT AS record_no
    FROM {CSV_LINES} WHERE line_no > 1 AND len(fields) = len(header)
)"""

_EXPORT_COLUMNS = (
    "ticket_id type comment photo photo_after coords district subdistrict state last_activity "
    "reported_at"
).split()

EXPORT_RECORDS = f"""(
    SELECT fetched_at, {", ".join(f"{get_csv_field(name)} AS {name}" for name in _EXPORT_COLUMNS)}
    FROM {CSV_RECORDS} WHERE dataset = 'export'
)"""

LATEST_EXPORT_RECORDS = f"""(
    SELECT * EXCLUDE (fetched_at) FROM {EXPORT_RECORDS} WHERE fetched_at = {LATEST_EXPORT_TIME}
)"""

FEED_POLLS = f"""(
    SELECT file_id, fetched_at,
           CASE WHEN status = 200 AND json_valid(body) AND regexp_matches(body, '^[[:space:]]*[{{]')
                THEN body END AS payload
    FROM {DOWNLOADS} WHERE dataset = 'feed'
)"""

FEED_FEATURE_RECORDS = f"""(
    SELECT file_id, fetched_at, position, feature ->> '$.geometry.type' AS geometry_type,
           if(geometry_type = 'Point', feature ->> '$.geometry.coordinates[0]', NULL)::DOUBLE
               AS longitude,
           if(geometry_type = 'Point', feature ->> '$.geometry.coordinates[1]', NULL)::DOUBLE
               AS latitude,
           feature ->> '$.properties.ticket_id' AS ticket_id,
           feature ->> '$.properties.state' AS state,
           feature ->> '$.properties.last_activity' AS last_activity,
           feature ->> '$.properties.district' AS district,
           feature ->> '$.properties.comment' AS comment
    FROM (
        SELECT file_id, fetched_at, unnest(features) AS feature,
               (generate_subscripts(features, 1) - 1)::INT AS position
        FROM (SELECT *, json_extract(payload, '$.features[*]') AS features FROM {FEED_POLLS})
    )
)"""

MAP_FEATURES = f"""(
    SELECT feature_no, {trim_whitespace("replace(dname, 'เขต', '')")} AS district,
           {trim_whitespace("replace(sname, 'แขวง', '')")} AS subdistrict,
           CASE shape ->> 'type'
               WHEN 'Polygon' THEN [TRY_CAST(shape -> 'coordinates' AS DOUBLE[][][])]
               WHEN 'MultiPolygon' THEN TRY_CAST(shape -> 'coordinates' AS DOUBLE[][][][])
           END AS polygons
    FROM (SELECT *, TRY_CAST(geometry AS JSON) AS shape FROM boundaries)
)"""

MAP_RINGS = f"""(
    SELECT feature_no, polygon_no, unnest(rings) AS ring, generate_subscripts(rings, 1) AS ring_no
    FROM (SELECT *, unnest(polygons) AS rings, generate_subscripts(polygons, 1) AS polygon_no
          FROM {MAP_FEATURES})
)"""

MAP_EDGES = f"""(
    SELECT feature_no, polygon_no, ring_no, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
    FROM (
        SELECT *, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
        FROM (SELECT * FROM {MAP_RINGS}
              QUALIFY bool_and(len(ring) > 3 AND ring[1] = ring[-1]) OVER (PARTITION BY feature_no))
    )
)"""
