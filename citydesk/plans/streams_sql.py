"""DuckDB reference SQL for the final results of the ``streams`` queries that assign no IDs."""

from citydesk.plans import shared_sql as shared

_AREAS = shared.locate_points("untagged_queue")

STREAM_GEOTAG = f"""
    SELECT queue.*, e_district AS district, e_subdistrict AS subdistrict
    FROM {shared.QUEUE} AS queue JOIN {_AREAS} USING (longitude, latitude)
"""

STREAM_CLASSIFY = f"""
    SELECT stored.* REPLACE ([name FOR name IN predicted IF length(name) <= 128] AS categories,
                             predicted_idx::FLOAT[] AS categories_idx)
    FROM {shared.STORE} AS stored JOIN {shared.score_texts("complaint_store")} USING (complaint)
"""

STREAM_DAILY_DISTRICT_COUNTS = f"""
    SELECT timestamp::DATE AS day, e_district AS district, count(*) AS complaints
    FROM {shared.QUEUE} LEFT JOIN {_AREAS} USING (longitude, latitude) GROUP BY ALL
"""

STREAM_TOP_CATEGORIES = f"""
    SELECT * FROM {shared.rank_categories("complaint_store", "district, subdistrict")}
    WHERE rank <= 3
"""

STREAM_FEED_TICKET_STATE = f"""
    SELECT ticket_id, state, activity AS last_activity, min(fetched_at) OVER ticket AS first_seen,
           max(fetched_at) OVER ticket AS last_seen, count(*) OVER ticket AS sightings
    FROM (SELECT *, {shared.parse_export_time("last_activity")} AS activity FROM {shared.FEED_FEATURE_RECORDS})
    WHERE ticket_id IS NOT NULL
    WINDOW ticket AS (PARTITION BY ticket_id)
    QUALIFY row_number() OVER (
        ticket ORDER BY activity DESC NULLS LAST, file_id DESC, position DESC
    ) = 1
"""

STREAM_MERGE_SNAPSHOTS = f"""
    SELECT ticket_id, state, last_activity, min(fetched_at) OVER ticket AS first_snapshot,
           fetched_at AS last_snapshot, fetched_at < {shared.LATEST_EXPORT_TIME} AS withdrawn
    FROM {shared.EXPORT_RECORDS} WHERE ticket_id IS NOT NULL
    WINDOW ticket AS (PARTITION BY ticket_id)
    QUALIFY row_number() OVER (
        ticket ORDER BY fetched_at DESC, last_activity DESC NULLS LAST, state DESC NULLS LAST
    ) = 1
"""
