"""DuckDB SQL equivalents of the queries in ``handover``."""

from citydesk.plans import shared_sql as shared

COMPLAINTS_TO_CSV = (
    f"SELECT * REPLACE (nullif(image_after, '') AS image_after) FROM {shared.STORE}"
)

COMPLAINTS_TO_JSON = f"SELECT * FROM {shared.STORE}"

PUBLISH_TO_DATABASE = f"""
    SELECT * REPLACE (if(isfinite(latitude), latitude, NULL) AS latitude,
                      if(isfinite(longitude), longitude, NULL) AS longitude)
    FROM {shared.STORE}
"""

READ_DATABASE_QUERY = f"""
    SELECT rtrim(district, ' ') AS district, rtrim(subdistrict, ' ') AS subdistrict,
           count(*) AS complaints, min(timestamp) AS first_at, max(timestamp) AS last_at
    FROM {shared.STORE} GROUP BY ALL
"""
