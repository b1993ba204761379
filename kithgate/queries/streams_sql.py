"""Expected final results of the queries in `streams`, expressed as DuckDB SQL over the complete feeds."""

from kithgate.queries.access_sql import VISIBILITY_CTE
from kithgate.queries.common_sql import (
    BASE_CTES,
    CACHE_ROWS,
    POLICY,
    DECISION_CTES,
    transitive_reach_cte,
    grants_cte,
)
from kithgate.queries.writes_sql import UPSERT_RELATIONSHIPS, UPSERTED

STREAM_RELATIONSHIP_CHANGES = UPSERT_RELATIONSHIPS

STREAM_ACCESS_CACHE = f"""
WITH RECURSIVE {BASE_CTES}, {UPSERTED}, {grants_cte(relationships="upserted")}, {transitive_reach_cte()}, {DECISION_CTES} {CACHE_ROWS}"""

STREAM_SUBSCRIPTION_STATUS = """
SELECT DISTINCT ON (group_id, contact_id) group_id, contact_id, id AS history_id, status, method, date
FROM subscription_history ORDER BY id DESC"""

STREAM_DAILY_SUBSCRIPTIONS = """
SELECT group_id, date::DATE AS event_day, count(DISTINCT id) FILTER (status = 'Added') AS added,
       count(DISTINCT id) FILTER (status IN ('Removed', 'Deleted')) AS removed,
       count(DISTINCT id) - added - removed AS pending
FROM subscription_history WHERE date IS NOT NULL GROUP BY 1, 2"""

STREAM_SECURE_RECORDS = f"""
WITH {POLICY}, {VISIBILITY_CTE}
SELECT user_id, id AS record_id, contact_id, record_type, ts FROM record JOIN sees USING (contact_id)
WHERE NOT everyone"""

STREAM_DENIAL_ALERTS = f"""
WITH {POLICY}
SELECT user_id, date_trunc('hour', ts) AS hour_start, count(*) AS requests, count(*) FILTER (NOT allowed) AS denied,
       count(DISTINCT contact_id) FILTER (NOT allowed) AS denied_contacts
FROM decision WHERE user_id IS NOT NULL GROUP BY ALL HAVING denied >= 10"""
