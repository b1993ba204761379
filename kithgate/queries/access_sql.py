"""DuckDB SQL reference implementations of the queries in `access`."""

from kithgate.queries.access import CACHE_AGE
from kithgate.queries.common_sql import (
    BASE_CTES,
    CACHE_ROWS,
    CASCADING_POLICY,
    AS_OF_DATE,
    NOT_ENDED,
    POLICY,
    grants_cte,
)

GRANT_ARCS = f"""
WITH {grants_cte()}
SELECT src AS source_id, dst AS target_id, bool_or(edit) AS can_edit, count(DISTINCT id) AS relationships
FROM arc GROUP BY ALL"""

DIRECT_ACCESS = f"WITH {grants_cte()} SELECT DISTINCT user_id, dst AS contact_id FROM capability JOIN arc ON src = user_id"

INHERITED_ACCESS = (
    f"WITH {POLICY} SELECT user_id, contact_id, depth FROM reach WHERE action = 'view'"
)

ACCESS_CLOSURE = f"WITH RECURSIVE {CASCADING_POLICY} SELECT user_id, contact_id, depth FROM reach WHERE action = 'view'"

EDIT_CLOSURE = f"WITH RECURSIVE {CASCADING_POLICY} SELECT user_id, contact_id, depth FROM reach WHERE action = 'edit'"

ACCESS_PATHS = f"""
WITH RECURSIVE {CASCADING_POLICY},
shortest(user_id, contact_id, depth, path) AS (
    SELECT user_id, dst, 1, [user_id, dst] FROM capability JOIN arc ON src = user_id
    UNION
    SELECT s.user_id, dst, w.depth, list_append(path, dst)
    FROM shortest s JOIN alive ON alive.id = s.contact_id JOIN arc ON src = s.contact_id
    JOIN reach w ON w.user_id = s.user_id AND w.action = 'view' AND w.contact_id = dst AND w.depth = s.depth + 1
)
SELECT user_id, contact_id, depth, array_to_string(min(path), '>') AS path FROM shortest GROUP BY 1, 2, 3"""

ACCESS_SCOPE = """
SELECT user_id, operation_code,
       CASE WHEN edit_all OR view_all AND operation_code IN (2, 5) THEN 'all'
            WHEN edit_assigned OR view_assigned AND operation_code IN (2, 5) THEN 'assigned'
            ELSE 'none' END AS access_scope
FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS operation_code FROM capability)"""

ACCESS_DECISIONS = f"WITH {POLICY} SELECT request_id, allowed, rule FROM decision"

CASCADING_ACCESS_DECISIONS = f"""
WITH RECURSIVE {CASCADING_POLICY}
SELECT request_id, allowed, rule, if(rule = 'assigned', depth, NULL) AS depth FROM decision"""

_SECOND_DEGREE = """
step AS (
    SELECT contact_id_a AS src, contact_id_b AS dst, true AS forward FROM contact_relationship
    WHERE is_active AND is_permission_a_b
    UNION
    SELECT contact_id_b, contact_id_a, false FROM contact_relationship WHERE is_active AND is_permission_b_a
),
second_degree AS (
    SELECT user_id, t.dst AS contact_id FROM capability JOIN step s ON s.src = user_id
    JOIN step t ON t.src = s.dst AND t.forward = s.forward JOIN contact m ON m.id = t.src
    WHERE access_deleted OR NOT m.is_deleted
    UNION
    SELECT user_id, t.dst FROM capability JOIN step s ON s.src = user_id
    JOIN step t ON t.dst = s.dst AND t.forward != s.forward JOIN contact m ON m.id = t.src
    WHERE access_deleted OR NOT m.is_deleted
)"""

_LEGACY_RULES = f"""
{grants_cte("undated", when="true")},
origin AS (SELECT user_id, contact_id FROM reach WHERE action = 'view' UNION SELECT user_id, user_id FROM capability),
beyond AS (
    SELECT user_id, 'view' AS action, dst FROM origin JOIN undated ON src = contact_id
    UNION
    SELECT user_id, 'edit', contact_id_b FROM origin JOIN contact_relationship ON contact_id_a = contact_id
    WHERE is_active AND is_permission_a_b
),
legacy_rule AS (
    SELECT q.request_id,
           CASE WHEN u.user_id IS NULL OR c.id IS NULL THEN 'unknown'
                WHEN c.id = u.user_id AND if(q.action = 'view', view_self, edit_self) THEN 'self'
                WHEN c.is_deleted AND access_deleted THEN 'deleted'
                WHEN edit_all OR view_all AND q.action = 'view' THEN 'all'
                WHEN q.action = 'edit' AND edit_assigned IS NOT TRUE THEN 'none'
                WHEN (NOT c.is_deleted OR access_deleted) AND EXISTS (
                    FROM contact_relationship r WHERE r.is_active AND r.contact_id_a = c.id
                    AND (r.contact_id_b = u.user_id AND is_permission_b_a OR r.contact_id_b = c.id
                        AND is_permission_a_b)
                ) THEN 'direct'
                WHEN (NOT c.is_deleted OR access_deleted)
                 AND EXISTS (FROM second_degree s WHERE s.user_id = u.user_id AND s.contact_id = c.id) THEN 'direct'
                WHEN NOT c.is_deleted AND b.dst IS NOT NULL THEN 'extended'
                ELSE 'none' END AS rule
    FROM request q
    LEFT JOIN capability u ON u.user_id = q.user_id
    LEFT JOIN contact c ON c.id = q.contact_id
    LEFT JOIN beyond b ON b.user_id = q.user_id AND b.action = q.action AND b.dst = q.contact_id
    WHERE q.action IN ('view', 'edit')
),
legacy AS (SELECT request_id, rule NOT IN ('unknown', 'none') AS allowed, rule FROM legacy_rule)"""

LEGACY_DECISION_CTES = f"second_degree AS (FROM reach WHERE false), {_LEGACY_RULES}"

LEGACY_ACCESS_DECISIONS = f"WITH {POLICY}, {LEGACY_DECISION_CTES} FROM legacy"

LEGACY_CASCADING_ACCESS_DECISIONS = (
    f"WITH RECURSIVE {CASCADING_POLICY}, {_SECOND_DEGREE}, {_LEGACY_RULES} FROM legacy"
)

_CANDIDATES = """
candidate AS (
    SELECT DISTINCT batch_id, user_id, action, contact_id FROM request
    WHERE action IN ('view', 'edit') AND user_id IS NOT NULL
)"""

ALLOW_LISTS = f"""
WITH {POLICY}, {_CANDIDATES}
SELECT batch_id, user_id, action, count(k.contact_id) AS candidates, count(may.contact_id) AS permitted,
       coalesce(string_agg(may.contact_id::VARCHAR, ',' ORDER BY may.contact_id), '') AS permitted_ids
FROM candidate k LEFT JOIN may USING (user_id, action, contact_id) GROUP BY ALL"""

LEGACY_ALLOW_LISTS = f"""
WITH {BASE_CTES}, {_CANDIDATES}, {_SECOND_DEGREE},
listed AS (FROM candidate JOIN asker USING (user_id, action) JOIN capability USING (user_id)),
unhidden AS (SELECT l.* FROM listed l JOIN contact c ON c.id = l.contact_id WHERE deleted OR NOT c.is_deleted)
SELECT batch_id, user_id, action, user_id AS contact_id FROM listed WHERE NOT everyone
UNION
SELECT batch_id, user_id, action, contact_id FROM unhidden k
WHERE everyone OR edit_assigned AND (
    EXISTS (FROM candidate o JOIN step ON src = o.contact_id WHERE forward AND dst = k.contact_id
            AND o.batch_id = k.batch_id AND o.user_id = k.user_id AND o.action = k.action)
    OR EXISTS (FROM step WHERE NOT forward AND src = k.user_id AND dst = k.contact_id)
    OR EXISTS (FROM second_degree s WHERE s.user_id = k.user_id AND s.contact_id = k.contact_id)
)"""

REFRESH_ACCESS_CACHE = f"WITH RECURSIVE {CASCADING_POLICY} {CACHE_ROWS}"

INDEXED_ACCESS_CACHE = REFRESH_ACCESS_CACHE

INDEXED_ACCESS_DECISIONS = (
    f"WITH RECURSIVE {CASCADING_POLICY} SELECT request_id, allowed, rule FROM decision"
)

VISIBLE_CONTACTS = f"""
WITH {POLICY},
way AS (
    SELECT user_id, contact_id, 'grant' AS way FROM reach WHERE action = 'view'
    UNION SELECT id, employer_id, 'rule' FROM contact
    UNION SELECT primary_contact_id, id, 'rule' FROM contact
)
SELECT user_id, contact_id, bool_or(way = 'rule') AS by_rule, bool_or(way = 'grant') AS by_grant
FROM way JOIN asker USING (user_id) JOIN contact c ON c.id = contact_id
WHERE action = 'view' AND assigned AND NOT everyone AND (deleted OR NOT c.is_deleted) GROUP BY ALL"""

RELATED_CANDIDATES = f"""
WITH {BASE_CTES}, {grants_cte()}, {_CANDIDATES},
near AS (
    SELECT user_id, access_deleted, dst AS contact_id, 1 AS degree
    FROM capability JOIN arc ON src = user_id AND edit JOIN contact c ON c.id = dst
    WHERE access_deleted OR NOT c.is_deleted
),
far AS (
    SELECT user_id, access_deleted, dst, 2 FROM near JOIN arc ON src = contact_id AND edit JOIN contact c ON c.id = dst
    WHERE access_deleted OR NOT c.is_deleted
)
SELECT user_id, contact_id, min(degree) AS degree
FROM (FROM near UNION ALL FROM far) SEMI JOIN candidate USING (user_id, contact_id) GROUP BY ALL"""

PERMISSIONED_CONTACTS = f"""
SELECT DISTINCT user_id, c.id AS contact_id, sort_name
FROM capability JOIN contact_relationship r ON contact_id_a = user_id
JOIN relationship_type t ON t.id = relationship_type_id JOIN contact c ON c.id = contact_id_b
WHERE is_active AND is_permission_a_b AND {NOT_ENDED} AND contact_type_b = 'Organization'
  AND NOT is_deleted AND contains(lower(sort_name), 'r')"""

VISIBILITY_CTE = """
sees AS (
    SELECT user_id, contact_id, everyone FROM may JOIN asker USING (user_id, action) JOIN alive ON id = contact_id
    WHERE action = 'view'
)"""

SECURE_RECORDS = f"""
WITH {POLICY}, {VISIBILITY_CTE}
SELECT user_id, id AS record_id, contact_id, record_type, amount
FROM record JOIN sees USING (contact_id) WHERE NOT everyone"""

SECURE_RECORDS_FROM_CACHE = f"""
WITH stale AS ({REFRESH_ACCESS_CACHE.replace(AS_OF_DATE, f"({AS_OF_DATE} - {CACHE_AGE.days})")}), fresh AS ({REFRESH_ACCESS_CACHE}),
cached AS (
    SELECT user_id, contact_id FROM stale
    UNION
    SELECT user_id, contact_id FROM fresh ANTI JOIN stale USING (user_id) WHERE operation = 'View'
)
SELECT DISTINCT user_id, r.id AS record_id, contact_id, record_type, amount, c.is_deleted IS FALSE AS is_listed
FROM cached JOIN capability USING (user_id) JOIN contact_record r USING (contact_id) JOIN contact c ON c.id = contact_id
WHERE (view_all OR edit_all) IS NOT TRUE"""

SECURE_TWO_PARTY_RECORDS = f"""
WITH {POLICY}, {VISIBILITY_CTE}
SELECT a.user_id, id AS record_id, a.contact_id, source_contact_id
FROM record JOIN sees a USING (contact_id) JOIN sees b ON b.user_id = a.user_id AND b.contact_id = source_contact_id
WHERE NOT a.everyone"""

RECORD_AUDIENCE_SIZES = f"""
WITH {POLICY}, {VISIBILITY_CTE}
SELECT id AS record_id, count(b.user_id) AS viewers
FROM record r LEFT JOIN sees a ON a.contact_id = r.contact_id AND NOT a.everyone
LEFT JOIN sees b ON b.user_id = a.user_id AND b.contact_id = coalesce(source_contact_id, r.contact_id)
GROUP BY ALL"""

SECURED_USER_EXTRACT = f"""
WITH cached AS ({REFRESH_ACCESS_CACHE}),
asking AS (
    SELECT user_id, (view_all OR edit_all) IS TRUE AS everyone, count(DISTINCT request_id) AS requests
    FROM capability LEFT JOIN user_request USING (user_id) GROUP BY ALL
),
seen AS (
    SELECT u.user_id, c.id AS contact_id
    FROM (SELECT DISTINCT ON (everyone) * FROM asking ORDER BY requests DESC, user_id) u, contact c
    WHERE NOT is_deleted AND (everyone OR EXISTS (FROM cached k WHERE k.user_id = u.user_id AND k.contact_id = c.id))
),
about(table_name, id, contact_id, other_id) AS (
    SELECT 'contact_relationship', id, contact_id_a, contact_id_b FROM contact_relationship
    UNION SELECT 'contact_record', id, contact_id, source_contact_id FROM contact_record
    UNION SELECT 'contact', id, id, NULL FROM contact
    UNION SELECT 'membership', id, contact_id, NULL FROM membership
    UNION SELECT 'group_contact', id, contact_id, NULL FROM group_contact
    UNION SELECT 'subscription_history', id, contact_id, NULL FROM subscription_history
)
SELECT a.user_id, about.* FROM about JOIN seen a USING (contact_id)
SEMI JOIN seen b ON b.user_id = a.user_id AND b.contact_id = coalesce(other_id, a.contact_id)"""

SECURED_CONTRIBUTION_TOTALS = f"""
WITH {POLICY}, {VISIBILITY_CTE}
SELECT user_id, count(r.id) AS contributions, count(DISTINCT r.contact_id) AS donors,
       coalesce(sum(amount), 0)::DECIMAL(38, 2) AS total_amount
FROM capability LEFT JOIN sees USING (user_id)
LEFT JOIN record r ON r.contact_id = sees.contact_id AND record_type = 'contribution' AND status = 'Completed'
GROUP BY ALL"""
