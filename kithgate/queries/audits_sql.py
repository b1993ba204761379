"""DuckDB SQL equivalents of the queries in `audits`."""

from kithgate.queries.access_sql import LEGACY_DECISION_CTES
from kithgate.queries.common_sql import (
    BASE_CTES,
    CASCADING_POLICY,
    AS_OF_DATE,
    POLICY,
    transitive_reach_cte,
    covers,
    grants_cte,
    two_hop_reach_cte,
)
from kithgate.queries.writes_sql import MERGED_RELATIONSHIPS

LEGACY_ACCESS_AUDIT = f"""
WITH {POLICY}, {LEGACY_DECISION_CTES}
SELECT action, l.rule AS legacy_rule, d.rule AS corrected_rule, if(l.allowed, 'leak', 'lockout') AS verdict,
       count(*) AS requests, count(DISTINCT user_id) AS users, count(DISTINCT contact_id) AS contacts,
       min(request_id) AS first_request_id
FROM decision d JOIN legacy l USING (request_id) WHERE d.allowed != l.allowed GROUP BY ALL"""

LEGACY_LIST_AUDIT = f"""
WITH {POLICY},
listed AS (SELECT DISTINCT batch_id, user_id, action, contact_id FROM request SEMI JOIN asker USING (user_id, action)),
judged AS (
    FROM listed WHERE contact_id IS NOT NULL
    UNION
    SELECT batch_id, user_id, action, user_id FROM listed JOIN asker USING (user_id, action) WHERE NOT everyone
),
forward AS (
    SELECT batch_id, user_id, action, contact_id_b AS contact_id, bool_or(contact_id_a = user_id) AS from_user
    FROM listed JOIN contact_relationship ON contact_id_a = listed.contact_id
    WHERE is_active AND is_permission_a_b GROUP BY ALL
),
backward AS (
    SELECT DISTINCT contact_id_b AS user_id, contact_id_a AS contact_id, true AS steps_back
    FROM contact_relationship WHERE is_active AND is_permission_b_a
),
ruled AS (
    SELECT batch_id, user_id, action, contact_id, allowed,
           (c.id IS NOT NULL AND (deleted OR NOT c.is_deleted)) IS TRUE AS is_open,
           CASE WHEN everyone THEN if(is_open, 'all', 'none')
                WHEN contact_id = user_id THEN 'self'
                WHEN (edit_assigned AND is_open) IS NOT TRUE THEN 'none'
                WHEN steps_back OR from_user THEN 'own_link'
                WHEN from_user IS NOT NULL THEN 'other_link'
                ELSE 'none' END AS legacy_rule
    FROM judged JOIN asker USING (user_id, action) JOIN capability USING (user_id)
    LEFT JOIN forward USING (batch_id, user_id, action, contact_id) LEFT JOIN backward USING (user_id, contact_id)
    LEFT JOIN (SELECT *, true AS allowed FROM may) USING (user_id, action, contact_id)
    LEFT JOIN contact c ON c.id = contact_id
)
SELECT batch_id, user_id, action, contact_id, legacy_rule,
       if(legacy_rule = 'none', 'lockout', if(allowed, 'agreed', 'leak')) AS verdict
FROM ruled WHERE allowed OR legacy_rule != 'none'"""

LEGACY_EDIT_LEAKS = f"""
WITH RECURSIVE {CASCADING_POLICY}
SELECT user_id, contact_id FROM reach JOIN capability USING (user_id) JOIN contact c ON c.id = contact_id
WHERE action = 'view' AND edit_assigned AND (access_deleted OR NOT c.is_deleted)
EXCEPT SELECT user_id, contact_id FROM may WHERE action = 'edit'"""

CONTACT_EXPOSURE = f"""
WITH RECURSIVE {CASCADING_POLICY}
SELECT id AS contact_id, count(*) FILTER (action = 'view') AS viewers, count(*) FILTER (action = 'edit') AS editors
FROM contact LEFT JOIN may ON may.contact_id = id GROUP BY id"""

ACCESS_OUTLOOK = f"""
WITH RECURSIVE {BASE_CTES}, {grants_cte()}, {transitive_reach_cte()},
{grants_cte("later_arc", when=covers(f"{AS_OF_DATE} + INTERVAL 3 MONTH"))}, {transitive_reach_cte("later", "later_arc")}
SELECT user_id, contact_id, if(later.depth IS NULL, 'lost', 'gained') AS outcome,
       coalesce(reach.depth, later.depth) AS depth
FROM reach FULL JOIN later USING (user_id, action, contact_id)
WHERE action = 'view' AND (reach.depth IS NULL OR later.depth IS NULL)"""

# All one- and two-hop grant paths from each user, with the first and last grant of each path.
_ROUTES = """
route AS (
    SELECT user_id, g.dst AS contact_id, g AS first_leg, g AS last_leg FROM capability JOIN leg g ON g.src = user_id
    UNION ALL
    SELECT user_id, h.dst, g, h
    FROM capability JOIN leg g ON g.src = user_id JOIN alive ON alive.id = g.dst JOIN leg h ON h.src = g.dst
)"""

ACCESS_PERIODS = f"""
WITH {BASE_CTES}, {grants_cte("leg", when="true")}, {_ROUTES},
stretch AS (
    SELECT DISTINCT user_id, contact_id, greatest(first_leg.start_date, last_leg.start_date, DATE '-infinity') AS opens,
           least(first_leg.end_date, last_leg.end_date, DATE 'infinity') AS closes
    FROM route WHERE opens <= closes
),
opening AS (
    SELECT DISTINCT user_id, contact_id, opens FROM stretch s WHERE NOT EXISTS (
        FROM stretch o WHERE o.user_id = s.user_id AND o.contact_id = s.contact_id
        AND o.opens < s.opens AND o.closes + 1 >= s.opens)
),
closing AS (
    SELECT DISTINCT user_id, contact_id, closes FROM stretch s WHERE NOT EXISTS (
        FROM stretch o WHERE o.user_id = s.user_id AND o.contact_id = s.contact_id
        AND o.closes > s.closes AND o.opens <= s.closes + 1)
)
SELECT user_id, contact_id, (row_number() OVER (PARTITION BY user_id, contact_id ORDER BY opens))::INT AS period_number,
       nullif(opens, DATE '-infinity') AS first_day, nullif(min(closes), DATE 'infinity') AS last_day
FROM opening JOIN closing USING (user_id, contact_id) WHERE closes >= opens GROUP BY user_id, contact_id, opens"""

ACCESS_AT_REQUEST_TIME = f"""
WITH {POLICY}, {grants_cte("leg", when="true")}, {_ROUTES},
earlier AS (
    SELECT request_id, ts::DATE AS request_day, allowed,
           CASE WHEN rule NOT IN ('assigned', 'none') THEN rule
                WHEN assigned AND EXISTS (
                    FROM route w WHERE w.user_id = d.user_id AND w.contact_id = d.contact_id
                    AND (d.action = 'view' OR first_leg.edit AND last_leg.edit)
                    AND {covers("d.ts::DATE", "first_leg")} AND {covers("d.ts::DATE", "last_leg")}
                ) THEN 'assigned'
                ELSE 'none' END AS rule_then
    FROM decision d
)
SELECT request_id, request_day, rule_then IN ('self', 'all', 'assigned') AS allowed_then, rule_then,
       allowed AS allowed_now
FROM earlier"""

REVOCATION_IMPACT = f"""
WITH {BASE_CTES}, {grants_cte("leg")}, {_ROUTES},
lost AS (
    FROM (SELECT DISTINCT user_id, contact_id, unnest([first_leg.id, last_leg.id]) AS id FROM route) p
    WHERE NOT EXISTS (FROM route w WHERE w.user_id = p.user_id AND w.contact_id = p.contact_id
                      AND first_leg.id != p.id AND last_leg.id != p.id)
)
SELECT id AS relationship_id, count(user_id) AS pairs_lost, count(DISTINCT user_id) AS users_affected
FROM (SELECT DISTINCT id FROM leg) LEFT JOIN lost USING (id) GROUP BY id"""

MERGE_ACCESS_CHANGES = f"""
WITH RECURSIVE {BASE_CTES}, {grants_cte()}, {two_hop_reach_cte()}, {MERGED_RELATIONSHIPS},
{grants_cte("new_arc", "(FROM merged WHERE outcome IN ('kept', 'moved'))")}, {two_hop_reach_cte("new_reach", "new_arc")},
old_reach AS (
    SELECT DISTINCT user_id, action, coalesce(survivor_id, contact_id) AS contact_id, true AS was_reached
    FROM reach LEFT JOIN survivor ON other_id = contact_id
)
SELECT user_id, contact_id, if(was_reached, 'lost', 'gained') AS outcome
FROM old_reach FULL JOIN new_reach USING (user_id, action, contact_id)
WHERE action = 'view' AND (was_reached IS NULL OR depth IS NULL) AND user_id NOT IN (SELECT other_id FROM survivor)"""

_LIVE_ARCS = f"""
{BASE_CTES}, {grants_cte()},
kept AS (SELECT DISTINCT src, dst FROM arc WHERE src IN (SELECT id FROM alive) AND dst IN (SELECT id FROM alive))"""

GRANT_CYCLES = f"""
WITH RECURSIVE {_LIVE_ARCS},
leads(src, dst) AS (FROM kept UNION SELECT l.src, k.dst FROM leads l JOIN kept k ON k.src = l.dst)
SELECT a.src AS contact_id, min(a.dst) AS cycle_id, count(*) AS cycle_size
FROM leads a JOIN leads b ON b.src = a.dst AND b.dst = a.src GROUP BY a.src HAVING count(*) > 1"""

ACCESS_ISLANDS = f"""
WITH RECURSIVE {_LIVE_ARCS},
touches AS (FROM kept UNION SELECT dst, src FROM kept),
island(id, island_id) USING KEY (id) AS (
    SELECT id, id FROM alive
    UNION ALL
    SELECT dst, min(i.island_id) FROM island i JOIN touches ON src = i.id JOIN recurring.island known ON known.id = dst
    WHERE i.island_id < known.island_id GROUP BY dst
)
SELECT id AS contact_id, island_id, count(*) OVER whole AS island_size, count(user_id) OVER whole AS island_users
FROM island LEFT JOIN capability ON user_id = id WINDOW whole AS (PARTITION BY island_id)"""

EXACT_REACH_SIZES = f"""
WITH RECURSIVE {BASE_CTES}, {grants_cte()},
leads(src, dst) AS (
    SELECT src, dst FROM arc
    UNION SELECT l.src, g.dst FROM leads l JOIN alive ON alive.id = l.dst JOIN arc g ON g.src = l.dst
)
SELECT src AS contact_id, (SELECT count(DISTINCT dst) FROM arc WHERE arc.src = l.src) AS direct, count(*) AS reach
FROM leads l GROUP BY src"""
