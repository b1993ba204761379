"""DuckDB SQL equivalents of the queries in `groups`."""

from kithgate.queries.common_sql import BASE_CTES, AS_OF_DATE

_IS_PUBLIC = "coalesce(visibility != 'User and User Admin Only', false)"


def _applied(action: str, default_status: str) -> str:
    return f"""
{BASE_CTES},
applied AS (
    SELECT q.*, coalesce(params['status'], '{default_status}') AS wanted, g.saved_search_id, s.id AS row_id,
           s.status AS held,
           lag(wanted) OVER (PARTITION BY q.group_id, q.contact_id ORDER BY request_id) AS previous
    FROM request q JOIN contact_group g ON g.id = q.group_id JOIN contact c ON c.id = q.contact_id
    LEFT JOIN group_contact s ON s.group_id = q.group_id AND s.contact_id = q.contact_id
    WHERE action = '{action}'
)"""


BULK_ADD_TO_GROUPS = f"""
WITH {_applied("group_add", "Added")}
SELECT batch_id, group_id, count(*) AS total,
       count(*) FILTER (coalesce(previous, held) IS DISTINCT FROM wanted) AS added, total - added AS not_added
FROM applied GROUP BY batch_id, group_id"""

BULK_REMOVE_FROM_GROUPS = f"""
WITH {_applied("group_remove", "Removed")}
SELECT batch_id, group_id, count(*) AS total,
       count(*) FILTER (wanted != 'Deleted' AND (
           coalesce(previous != 'Deleted', row_id IS NOT NULL) OR saved_search_id IS NOT NULL)) AS removed,
       count(*) FILTER (wanted != 'Deleted') - removed AS not_removed
FROM applied GROUP BY batch_id, group_id"""

SAVE_GROUP_STATUS = f"""
WITH {_applied("group_save", "Added")}
SELECT (SELECT coalesce(max(id), 0) FROM subscription_history) + row_number() OVER (ORDER BY request_id) AS id,
       request_id, group_id, contact_id, ts AS date, wanted AS status, coalesce(params['method'], 'Admin') AS method,
       params['tracking'] AS tracking, request_id = max(request_id) OVER (PARTITION BY group_id, contact_id) AS is_final
FROM applied"""

SYNC_CONTACT_GROUPS = f"""
WITH submitted AS (
    SELECT contact_id, list(group_id) AS wanted, bool_or(params['public_only'] = '1') IS TRUE AS public_only
    FROM (FROM user_request WHERE action = 'group_sync' QUALIFY batch_id = max(batch_id) OVER (PARTITION BY contact_id))
    WHERE contact_id IN (SELECT id FROM contact) GROUP BY contact_id
)
SELECT q.contact_id, g.id AS group_id, if(list_contains(wanted, g.id), 'Added', 'Removed') AS status,
       s.status AS old_status
FROM submitted q JOIN contact_group g ON g.is_active AND ({_IS_PUBLIC} OR NOT public_only)
LEFT JOIN group_contact s ON s.group_id = g.id AND s.contact_id = q.contact_id
WHERE if(list_contains(wanted, g.id), s.status IS DISTINCT FROM 'Added',
         s.status = 'Added' AND saved_search_id IS NULL AND NOT is_hidden)"""

LIST_CONTACT_GROUPS = f"""
SELECT contact_id, group_id, title, {_IS_PUBLIC} AS is_public,
       (row_number() OVER (PARTITION BY contact_id ORDER BY lower(name) NULLS FIRST, group_id))::INT AS position
FROM group_contact JOIN contact_group g ON g.id = group_id WHERE is_active"""

_PLAIN_GROUP_STATUSES = """
plain AS (
    SELECT s.*, title FROM group_contact s JOIN contact_group g ON g.id = group_id
    WHERE is_active AND NOT is_hidden AND saved_search_id IS NULL
)"""

CONTACT_GROUP_DETAILS = f"""
WITH {_PLAIN_GROUP_STATUSES},
latest AS (SELECT DISTINCT ON (group_id, contact_id) * FROM subscription_history
    ORDER BY date DESC NULLS LAST, id DESC),
added AS (SELECT DISTINCT ON (group_id, contact_id) * FROM subscription_history WHERE status = 'Added' ORDER BY id DESC)
SELECT contact_id, group_id, title, p.status,
       if(p.status = 'Added', l.date, NULL) AS in_date, if(p.status = 'Added', l.method, NULL) AS in_method,
       if(p.status = 'Removed', l.date, NULL) AS out_date, if(p.status = 'Removed', l.method, NULL) AS out_method,
       if(p.status IN ('Added', 'Removed'), NULL, l.date) AS pending_date,
       if(p.status IN ('Added', 'Removed'), NULL, l.method) AS pending_method,
       if(p.status = 'Removed', a.date, NULL) AS date_added
FROM plain p LEFT JOIN latest l USING (group_id, contact_id) LEFT JOIN added a USING (group_id, contact_id)"""

CONTACT_GROUP_SUMMARY = f"""
WITH {_PLAIN_GROUP_STATUSES},
held AS (
    SELECT contact_id AS id, list(group_id ORDER BY lower(title) NULLS FIRST, group_id) AS ids
    FROM plain WHERE status = 'Added' GROUP BY contact_id
)
SELECT id AS contact_id, coalesce(len(ids), 0) AS group_count,
       ids[1] AS first_group_id, ids[2] AS second_group_id, ids[3] AS third_group_id
FROM contact LEFT JOIN held USING (id)"""

EMAIL_SUBSCRIPTION_DETAILS = """
SELECT DISTINCT ON (group_id, contact_id)
       group_id, contact_id, s.status, h.id AS history_id, h.status AS history_status, date, tracking
FROM group_contact s JOIN subscription_history h USING (group_id, contact_id) WHERE method = 'Email'
ORDER BY h.id DESC"""

MEMBERS = """
tried AS (
    SELECT g.id AS group_id, c.id AS contact_id, saved_search.operator, [t FOR t IN [
        if(saved_search.contact_type != '', (c.contact_type = saved_search.contact_type) IS TRUE, NULL),
        if(saved_search.contact_sub_type != '',
            list_contains(c.contact_sub_type, saved_search.contact_sub_type) IS TRUE, NULL),
        if(saved_search.tag != '', list_contains(c.tags, saved_search.tag) IS TRUE, NULL),
        if(saved_search.city != '',
           list_contains([lower(a.city) FOR a IN addresses IF a.is_primary], lower(saved_search.city)) IS TRUE, NULL)
    ] IF t IS NOT NULL] AS tests
    FROM contact_group g JOIN alive c ON saved_search_id IS NOT NULL AND saved_search IS NOT NULL
),
found AS (
    SELECT group_id, contact_id, true AS is_found FROM tried
    WHERE NOT list_contains(tests, false) OR operator = 'OR' AND list_contains(tests, true)
),
member AS (
    SELECT group_id, contact_id, if(status = 'Added', if(is_found, 'both', 'added'), 'search') AS origin
    FROM found FULL JOIN group_contact USING (group_id, contact_id)
    WHERE (status = 'Added' OR is_found AND status IS DISTINCT FROM 'Removed')
      AND contact_id IN (SELECT id FROM alive) AND group_id IN (SELECT id FROM contact_group WHERE is_active)
)"""

EFFECTIVE_GROUP_MEMBERS = f"WITH {BASE_CTES}, {MEMBERS} FROM member"

CRITERIA_GROUP_MEMBERS = EFFECTIVE_GROUP_MEMBERS

GROUP_MEMBERSHIP_CHECKS = f"""
WITH {BASE_CTES}, {MEMBERS}
SELECT request_id, origin IS NOT NULL AND group_id > 0 AND contact_id > 0 AS is_member
FROM request LEFT JOIN member USING (group_id, contact_id) WHERE action IN ('group_add', 'group_remove')"""

_GROUP_ANCESTORS = """
climb(via_group_id, group_id, ids) AS (
    SELECT id, id, [id] FROM contact_group
    UNION ALL
    SELECT via_group_id, p.id, list_prepend(p.id, ids)
    FROM climb JOIN contact_group g ON g.id = group_id JOIN contact_group p ON p.id = g.parent_id
    WHERE NOT list_contains(ids, p.id)
)"""

ROLL_UP_GROUP_MEMBERS = f"""
WITH RECURSIVE {BASE_CTES}, {_GROUP_ANCESTORS}
SELECT DISTINCT ON (k.group_id, contact_id)
       k.group_id, contact_id, (len(ids) - 1)::INT AS depth, via_group_id, array_to_string(ids, '>') AS path
FROM group_contact s JOIN alive ON alive.id = contact_id JOIN climb k ON via_group_id = s.group_id
WHERE status = 'Added' ORDER BY depth, via_group_id"""

GROUP_STATE_DRIFT = """
WITH latest AS (SELECT DISTINCT ON (group_id, contact_id) * FROM subscription_history ORDER BY id DESC)
SELECT group_id, contact_id,
       CASE WHEN h.id IS NULL THEN 'no_history' WHEN s.id IS NULL THEN 'no_row' ELSE 'status_differs' END AS finding,
       s.status AS stored_status, h.status AS logged_status, h.id AS history_id
FROM group_contact s FULL JOIN latest h USING (group_id, contact_id)
WHERE h.id IS NULL OR h.status IS DISTINCT FROM if(s.id IS NULL, 'Deleted', s.status)"""

MONTH_END_GROUP_SIZES = f"""
WITH calendar AS (
    SELECT id AS group_id, unnest(range({AS_OF_DATE} - INTERVAL 3 YEAR, {AS_OF_DATE}, INTERVAL 1 MONTH))::DATE AS month_start
    FROM contact_group
),
standing AS (
    SELECT group_id, month_start, contact_id, (last(status ORDER BY id) = 'Added') IS TRUE AS is_in,
           (last(status ORDER BY id) FILTER (date < month_start) = 'Added') IS TRUE AS was_in
    FROM calendar JOIN subscription_history USING (group_id) WHERE date < month_start + INTERVAL 1 MONTH GROUP BY ALL
)
SELECT group_id, month_start, count(*) FILTER (is_in) AS members, count(*) FILTER (is_in AND NOT was_in) AS gained,
       count(*) FILTER (was_in AND NOT is_in) AS lost
FROM calendar LEFT JOIN standing USING (group_id, month_start) GROUP BY ALL"""

MAILINGS_WITHOUT_CONSENT = """
FROM (
    SELECT DISTINCT ON (m.id) m.id AS record_id, m.contact_id, m.group_id,
           h.id AS history_id, h.status AS status_then, h.date AS status_since
    FROM contact_record m
    LEFT JOIN subscription_history h ON h.group_id = m.group_id AND h.contact_id = m.contact_id AND h.date <= m.ts
    WHERE record_type = 'mailing' AND m.contact_id IS NOT NULL AND m.group_id IS NOT NULL AND m.ts IS NOT NULL
    ORDER BY h.date DESC, h.id DESC
) WHERE status_then IS DISTINCT FROM 'Added'"""

EXACT_GROUP_AUDIENCES = f"""
WITH RECURSIVE {_GROUP_ANCESTORS}
SELECT k.group_id, coalesce(year(date)::VARCHAR, 'all') AS period, count(DISTINCT contact_id) AS contacts
FROM subscription_history h JOIN climb k ON via_group_id = h.group_id
WHERE status = 'Added' AND date IS NOT NULL GROUP BY k.group_id, ROLLUP (year(date))"""

EXACT_GROUP_OVERLAP = """
WITH roster AS (
    SELECT group_id, list(contact_id) AS members FROM group_contact JOIN contact_group g ON g.id = group_id
    WHERE is_active AND status = 'Added' GROUP BY group_id
)
SELECT a.group_id AS group_id_a, b.group_id AS group_id_b, len(a.members) AS members_a, len(b.members) AS members_b,
       len(list_intersect(a.members, b.members)) AS shared
FROM roster a JOIN roster b ON a.group_id < b.group_id"""

EXACT_SUBSCRIPTION_LENGTHS = """
WITH event AS (
    SELECT *, lag(status) OVER (PARTITION BY group_id, contact_id ORDER BY id) AS previous
    FROM (SELECT DISTINCT * FROM subscription_history
        WHERE date IS NOT NULL AND status IN ('Added', 'Removed', 'Deleted'))
),
finished AS (
    SELECT s.group_id, epoch_us(first(e.date ORDER BY e.id)) - epoch_us(s.date) AS microseconds
    FROM event s JOIN event e ON e.group_id = s.group_id AND e.contact_id = s.contact_id AND e.id > s.id
    WHERE s.status = 'Added' AND s.previous IS DISTINCT FROM 'Added' AND e.status != 'Added'
    GROUP BY s.group_id, s.id, s.date
)
SELECT group_id, list(microseconds // 1000000) AS seconds FROM finished WHERE microseconds >= 0 GROUP BY group_id"""
