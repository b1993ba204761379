"""DuckDB SQL equivalents of the queries in `search`."""

from kithgate.queries.common_sql import AS_OF_DATE, NOT_ENDED, POLICY
from kithgate.queries.groups_sql import MEMBERS
from kithgate.queries.relationships_sql import ON_PAGE

# Each predicate is true or false if the request specifies the criterion, and null otherwise.
_FORM_PREDICATES = """
    if(params['contact_type'] != '', (c.contact_type = params['contact_type']) IS TRUE, NULL),
    if(params['tag'] != '', list_contains(c.tags, params['tag']) IS TRUE, NULL),
    if(params['name'] != '', contains(lower(c.sort_name), lower(params['name'])) IS TRUE, NULL)"""

MATCHES = f"""
{POLICY},
tried AS (
    SELECT q.request_id, q.user_id, page, page_size, params['operator'] AS operator, c.id AS contact_id, sort_name,
           [t FOR t IN [{_FORM_PREDICATES}, if(q.group_id IS NULL, NULL, s.id IS NOT NULL)] IF t IS NOT NULL] AS tests
    FROM request q JOIN capability u USING (user_id) JOIN may m ON m.user_id = q.user_id AND m.action = 'view'
    JOIN contact c ON c.id = m.contact_id
    LEFT JOIN group_contact s ON s.group_id = q.group_id AND s.contact_id = c.id AND s.status = 'Added'
    WHERE q.action = 'search' AND c.is_deleted = ((params['deleted_contacts'] = '1' AND access_deleted) IS TRUE)
),
found AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY lower(sort_name) NULLS FIRST, contact_id) AS position,
           count(*) OVER (PARTITION BY request_id) AS total
    FROM tried WHERE NOT list_contains(tests, false) OR operator = 'OR' AND list_contains(tests, true)
)"""

CONTACT_SEARCH = f"WITH {MATCHES} SELECT request_id, contact_id, position, sort_name, total FROM found WHERE {ON_PAGE}"

INDEXED_CONTACT_SEARCH = CONTACT_SEARCH

SEARCH_GROUP_MEMBERS = f"""
WITH RECURSIVE {POLICY}, {MEMBERS},
covered(top_id, group_id) AS (
    SELECT id, id FROM contact_group WHERE is_active
    UNION
    SELECT top_id, id FROM covered JOIN contact_group ON parent_id = group_id
),
inside AS (
    SELECT top_id, contact_id, first(group_id ORDER BY group_id != top_id, group_id) AS via_group_id
    FROM covered JOIN member USING (group_id) GROUP BY ALL
),
tested AS (
    SELECT request_id, page, page_size, params['operator'] AS operator, c.id AS contact_id, sort_name, via_group_id,
           [t FOR t IN [{_FORM_PREDICATES}] IF t IS NOT NULL] AS tests
    FROM request q JOIN inside ON top_id = q.group_id JOIN contact c ON c.id = inside.contact_id
    SEMI JOIN may m ON m.user_id = q.user_id AND m.action = 'view' AND m.contact_id = c.id
    WHERE q.action = 'search'
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY lower(sort_name) NULLS FIRST, contact_id) AS position,
           count(*) OVER (PARTITION BY request_id) AS total
    FROM tested WHERE NOT list_contains(tests, false) OR operator = 'OR' AND list_contains(tests, true)
)
SELECT request_id, contact_id, position, sort_name, total, via_group_id FROM placed WHERE {ON_PAGE}"""

SEARCH_INITIAL_INDEX = f"""
WITH {MATCHES}
SELECT request_id, upper(left(ltrim(coalesce(sort_name, ''), ' '), 1)) AS initial, count(*) AS contacts,
       min(position) AS first_position
FROM found GROUP BY ALL"""

SEARCH_RECORDS = f"""
WITH {MATCHES},
fact AS (
    SELECT record_type, id AS record_id, contact_id, ts::DATE AS record_date, status, amount FROM record
    WHERE record_type IN ('contribution', 'participant', 'activity', 'case')
       OR record_type = 'mailing' AND status IN ('Opened', 'Clicked', 'Replied')
    UNION ALL
    SELECT 'membership', id, contact_id, start_date, status, NULL FROM membership
)
SELECT request_id, fact.* FROM found JOIN fact USING (contact_id)
WHERE record_date >= date_trunc('year', {AS_OF_DATE}) AND record_date < {AS_OF_DATE}"""

SEARCH_RELATED_CONTACTS = f"""
WITH {MATCHES}
SELECT request_id, b.id AS contact_id, b.sort_name, count(DISTINCT f.contact_id) AS matches
FROM found f JOIN contact_relationship r ON contact_id_a = f.contact_id
JOIN relationship_type t ON t.id = relationship_type_id JOIN alive b ON b.id = contact_id_b
SEMI JOIN may m ON m.user_id = f.user_id AND m.action = 'view' AND m.contact_id = b.id
WHERE name_a_b = 'Employee of' AND is_active AND {NOT_ENDED} GROUP BY ALL"""

ADD_SEARCH_RESULTS_TO_GROUP = f"""
WITH {POLICY}
SELECT q.group_id, c.id AS contact_id, min(request_id) AS request_id, s.status AS old_status
FROM request q JOIN contact_group g ON g.id = q.group_id JOIN may m ON m.user_id = q.user_id AND m.action = 'view'
JOIN alive c ON c.id = m.contact_id LEFT JOIN group_contact s ON s.group_id = q.group_id AND s.contact_id = c.id
WHERE q.action = 'search_add' AND s.status IS DISTINCT
FROM 'Added' AND list_contains([{_FORM_PREDICATES}], false) IS NOT TRUE
GROUP BY ALL"""
