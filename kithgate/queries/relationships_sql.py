"""DuckDB SQL equivalents of the queries in `relationships`."""

from kithgate.queries.common_sql import (
    AS_OF_DATE,
    NOT_ENDED,
    POLICY,
    covers,
    same_relationship_sql,
    custom_entries_sql,
)

_LISTED = """
listed AS (
    SELECT r.*, o AS other, t AS kind, if(contact_id = contact_id_b, label_b_a, label_a_b) AS relation
    FROM (SELECT *, contact_id_a AS contact_id, contact_id_b AS other_id FROM contact_relationship
          UNION ALL
          SELECT *, contact_id_b, contact_id_a FROM contact_relationship WHERE contact_id_a != contact_id_b) r
    JOIN relationship_type t ON t.id = relationship_type_id JOIN contact o ON o.id = other_id AND NOT o.is_deleted
)"""

LIST_RELATIONSHIPS = f"""
WITH {_LISTED}
SELECT contact_id, id AS relationship_id, other_id, other.sort_name AS other_name,
       if(contact_id = contact_id_a, 'a_b', 'b_a') AS rtype, relation,
       CASE WHEN NOT is_active THEN 'disabled' WHEN is_active THEN if({NOT_ENDED}, 'current', 'past') END AS status
FROM listed r"""

RELATIONSHIP_DIRECTORY = f"""
WITH {_LISTED}
SELECT contact_id, id AS relationship_id, other_id, other.display_name, other.job_title,
       home.street_address, home.city, home.postal_code, home.state, home.country,
       [e.email FOR e IN other.emails IF e.is_primary][1] AS email,
       [e.phone FOR e IN other.phones IF e.is_primary][1] AS phone
FROM (SELECT *, [e FOR e IN other.addresses IF e.is_primary][1] AS home FROM listed) r
WHERE is_active AND {NOT_ENDED}"""

COUNT_RELATIONSHIPS = f"""
WITH {_LISTED}
SELECT c.id AS contact_id, count(r.id) AS all_count, count(r.id) FILTER (is_active AND {NOT_ENDED}) AS current_count,
       count(r.id) FILTER (is_active AND end_date < {AS_OF_DATE}) AS past_count,
       count(r.id) FILTER (NOT is_active) AS disabled_count,
       count(r.id) FILTER (NOT is_active OR end_date < {AS_OF_DATE}) AS inactive_count
FROM contact c LEFT JOIN listed r ON r.contact_id = c.id GROUP BY c.id"""

FILTER_RELATIONSHIPS = """
WITH chosen AS (SELECT DISTINCT contact_id FROM user_request WHERE action = 'list')
SELECT r.id, contact_id_a, contact_id_b, relationship_type_id,
       CASE WHEN a.contact_id IS NULL THEN 'b' WHEN b.contact_id IS NULL THEN 'a' ELSE 'both' END AS matched_end
FROM contact_relationship r JOIN relationship_type t ON t.id = relationship_type_id
LEFT JOIN chosen a ON a.contact_id = contact_id_a LEFT JOIN chosen b ON b.contact_id = contact_id_b
WHERE contact_type_b = 'Organization' AND coalesce(a.contact_id, b.contact_id) IS NOT NULL"""

RELATIONSHIP_PERMISSION_SUMMARY = f"""
WITH {_LISTED},
rights AS (
    SELECT *, if(is_permission_a_b, 'edit', if(is_permission_a_b_v, 'view', 'none')) AS a_b,
           if(is_permission_b_a, 'edit', if(is_permission_b_a_v, 'view', 'none')) AS b_a
    FROM listed
)
SELECT contact_id, r.id AS relationship_id, other_id, if(contact_id = contact_id_a, a_b, b_a) AS outgoing,
       if(contact_id = contact_id_a, b_a, a_b) AS incoming,
       (kind.name_a_b = 'Employee of' AND a.employer_id = contact_id_b) IS TRUE AS is_current_employer
FROM rights r LEFT JOIN contact a ON a.id = contact_id_a"""

CURRENT_EMPLOYERS = f"""
SELECT c.id AS contact_id, c.employer_id, c.organization_name, e.display_name AS employer_name,
       coalesce(c.organization_name = e.display_name, false) AS name_matches,
       EXISTS (FROM contact_relationship r JOIN relationship_type t ON t.id = relationship_type_id
               WHERE name_a_b = 'Employee of' AND is_active AND {covers()}
               AND contact_id_a = c.id AND contact_id_b = c.employer_id) AS is_backed
FROM contact c LEFT JOIN contact e ON e.id = c.employer_id WHERE c.employer_id IS NOT NULL"""

ON_PAGE = "(coalesce(page_size, 0) < 1 OR (position - 1) // page_size + 1 = greatest(page, 1))"

_VIEWABLE = f"""
{POLICY}, {_LISTED},
viewable AS (
    SELECT q.request_id, q.user_id, q.page, q.page_size, q.params['context'] AS context, r.*
    FROM request q JOIN listed r USING (contact_id)
    SEMI JOIN may a ON a.user_id = q.user_id AND a.action = 'view' AND a.contact_id = q.contact_id
    SEMI JOIN may b ON b.user_id = q.user_id AND b.action = 'view' AND b.contact_id = r.other_id
    WHERE q.action = 'list'
)"""

RELATIONSHIP_PAGES = f"""
WITH {_VIEWABLE}
SELECT request_id, id AS relationship_id,
       row_number() OVER (PARTITION BY request_id
                          ORDER BY relationship_type_id, lower(other.sort_name) NULLS FIRST, id) AS position,
       other_id, relation, count(*) OVER (PARTITION BY request_id) AS total
FROM viewable r
WHERE CASE context WHEN 'all' THEN true WHEN 'past' THEN end_date < {AS_OF_DATE} OR NOT is_active
                   ELSE is_active AND {NOT_ENDED} END
QUALIFY {ON_PAGE}"""

RELATIONSHIP_ACTIONS = f"""
WITH {_VIEWABLE},
judged AS (
    SELECT *, EXISTS (FROM may m WHERE m.user_id = v.user_id AND m.action = 'edit' AND m.contact_id = v.contact_id)
           OR EXISTS (FROM may m
               WHERE m.user_id = v.user_id AND m.action = 'edit' AND m.contact_id = v.other_id) AS can_edit,
           EXISTS (FROM contact_relationship k
                   WHERE k.is_active AND k.contact_id_b = v.user_id AND k.case_id = v.case_id) AS works_on_case
    FROM viewable v
)
SELECT DISTINCT user_id, contact_id, id AS relationship_id, can_edit,
       (can_edit AND is_active AND {NOT_ENDED}) IS TRUE AS can_disable,
       (can_edit AND NOT is_active) IS TRUE AS can_enable,
       (case_id IS NOT NULL AND (access_all_cases OR works_on_case)) IS TRUE AS can_open_case
FROM judged r JOIN capability USING (user_id)"""

# Pair each contact with every relationship type endpoint that accepts its contact type and subtype.
_MATCHING_TYPES = """
fits AS (
    SELECT c.id AS contact_id, c.is_deleted, t.*
    FROM (SELECT id AS relationship_type_id, unnest(['a_b', 'b_a']) AS direction,
        unnest([label_a_b, label_b_a]) AS label,
                 coalesce(unnest([contact_type_a, contact_type_b]), '') AS wanted_type,
                 coalesce(unnest([contact_sub_type_a, contact_sub_type_b]), '') AS wanted_subtype
          FROM relationship_type) t
    JOIN contact c ON wanted_type IN ('', contact_type)
                  AND (wanted_subtype = '' OR list_contains(contact_sub_type, wanted_subtype))
)"""

APPLICABLE_RELATIONSHIP_TYPES = f"""
WITH {_MATCHING_TYPES}
SELECT contact_id, relationship_type_id, direction, label,
       (row_number() OVER (PARTITION BY contact_id
                           ORDER BY lower(label) NULLS FIRST, relationship_type_id, direction))::INT AS position
FROM (FROM fits QUALIFY direction = 'a_b' OR label IS NULL OR count(*) OVER (PARTITION BY contact_id, label) = 1)"""

ELIGIBLE_RELATIONSHIP_TARGETS = f"""
WITH {_MATCHING_TYPES}
SELECT relationship_type_id, if(direction = 'a_b', 'b_a', 'a_b') AS direction, contact_id, wanted_type != '' AS is_exact
FROM fits WHERE NOT is_deleted"""

DANGLING_REFERENCES = """
SELECT id AS relationship_id, 'contact_id_a' AS column_name, contact_id_a AS missing_id FROM contact_relationship
WHERE contact_id_a NOT IN (SELECT id FROM contact)
UNION ALL
SELECT id, 'contact_id_b', contact_id_b FROM contact_relationship WHERE contact_id_b NOT IN (SELECT id FROM contact)
UNION ALL
SELECT id, 'relationship_type_id', relationship_type_id FROM contact_relationship
WHERE relationship_type_id NOT IN (SELECT id FROM relationship_type)
UNION ALL
SELECT id, 'case_id', case_id FROM contact_relationship
WHERE case_id IS NOT NULL AND case_id NOT IN (SELECT id FROM contact_record WHERE record_type = 'case')"""

RELATIONSHIP_RULE_VIOLATIONS = """
WITH tested AS (
    SELECT r.id AS relationship_id,
           unnest(['contact_type_a', 'contact_type_b', 'contact_sub_type_a', 'contact_sub_type_b']) AS rule,
           unnest([contact_type_a, contact_type_b, contact_sub_type_a, contact_sub_type_b]) AS expected,
           unnest([[a.contact_type], [b.contact_type], a.contact_sub_type, b.contact_sub_type]) AS held
    FROM contact_relationship r JOIN relationship_type t ON t.id = relationship_type_id
    LEFT JOIN contact a ON a.id = contact_id_a LEFT JOIN contact b ON b.id = contact_id_b
)
SELECT relationship_id, rule, expected FROM tested WHERE expected != '' AND list_contains(held, expected) IS NOT TRUE
UNION ALL
SELECT id, 'unknown_type', NULL FROM contact_relationship
WHERE relationship_type_id NOT IN (SELECT id FROM relationship_type)"""

DUPLICATE_RELATIONSHIPS = f"""
SELECT r.id AS relationship_id, min(e.id) AS duplicate_of
FROM contact_relationship r JOIN contact_relationship e ON {same_relationship_sql("r", "e")} AND e.id < r.id
WHERE r.start_date IS NOT DISTINCT FROM e.start_date AND r.end_date IS NOT DISTINCT FROM e.end_date
  AND (r.case_id IS NULL OR r.case_id = e.case_id) AND {custom_entries_sql("r.custom")} = {custom_entries_sql("e.custom")}
GROUP BY r.id"""
