"""DuckDB SQL equivalents of the queries in `memberships`."""

from kithgate.queries.common_sql import AS_OF_DATE, NOT_ENDED, covers, same_pair_sql

_CURRENT_STATUSES = "('New', 'Current', 'Grace')"
_ACTIVE_STATUSES = "('New', 'Current', 'Grace', 'Pending')"

_LINKS_MEMBERSHIP_HOLDERS = same_pair_sql(
    "r.contact_id_a", "r.contact_id_b", "m.contact_id", "o.contact_id"
)


def passes(relationships: str, condition: str) -> str:
    """Build a CTE of the source and recipient per membership type for active relationships matching `condition`."""
    return f"""
passes AS (
    SELECT DISTINCT p.id AS membership_type_id, r.id AS relationship_id, giver_id, recipient_id
    FROM (SELECT id, unnest(relationship_type_id) AS type_id, unnest(relationship_direction) AS direction
          FROM membership_type) p
    JOIN (SELECT *, unnest([contact_id_a, contact_id_b]) AS giver_id,
                 unnest([contact_id_b, contact_id_a]) AS recipient_id, unnest(['a_b', 'b_a']) AS side
          FROM {relationships}) r ON r.relationship_type_id = p.type_id
    LEFT JOIN relationship_type t ON t.id = p.type_id
    WHERE r.is_active AND {condition} AND direction = if(name_a_b = name_b_a, 'a_b', side)
)"""


def inherited(
    relationships: str = "contact_relationship", memberships: str = "membership"
) -> str:
    """Build the CTEs that derive inherited memberships by propagating `memberships` through `relationships`."""
    return f"""
{passes(relationships, covers())},
offer AS (
    SELECT m.id AS owner_membership_id, c.id AS contact_id, min(relationship_id) AS relationship_id,
           m.membership_type_id, if(c.is_deceased, 'Deceased', m.status) AS status,
           m.join_date, m.start_date, m.end_date, m.max_related
    FROM {memberships} m JOIN passes p ON p.giver_id = m.contact_id AND p.membership_type_id = m.membership_type_id
    JOIN contact c ON c.id = recipient_id
    WHERE m.status IN {_ACTIVE_STATUSES} AND recipient_id != giver_id AND NOT EXISTS (
        FROM {memberships} h
        WHERE h.contact_id = c.id AND (h.owner_membership_id = m.id OR h.id = m.owner_membership_id)
    )
    GROUP BY ALL
),
inherited AS (
    SELECT * EXCLUDE (max_related) FROM offer o
    WHERE max_related IS NULL OR max_related > (
        SELECT count(*) FROM {memberships} h
        WHERE h.owner_membership_id = o.owner_membership_id AND h.status IN {_CURRENT_STATUSES}
    ) + (
        SELECT count(*) FROM offer e WHERE e.owner_membership_id = o.owner_membership_id AND e.status IN {_CURRENT_STATUSES}
        AND e.relationship_id < o.relationship_id
    )
)"""


# Inherited memberships to revoke for the relationships in the `ended` CTE.
REVOKED = f"""
revoked AS (
    SELECT m.id, m.contact_id, m.owner_membership_id, min(r.id) AS relationship_id
    FROM membership m JOIN membership o ON o.id = m.owner_membership_id
    JOIN membership_type t ON t.id = m.membership_type_id JOIN ended r ON {_LINKS_MEMBERSHIP_HOLDERS}
    WHERE list_contains(t.relationship_type_id, r.relationship_type_id) GROUP BY ALL
)"""


def last_edit(field: str, condition: str = "true") -> str:
    """Build a CTE with each relationship's `field` value from the latest edit that sets it and matches `condition`."""
    return f"""
last_edit AS (
    SELECT DISTINCT ON (id) id, {field} AS value FROM relationship_change
    WHERE op = 'edit' AND list_contains(supplied, '{field}') AND {condition} ORDER BY change_id DESC
)"""


INHERIT_MEMBERSHIPS = f"WITH {inherited()} FROM inherited"

MEMBERSHIP_PASSING_RELATIONSHIPS = f"""
WITH {passes("contact_relationship", NOT_ENDED)} FROM passes WHERE giver_id != recipient_id"""

EXPIRE_RETYPED_MEMBERSHIPS = f"""
WITH {last_edit("relationship_type_id", "relationship_type_id IS NOT NULL")},
retyped AS (
    SELECT *, coalesce(value, relationship_type_id) AS new_type FROM contact_relationship LEFT JOIN last_edit USING (id)
)
SELECT m.id AS membership_id, m.contact_id, m.status AS old_status,
       min(r.id) FILTER (new_type != r.relationship_type_id) AS relationship_id
FROM membership m JOIN membership o ON o.id = m.owner_membership_id
JOIN membership_type t ON t.id = m.membership_type_id JOIN retyped r ON {_LINKS_MEMBERSHIP_HOLDERS}
WHERE m.status IN {_ACTIVE_STATUSES} AND len(t.relationship_type_id) > 0
GROUP BY 1, 2, 3
HAVING relationship_id IS NOT NULL AND NOT bool_or(list_contains(t.relationship_type_id, new_type) IS TRUE)"""

REVOKE_BACKDATED_MEMBERSHIPS = f"""
WITH {last_edit("end_date")},
ended AS (FROM contact_relationship JOIN last_edit USING (id) WHERE value < {AS_OF_DATE}), {REVOKED}
SELECT v.id AS membership_id, contact_id, owner_membership_id, relationship_id, value AS ended_on
FROM revoked v JOIN ended ON ended.id = relationship_id"""

MEMBERSHIP_SEAT_USAGE = f"""
SELECT m.id AS membership_id, m.contact_id, m.max_related, count(c.id) AS copies,
       count(c.id) FILTER (c.status IN {_CURRENT_STATUSES}) AS seats_used,
       CASE WHEN m.max_related IS NOT NULL THEN greatest(m.max_related - seats_used, 0) END AS seats_free,
       coalesce(seats_used > m.max_related, false) AS over_limit
FROM membership m LEFT JOIN membership c ON c.owner_membership_id = m.id
WHERE m.status IN {_ACTIVE_STATUSES} GROUP BY 1, 2, 3"""

UNSUPPORTED_MEMBERSHIPS = f"""
WITH {passes("contact_relationship", covers())},
checked AS (
    SELECT m.id AS membership_id, m.contact_id, m.owner_membership_id,
           CASE WHEN o.id IS NULL THEN 'owner_missing'
                WHEN o.status IS NULL OR o.status NOT IN {_ACTIVE_STATUSES} THEN 'owner_lapsed'
                WHEN NOT EXISTS (FROM passes p WHERE p.membership_type_id = m.membership_type_id
                                 AND giver_id = o.contact_id AND recipient_id = m.contact_id) THEN 'no_relationship'
           END AS reason
    FROM membership m LEFT JOIN membership o ON o.id = m.owner_membership_id
    WHERE m.owner_membership_id IS NOT NULL AND m.status IN {_ACTIVE_STATUSES}
)
FROM checked WHERE reason IS NOT NULL"""

REPAIR_INHERITED_MEMBERSHIPS = f"""
WITH RECURSIVE unsupported AS ({UNSUPPORTED_MEMBERSHIPS}),
fallen(id, wave, reason) AS (
    SELECT membership_id, 1, reason FROM unsupported
    UNION ALL
    SELECT m.id, wave + 1, 'owner_missing' FROM fallen JOIN membership m ON m.owner_membership_id = fallen.id
    WHERE m.status IN {_ACTIVE_STATUSES} AND m.id NOT IN (SELECT membership_id FROM unsupported)
),
remaining AS (FROM membership ANTI JOIN fallen USING (id)), {inherited(memberships="remaining")}
SELECT 'membership_revoked' AS effect, id, contact_id, status, wave, reason FROM fallen JOIN membership USING (id)
UNION ALL SELECT 'membership_inherited', owner_membership_id, contact_id, status, NULL, NULL FROM inherited"""

MEMBERSHIP_CHAINS = """
WITH RECURSIVE descent(id, outcome, root_id, root_contact_id, depth) AS (
    (SELECT id, 'rooted', id, contact_id, 0 FROM membership WHERE owner_membership_id IS NULL
     UNION ALL
     SELECT id, 'broken', NULL, NULL, NULL FROM membership WHERE owner_membership_id NOT IN (SELECT id FROM membership))
    UNION ALL
    SELECT m.id, outcome, root_id, root_contact_id, depth + 1
    FROM descent d JOIN membership m ON m.owner_membership_id = d.id
)
SELECT id AS membership_id, coalesce(outcome, 'ring') AS outcome, root_id, root_contact_id, depth
FROM membership LEFT JOIN descent USING (id)"""
