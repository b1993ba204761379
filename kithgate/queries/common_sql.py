"""Common table expressions (CTEs) and predicates shared by the DuckDB queries."""

from kithgate.queries.common import DEFAULT_AS_OF

AS_OF_DATE = f"DATE '{DEFAULT_AS_OF}'"

NOT_ENDED = f"coalesce(r.end_date >= {AS_OF_DATE}, true)"


def covers(date_expr: str = AS_OF_DATE, alias: str = "r") -> str:
    """Build a predicate that checks whether a row's date range includes `date_expr`. Null dates are unbounded."""
    return f"coalesce({alias}.start_date <= {date_expr}, true) AND coalesce({alias}.end_date >= {date_expr}, true)"


def grants_cte(
    cte_name: str = "arc",
    relationships: str = "contact_relationship",
    when: str = covers(),
) -> str:
    """Build a CTE with one row per active relationship and direction in which it grants access."""
    return f"""
{cte_name} AS (
    SELECT id, contact_id_a AS src, contact_id_b AS dst, is_permission_a_b IS TRUE AS edit, start_date, end_date
    FROM {relationships} r WHERE is_active AND {when} AND (is_permission_a_b OR is_permission_a_b_v)
    UNION ALL
    SELECT id, contact_id_b, contact_id_a, is_permission_b_a IS TRUE, start_date, end_date
    FROM {relationships} r WHERE is_active AND {when} AND (is_permission_b_a OR is_permission_b_a_v)
)"""


def two_hop_reach_cte(cte_name: str = "reach", edges: str = "arc") -> str:
    """Build a CTE of the contacts reachable within two grant hops, per user and action. Requires `BASE_CTES`."""
    return f"""
{cte_name} AS (
    SELECT user_id, action, contact_id, min(depth) AS depth FROM (
        SELECT user_id, action, g.dst AS contact_id, 1 AS depth
        FROM asker JOIN {edges} g ON g.src = user_id AND (g.edit OR action = 'view')
        UNION ALL
        SELECT user_id, action, h.dst, 2
        FROM asker JOIN {edges} g ON g.src = user_id JOIN alive ON alive.id = g.dst JOIN {edges} h ON h.src = g.dst
        WHERE g.edit AND h.edit OR action = 'view'
    ) GROUP BY ALL
)"""


def transitive_reach_cte(cte_name: str = "reach", edges: str = "arc") -> str:
    """Build a CTE of all reachable contacts per user and action, using breadth-first search. Requires `BASE_CTES`."""
    return f"""
{cte_name}(user_id, action, contact_id, depth) USING KEY (user_id, action, contact_id) AS (
    SELECT DISTINCT user_id, action, dst, 1 FROM asker JOIN {edges} ON src = user_id AND (edit OR action = 'view')
    UNION ALL
    SELECT DISTINCT w.user_id, w.action, g.dst, w.depth + 1
    FROM {cte_name} w JOIN alive ON alive.id = w.contact_id
    JOIN {edges} g ON g.src = w.contact_id AND (g.edit OR w.action = 'view')
    ANTI JOIN recurring.{cte_name} s ON s.user_id = w.user_id AND s.action = w.action AND s.contact_id = g.dst
)"""


BASE_CTES = """
alive AS (SELECT * FROM contact WHERE NOT is_deleted),
request AS (SELECT DISTINCT ON (request_id) * FROM user_request),
record AS (SELECT DISTINCT ON (id) * FROM contact_record),
asker AS (
    SELECT user_id, 'view' AS action, (view_all OR edit_all) IS TRUE AS everyone,
           (view_assigned OR edit_assigned) IS TRUE AS assigned, (view_self OR edit_self) IS TRUE AS own,
           access_deleted IS TRUE AS deleted
    FROM capability
    UNION ALL
    SELECT user_id, 'edit', edit_all IS TRUE, edit_assigned IS TRUE, edit_self IS TRUE, access_deleted IS TRUE
    FROM capability
)"""

# All allowed (user, action, contact) combinations and the access decision for each request. Requires a `reach` CTE.
DECISION_CTES = """
may AS (
    SELECT user_id, action, c.id AS contact_id FROM asker JOIN contact c ON c.id = user_id WHERE own
    UNION
    SELECT user_id, action, c.id FROM asker JOIN contact c ON deleted OR NOT c.is_deleted WHERE everyone
    UNION
    SELECT user_id, action, c.id FROM asker JOIN reach USING (user_id, action) JOIN contact c ON c.id = contact_id
    WHERE assigned AND (deleted OR NOT c.is_deleted)
),
decision AS (
    SELECT q.request_id, q.user_id, q.contact_id, q.action, q.ts, u.assigned, w.depth,
           CASE WHEN u.user_id IS NULL OR c.id IS NULL THEN 'unknown'
                WHEN u.own AND c.id = u.user_id THEN 'self'
                WHEN c.is_deleted IS NOT FALSE AND NOT u.deleted THEN 'deleted'
                WHEN u.everyone THEN 'all'
                WHEN u.assigned AND w.depth IS NOT NULL THEN 'assigned'
                ELSE 'none' END AS rule,
           rule IN ('self', 'all', 'assigned') AS allowed
    FROM request q
    LEFT JOIN asker u ON u.user_id = q.user_id AND u.action = q.action
    LEFT JOIN contact c ON c.id = q.contact_id
    LEFT JOIN reach w ON w.user_id = q.user_id AND w.action = q.action AND w.contact_id = q.contact_id
    WHERE q.action IN ('view', 'edit')
)"""

POLICY = f"{BASE_CTES}, {grants_cte()}, {two_hop_reach_cte()}, {DECISION_CTES}"

CASCADING_POLICY = (
    f"{BASE_CTES}, {grants_cte()}, {transitive_reach_cte()}, {DECISION_CTES}"
)

CACHE_ROWS = """
SELECT user_id, contact_id, if(action = 'view', 'View', 'Edit') AS operation
FROM may JOIN asker USING (user_id, action) WHERE NOT everyone"""


def custom_entries_sql(map_expr: str) -> str:
    """Build an expression for the sorted entries of a custom field map, excluding null, empty and '0' values."""
    return f"coalesce(list_sort([e FOR e IN map_entries({map_expr}) IF e.value NOT IN ('', '0')]), [])"


def same_pair_sql(left_a: str, left_b: str, right_a: str, right_b: str) -> str:
    """Build a predicate that checks whether two contact pairs are equal, ignoring order."""
    return f"list_sort([{left_a}, {left_b}]) = list_sort([{right_a}, {right_b}])"


def same_relationship_sql(left: str, right: str) -> str:
    """Build a predicate that checks whether two relationships have the same type and endpoints, ignoring direction."""
    same_endpoints = same_pair_sql(
        *(f"{alias}.contact_id_{side}" for alias in (left, right) for side in "ab")
    )
    return f"{left}.relationship_type_id = {right}.relationship_type_id AND {same_endpoints}"
