"""DuckDB SQL equivalents of the queries in `writes`."""

from kithgate.operators.integrity import subject_columns
from kithgate.queries.common_sql import (
    BASE_CTES,
    AS_OF_DATE,
    same_relationship_sql,
    custom_entries_sql,
)
from kithgate.queries.memberships_sql import REVOKED, inherited, last_edit
from kithgate.sources.schemas import (
    ENDPOINT_AND_TYPE_COLUMNS,
    PERMISSION_FLAGS,
    RELATIONSHIP_FIELDS,
    SCHEMAS,
    get_primary_key,
)


def _load_counts_sql(table: str) -> str:
    primary_key = get_primary_key(table)
    has_unknown_contact = " OR ".join(
        [
            f"{name} NOT IN (SELECT id FROM contact) AND {name} IS NOT NULL"
            for name in subject_columns(table)
        ]
        or ["false"]
    )
    return f"""
SELECT '{table}' AS table_name, count(*) AS rows_read, count(*) - count(DISTINCT {primary_key}) AS rows_repeated,
       count(DISTINCT {primary_key}) FILTER (is_unknown) AS rows_quarantined,
       count(DISTINCT {primary_key}) FILTER (NOT is_unknown) AS rows_loaded
FROM (SELECT {primary_key}, {has_unknown_contact} AS is_unknown FROM {table})"""


LOAD_SNAPSHOT = " UNION ALL ".join(map(_load_counts_sql, SCHEMAS))


def _param_sql(name: str) -> str:
    return f"trim(params['{name}'], ' ')"


def _form_date_sql(name: str) -> str:
    raw_date = _param_sql(name)
    return f"""
        CASE WHEN starts_with({raw_date}, '0000') THEN NULL
             WHEN regexp_full_match({raw_date}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({raw_date} AS DATE)
             WHEN regexp_full_match({raw_date}, '[0-9]{{8}}|[0-9]{{14}}') THEN try_strptime(left({raw_date}, 8), '%Y%m%d')::DATE
        END"""


_HAS_INVALID_DATE = " OR ".join(
    f"{_param_sql(name)} NOT IN ('', 'null') AND {name} IS NULL"
    for name in ("start_date", "end_date")
)
_HAS_INVALID_FLAG = " OR ".join(
    f"{_param_sql(name)} NOT IN ('1', '0', '')"
    for name in ("is_active", *PERMISSION_FLAGS)
)
_FORM_FLAGS = ", ".join(
    f"coalesce({_param_sql(name)} = '1', false) AS {name}" for name in PERMISSION_FLAGS
)

_FORMS = f"""
{BASE_CTES},
submitted AS (
    SELECT *, {_param_sql("relationship_type_id")} AS token,
           {_form_date_sql("start_date")} AS start_date, {_form_date_sql("end_date")} AS end_date,
           CASE WHEN contact_id IS NULL OR other_id IS NULL THEN 'contact'
                WHEN token IS NULL OR NOT regexp_full_match(token, '[0-9]{{1,18}}_(a_b|b_a)') THEN 'type'
                WHEN {_HAS_INVALID_DATE} THEN 'date'
                WHEN {_HAS_INVALID_FLAG} THEN 'flag' END AS error
    FROM request WHERE action = 'relate'
),
typed AS (
    SELECT request_id, if(token LIKE '%a_b', contact_id, other_id) AS contact_id_a,
           if(token LIKE '%a_b', other_id, contact_id) AS contact_id_b,
           try_cast(split_part(token, '_', 1) AS BIGINT) AS relationship_type_id, start_date, end_date,
           coalesce({_param_sql("is_active")} = '1', true) AS is_active,
           coalesce({_param_sql("description")}, '') AS description, {_FORM_FLAGS}
    FROM submitted WHERE error IS NULL
),
form AS (FROM (SELECT request_id, batch_id, error FROM submitted) LEFT JOIN typed USING (request_id))"""

NORMALIZE_RELATIONSHIP_FORMS = f"WITH {_FORMS} SELECT * EXCLUDE (batch_id) FROM form"


def _is_valid_sql(alias: str) -> str:
    return f"""EXISTS (
        FROM relationship_type t JOIN contact a ON a.id = {alias}.contact_id_a JOIN contact b ON b.id = {alias}.contact_id_b
        WHERE t.id = {alias}.relationship_type_id
          AND (coalesce(contact_type_a, '') = '' OR contact_type_a = a.contact_type)
          AND (coalesce(contact_type_b, '') = '' OR contact_type_b = b.contact_type)
          AND (coalesce(contact_sub_type_a, '') = '' OR list_contains(a.contact_sub_type, contact_sub_type_a))
          AND (coalesce(contact_sub_type_b, '') = '' OR list_contains(b.contact_sub_type, contact_sub_type_b))
    )"""


INGEST_RELATIONSHIP_FORMS = f"""
WITH {_FORMS},
checked AS (SELECT *, {_is_valid_sql("f")} AS fits FROM form f),
judged AS (
    SELECT batch_id,
           CASE WHEN error IS NOT NULL THEN 'malformed'
                WHEN NOT fits THEN 'invalid'
                WHEN EXISTS (FROM checked e WHERE e.fits AND e.request_id < f.request_id AND {same_relationship_sql("e", "f")})
                  OR EXISTS (FROM contact_relationship r WHERE {same_relationship_sql("r", "f")} AND {custom_entries_sql("r.custom")} = [])
                THEN 'duplicate'
                ELSE 'valid' END AS outcome
    FROM checked f
)
SELECT batch_id, count(*) FILTER (outcome = 'valid') AS valid, count(*) FILTER (outcome = 'invalid') AS invalid,
       count(*) FILTER (outcome = 'duplicate') AS duplicate, count(*) FILTER (outcome = 'malformed') AS malformed
FROM judged GROUP BY ALL"""

_SUPPLIED_FIELDS = ", ".join(
    f"if(list_contains(supplied, '{name}'), {name}, NULL) AS {name}"
    for name in RELATIONSHIP_FIELDS
)

_DEDUPLICATED_CHANGES = f"sent AS (SELECT DISTINCT ON (change_id) change_id, op, id, supplied, {_SUPPLIED_FIELDS} FROM relationship_change)"


def _is_duplicate_sql(change_alias: str, other_alias: str) -> str:
    dates_match = " AND ".join(
        f"(list_contains({change_alias}.supplied, '{name}') IS NOT TRUE OR {change_alias}.{name} IS NOT DISTINCT FROM {other_alias}.{name})"
        for name in ("start_date", "end_date")
    )
    return f"""{same_relationship_sql(change_alias, other_alias)} AND {dates_match} AND ({change_alias}.case_id IS NULL OR {change_alias}.case_id = {other_alias}.case_id)
        AND {custom_entries_sql(f"{change_alias}.custom")} = {custom_entries_sql(f"{other_alias}.custom")}"""


# Process creates in order per relationship type and contact pair, accumulating the ids of the valid ones.
INGEST_RELATIONSHIP_CREATES = f"""
WITH RECURSIVE {_DEDUPLICATED_CHANGES},
queued AS (
    SELECT *, {_is_valid_sql("c")} AS fits, EXISTS (FROM contact_relationship r WHERE {_is_duplicate_sql("c", "r")}) AS is_stored,
           min(change_id) OVER tie AS queue, row_number() OVER tie AS place
    FROM sent c WHERE op = 'create'
    WINDOW tie AS (PARTITION BY relationship_type_id, list_sort([contact_id_a, contact_id_b]) ORDER BY change_id)
),
rivalled AS (
    SELECT *, (SELECT coalesce(list(e.change_id), []) FROM queued e
           WHERE e.queue = c.queue AND {_is_duplicate_sql("c", "e")}) AS rivals
    FROM queued c
),
walk(queue, place, outcome, kept) AS (
    SELECT DISTINCT queue, 0::BIGINT, '', []::BIGINT[] FROM queued
    UNION ALL
    SELECT c.queue, c.place,
           CASE WHEN is_stored OR list_has_any(kept, rivals) THEN 'duplicate' WHEN fits THEN 'valid'
               ELSE 'invalid' END AS verdict,
           if(verdict = 'valid', list_append(kept, change_id), kept)
    FROM walk w JOIN rivalled c ON c.queue = w.queue AND c.place = w.place + 1
)
SELECT change_id, outcome,
       if(outcome = 'valid', (is_permission_a_b OR always_permission_a_b) IS TRUE, NULL) AS is_permission_a_b,
       if(outcome = 'valid', (is_permission_b_a OR always_permission_b_a) IS TRUE, NULL) AS is_permission_b_a
FROM queued JOIN walk USING (queue, place) LEFT JOIN relationship_type t ON t.id = relationship_type_id"""

_COALESCED_FIELDS = ", ".join(
    f"if(r.id IS NULL, NULL, coalesce(e.{name}, r.{name})) AS {name}"
    for name in ENDPOINT_AND_TYPE_COLUMNS
)

VALIDATE_RELATIONSHIP_EDITS = f"""
WITH {_DEDUPLICATED_CHANGES},
completed AS (
    SELECT e.* REPLACE ({_COALESCED_FIELDS}), r.id IS NOT NULL AS is_stored
    FROM sent e LEFT JOIN contact_relationship r ON r.id = e.id WHERE op = 'edit'
)
SELECT change_id,
       CASE WHEN NOT is_stored THEN 'not_found'
            WHEN EXISTS (FROM contact_relationship r WHERE r.id != e.id AND {_is_duplicate_sql("e", "r")}) THEN 'duplicate'
            WHEN {_is_valid_sql("e")} THEN 'saved'
            ELSE 'invalid' END AS outcome,
       contact_id_a, contact_id_b, relationship_type_id
FROM completed e"""


def _merged_value_sql(name: str) -> str:
    is_supplied = f"c.op != 'delete' AND list_contains(c.supplied, '{name}')"
    if not name.endswith("_date"):
        is_supplied += f" AND c.{name} IS NOT NULL"
    default = {
        "is_active": "true",
        "description": "''",
        **dict.fromkeys(PERMISSION_FLAGS, "false"),
    }.get(name, "NULL")
    return f"""
        CASE WHEN bool_or({is_supplied}) THEN last(c.{name} ORDER BY change_id) FILTER ({is_supplied})
             WHEN count(r.id) > 0 THEN first(r.{name})
             ELSE {default} END AS {name}"""


UPSERTED = f"""
patched AS (
    SELECT id, {", ".join(_merged_value_sql(name) for name in RELATIONSHIP_FIELDS if name != "custom")},
           count(change_id) > 0 AS is_touched
    FROM contact_relationship r
    FULL JOIN (FROM relationship_change WHERE op IN ('create', 'edit', 'delete')) c USING (id)
    GROUP BY id HAVING (count(r.id) > 0 OR bool_or(op = 'create')) AND bool_or(op = 'delete') IS NOT TRUE
),
upserted AS (
    SELECT p.* EXCLUDE (is_touched) REPLACE (
        if(is_touched AND always_permission_a_b, true, is_permission_a_b) AS is_permission_a_b,
        if(is_touched AND always_permission_b_a, true, is_permission_b_a) AS is_permission_b_a
    )
    FROM patched p LEFT JOIN relationship_type t ON t.id = relationship_type_id
    WHERE contact_id_a IS NOT NULL AND contact_id_b IS NOT NULL AND relationship_type_id IS NOT NULL
)"""

UPSERT_RELATIONSHIPS = f"WITH {UPSERTED} FROM upserted"

UPSERT_BUCKETED_RELATIONSHIPS = UPSERT_RELATIONSHIPS

_SIDE_EFFECTS = """
SELECT DISTINCT 'employer_cleared', c.id, c.id
FROM ended JOIN relationship_type t ON t.id = relationship_type_id AND name_a_b = 'Employee of'
JOIN contact c ON c.id = contact_id_a AND c.employer_id = contact_id_b
UNION ALL SELECT 'membership_revoked', id, contact_id FROM revoked"""

EXPIRE_RELATIONSHIPS = f"""
WITH ended AS (FROM contact_relationship WHERE is_active AND end_date < {AS_OF_DATE}), {REVOKED}
SELECT 'disabled' AS effect, id, contact_id_a AS contact_id FROM ended UNION ALL {_SIDE_EFFECTS}"""

DELETE_RELATIONSHIPS = f"""
WITH asked AS (SELECT DISTINCT id FROM relationship_change WHERE op = 'delete'),
ended AS (FROM contact_relationship SEMI JOIN asked USING (id)), {REVOKED}
SELECT if(ended.id IS NULL, 'not_found', 'deleted') AS effect, id, contact_id_a AS contact_id
FROM asked LEFT JOIN ended USING (id) UNION ALL {_SIDE_EFFECTS}"""

TOGGLE_RELATIONSHIPS = f"""
WITH {last_edit("is_active", "is_active IS NOT NULL")},
toggled AS (SELECT r.* REPLACE (value AS is_active) FROM contact_relationship r JOIN last_edit USING (id)),
ended AS (FROM toggled WHERE NOT is_active), {REVOKED},
remaining AS (FROM membership ANTI JOIN revoked USING (id)), {inherited("toggled", "remaining")}
SELECT if(is_active, 'enabled', 'disabled') AS effect, id, contact_id_a AS contact_id FROM toggled
UNION ALL SELECT 'membership_inherited', owner_membership_id, contact_id FROM inherited
UNION ALL {_SIDE_EFFECTS}"""

PURGE_CONTACT_LINKS = """
WITH purged AS (SELECT contact_id AS purged_id FROM user_request WHERE action = 'purge'),
link AS (
    SELECT 'relationship_deleted' AS effect, id, unnest([contact_id_a, contact_id_b]) AS purged_id
    FROM contact_relationship
    UNION ALL SELECT 'primary_contact_cleared', id, primary_contact_id FROM contact
)
SELECT effect, id, min(purged_id) AS purged_id FROM link SEMI JOIN purged USING (purged_id) GROUP BY ALL"""

FORCE_TYPE_PERMISSIONS = """
SELECT r.id, if(always_permission_a_b, true, is_permission_a_b) AS is_permission_a_b,
       if(always_permission_b_a, true, is_permission_b_a) AS is_permission_b_a
FROM contact_relationship r JOIN relationship_type t ON t.id = relationship_type_id
EXCEPT SELECT id, is_permission_a_b, is_permission_b_a FROM contact_relationship"""

SET_HOUSEHOLD_HEADS = """
SELECT DISTINCT ON (c.id) c.id AS household_id, contact_id_a AS primary_contact_id, r.id AS relationship_id,
       c.primary_contact_id AS old_primary_contact_id, c.primary_contact_id IS DISTINCT FROM contact_id_a AS changed
FROM contact_relationship r JOIN contact c ON c.id = contact_id_b WHERE relationship_type_id = 6 ORDER BY r.id DESC"""

_SURVIVORS = """
fold AS (
    SELECT DISTINCT ON (other_id) other_id, contact_id FROM user_request
    WHERE action = 'merge' AND contact_id != other_id
      AND contact_id IN (SELECT id FROM contact) AND other_id IN (SELECT id FROM contact)
    ORDER BY request_id
),
survivor(other_id, survivor_id, hops) AS (
    SELECT other_id, contact_id, 1 FROM fold WHERE contact_id NOT IN (SELECT other_id FROM fold)
    UNION ALL
    SELECT f.other_id, survivor_id, hops + 1 FROM survivor s JOIN fold f ON f.contact_id = s.other_id
)"""

RESOLVE_MERGE_CHAINS = f"""
WITH RECURSIVE {_SURVIVORS} SELECT other_id, survivor_id, hops FROM fold LEFT JOIN survivor USING (other_id)"""

MERGED_RELATIONSHIPS = f"""
{_SURVIVORS},
landed AS (
    SELECT r.*, coalesce(a.survivor_id, contact_id_a) AS new_a, coalesce(b.survivor_id, contact_id_b) AS new_b,
           (a.other_id IS NOT NULL)::INT + (b.other_id IS NOT NULL)::INT AS substituted,
           new_a = new_b AND contact_id_a != contact_id_b AS circular,
           if(name_a_b = name_b_a, list_sort([new_a, new_b]), [new_a, new_b]) AS new_ends,
           if(name_a_b = name_b_a, list_sort([contact_id_a, contact_id_b]), [contact_id_a, contact_id_b]) AS old_ends
    FROM contact_relationship r LEFT JOIN survivor a ON a.other_id = contact_id_a
    LEFT JOIN survivor b ON b.other_id = contact_id_b LEFT JOIN relationship_type t ON t.id = relationship_type_id
),
merged AS (
    SELECT * REPLACE (new_a AS contact_id_a, new_b AS contact_id_b),
           CASE WHEN circular THEN 'circular'
                WHEN old_ends != first(old_ends) OVER collision THEN 'duplicate'
                WHEN substituted > 0 THEN 'moved'
                ELSE 'kept' END AS outcome
    FROM landed WINDOW collision AS (PARTITION BY circular, relationship_type_id, new_ends ORDER BY substituted, id)
)"""

MERGE_CONTACT_RELATIONSHIPS = f"""
WITH RECURSIVE {MERGED_RELATIONSHIPS} SELECT id, outcome, contact_id_a, contact_id_b FROM merged"""

MERGE_CONTACT_GROUPS = f"""
WITH RECURSIVE {_SURVIVORS},
landed AS (
    SELECT g.*, coalesce(survivor_id, contact_id) AS new_id,
           row_number() OVER (PARTITION BY group_id, new_id ORDER BY survivor_id NULLS FIRST, id) = 1 AS is_base,
           bool_or(status = 'Added') OVER (PARTITION BY group_id, new_id) AS any_added
    FROM group_contact g LEFT JOIN survivor ON other_id = contact_id
),
logged AS (
    SELECT group_id, coalesce(survivor_id, contact_id) AS new_id, count(DISTINCT h.id) AS n
    FROM subscription_history h LEFT JOIN survivor ON other_id = contact_id
    LEFT JOIN landed USING (group_id, contact_id)
    WHERE survivor_id IS NULL OR is_base OR landed.status = 'Added' GROUP BY 1, 2
)
SELECT group_id, new_id AS contact_id, id, if(any_added, 'Added', status) AS status, coalesce(n, 0) AS history_rows
FROM landed LEFT JOIN logged USING (group_id, new_id) WHERE is_base"""
