"""Match contacts against many searches, each with its own nested criteria (see `functions.criteria`).

Criteria are never collected to the driver, so the query plan is the same regardless of their number and shape.

1. Flatten each tree into a list of predicates (the `tests` column). Each predicate has a jump target for true and
   one for false, which together encode "and", "or" and "not".
2. Scan the referenced fields once and build an inverted index from lookup terms to contacts.
3. Use posting list sizes to pick each search's cheapest predicates such that every match satisfies at least one.
   Their postings are the candidates, unless the search's scope has fewer contacts.
4. Evaluate each candidate against its search's predicates in a single expression.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgate.operators.contact_fields import (
    normalize_value,
    get_contact_values,
    get_contact_fields,
)
from kithgate.operators.filters import lookup
from kithgate.operators.name_index import GRAM_LENGTH, ngrams_sql
from kithgate.plans.joins import FanOutJoin, skew_join
from kithgate.plans.staging import Staged, stage_as_table
from kithgate.sources.tables import Tables

LEVELS_PER_PASS = 4

# A range is looked up by the common prefix of its bounds, up to this many characters.
MAX_PREFIX_LENGTH = 32

_NODE_SCHEMA = """`and` array<string>, `or` array<string>, `not` string,
    field string, exact boolean, equals string, contains string, `from` string, `to` string"""

# A predicate's `place` is its hex-encoded path in the tree. These two terminal states sort after every path.
_MET, _UNMET = "'y'", "'z'"

_NODE_CHILDREN = (
    "coalesce(node.and, node.or, if(node.not IS NULL, NULL, array(node.not)))"
)
_TERM_KEY = ["reading", "kind", "width", "term"]

_PASSES_TEST = """exists(get(values, test.reading), held -> if(
    test.fragment IS NULL, held >= nvl(test.low, held) AND held <= nvl(test.high, held), contains(held, test.fragment)
))"""
_MEETS_CRITERIA = f"""aggregate(
    tests, '', (next, test) -> if(test.place < next, next, if({_PASSES_TEST}, test.if_met, test.if_unmet))
) = {_MET}"""

_UNBOUNDED = f"{2**63 - 1}L"

# The smallest N such that the criteria fail if all predicates with at most N postings fail. Computed by a reverse fold.
_BOTTLENECK = f"""aggregate(
    reverse(tests),
    array(struct({_MET} AS place, {_UNBOUNDED} AS needs), struct({_UNMET} AS place, 0L AS needs)),
    (later, test) -> array(struct(test.place AS place, greatest(
        least(test.contacts, filter(later, step -> step.place >= test.if_met)[0].needs),
        filter(later, step -> step.place >= test.if_unmet)[0].needs
    ) AS needs)) || later
)[0].needs"""


def match_criteria(searches: DataFrame, scopes: DataFrame, tables: Tables) -> DataFrame:
    """Pair each `search_id` with every `contact_id` that meets its `criteria` and is listed in `scopes` for its `scope`.

    Null criteria match all contacts. Criteria with a malformed node or an unknown field match none.
    """
    searches = searches.selectExpr(
        "search_id", "scope", """nvl(criteria, '{"and": []}') AS criteria"""
    )
    searches = searches.withColumn("criteria_id", F.unhex(F.sha2("criteria", 256)))
    predicates = _extract_leaf_tests(
        searches.select("criteria_id", "criteria").distinct(), tables
    )
    field_specs = sorted(predicates.observed["readings"])
    spec_array = F.lit(field_specs).cast("array<string>")
    predicates = predicates.frame.withColumn(
        "reading", F.array_position(spec_array, F.col("reading")).cast("int") - 1
    )
    contacts = stage_as_table(
        get_contact_values(tables, [spec.rsplit(" ", 1) for spec in field_specs])
    ).frame
    postings = stage_as_table(
        _postings(contacts, _explode_lookup_terms(predicates))
    ).frame
    programs = stage_as_table(_compile_programs(predicates, postings)).frame

    with_scope_size = skew_join(
        searches.drop("criteria"), scopes.groupBy("scope").count(), ["scope"]
    )
    search_plans = stage_as_table(
        with_scope_size.join(programs.drop("tests"), "criteria_id")
    ).frame
    search_columns = ["search_id", "criteria_id", "scope"]
    scan_candidates = FanOutJoin(
        search_plans.where("count <= cost").select(*search_columns), ["scope"]
    ).join(scopes)
    probes = FanOutJoin(
        search_plans.where("count > cost").selectExpr(
            *search_columns, "inline(lookups)"
        ),
        _TERM_KEY,
    )
    index_candidates = (
        probes.join(postings)
        .select(*search_columns, "contact_id")
        .distinct()
        .join(scopes, scopes.columns, "left_semi")
    )
    candidates = (
        scan_candidates.unionByName(index_candidates)
        .join(contacts, "contact_id")
        .join(programs, "criteria_id")
    )
    return candidates.where(_MEETS_CRITERIA).select("search_id", "contact_id")


def find_invalid_criteria(df: DataFrame, tables: Tables) -> DataFrame:
    """Return the rows whose `criteria` contain a malformed node or reference an unknown field."""
    distinct_criteria = (
        df.selectExpr("criteria AS criteria_id", "criteria").dropna().distinct()
    )
    return lookup(
        df,
        _extract_leaf_tests(distinct_criteria, tables)
        .frame.where("is_faulty")
        .selectExpr("criteria_id AS criteria"),
    )


def _extract_leaf_tests(criteria: DataFrame, tables: Tables) -> Staged:
    """Extract the leaf predicates and normalize their operands. Unsatisfiable predicates have a null `reading`."""
    fields = get_contact_fields(tables.contact.schema)
    is_known = F.col("node.field").isin(*fields)
    is_number = F.col("node.field").isin(
        *(name for name, field in fields.items() if field.is_number)
    )
    text_mode = F.expr("if(node.exact, 'exact', 'lower')")
    mode = F.when(is_number & F.expr("node.contains IS NULL"), "number").otherwise(
        text_mode
    )
    operands = {
        "fragment": "node.contains",
        "low": "nvl(node.equals, node.from)",
        "high": "nvl(node.equals, node.to)",
    }
    operands_valid = " AND ".join(
        f"({name} IS NULL) = ({raw_expr} IS NULL)"
        for name, raw_expr in operands.items()
    )
    is_satisfiable = (
        f"is_known AND {operands_valid} AND coalesce(fragment, low, high) IS NOT NULL"
    )
    leaves = (
        _flatten_criteria(criteria)
        .withColumns({"form": mode, "is_known": is_known})
        .withColumns(
            {
                name: normalize_value(F.expr(raw_expr), F.col("form"))
                for name, raw_expr in operands.items()
            }
        )
        .selectExpr(
            "criteria_id",
            "place",
            "if_met",
            "if(node.and IS NULL, if_unmet, if_met) AS if_unmet",
            f"if({is_satisfiable}, node.field || ' ' || form, NULL) AS reading",
            *operands,
            f"is_known IS NOT TRUE AND {_NODE_CHILDREN} IS NULL AS is_faulty",
        )
    )
    return stage_as_table(leaves, readings="collect_set(reading)")


def _flatten_criteria(criteria: DataFrame) -> DataFrame:
    """Expand nodes until only leaves remain. Each child falls through to its next sibling unless it short-circuits."""

    def child_path_sql(index: str) -> str:
        return f"place || lpad(hex({index}), 8, '0')"

    has_next = f"number + 1 < size({_NODE_CHILDREN})"
    root_targets = (f"{_MET} AS if_met", f"{_UNMET} AS if_unmet")
    nodes = criteria.selectExpr(
        "criteria_id",
        f"from_json(criteria, '{_NODE_SCHEMA}') AS node",
        "'' AS place",
        *root_targets,
    )
    while True:
        for _ in range(LEVELS_PER_PASS):
            nodes = nodes.selectExpr(
                "*", f"posexplode_outer({_NODE_CHILDREN}) AS (number, part)"
            ).selectExpr(
                "criteria_id",
                f"if(number IS NULL, node, from_json(part, '{_NODE_SCHEMA}')) AS node",
                f"nvl({child_path_sql('number')}, place) AS place",
                f"""CASE WHEN node.and IS NOT NULL AND {has_next} THEN {child_path_sql("number + 1")}
                         WHEN nvl(node.and, node.or) IS NULL AND number = 0 THEN if_unmet
                         ELSE if_met END AS if_met""",
                f"""CASE WHEN node.and IS NULL AND {has_next} THEN {child_path_sql("number + 1")}
                         WHEN nvl(node.and, node.or) IS NULL AND number = 0 THEN if_met
                         ELSE if_unmet END AS if_unmet""",
            )
        staged = stage_as_table(nodes, branches=f"count_if(size({_NODE_CHILDREN}) > 0)")
        nodes = staged.frame
        if not staged.observed["branches"]:
            return nodes


def _explode_lookup_terms(predicates: DataFrame) -> DataFrame:
    """Return one row per predicate and lookup term. Each term's postings include all of the predicate's matches."""
    prefix_length = f"size(filter(sequence(1, {MAX_PREFIX_LENGTH}), n -> n <= length(low) AND left(low, n) = left(high, n)))"
    return predicates.selectExpr(
        "*",
        "CASE WHEN fragment IS NOT NULL THEN 'gram' WHEN low = high THEN 'whole' ELSE 'prefix' END AS kind",
        f"if(kind = 'gram', least(length(fragment), {GRAM_LENGTH}), if(kind = 'whole', 0, {prefix_length})) AS width",
    ).selectExpr(
        "*", f"explode_outer({_index_terms('coalesce(fragment, low, high)')}) AS term"
    )


def _index_terms(text: str) -> str:
    return f"if(kind = 'gram', {ngrams_sql(text, 'width')}, array(if(kind = 'whole', {text}, left({text}, width))))"


def _postings(contacts: DataFrame, probes: DataFrame) -> DataFrame:
    # Safe to broadcast: the number of lookup kinds is bounded by the schema, regardless of the number of searches.
    lookup_kinds = F.broadcast(probes.select("reading", "kind", "width").distinct())
    field_values = contacts.selectExpr(
        "contact_id", "posexplode(values) AS (reading, texts)"
    ).join(lookup_kinds, "reading")
    terms = field_values.selectExpr("*", "explode(texts) AS held").selectExpr(
        "*", f"explode({_index_terms('held')}) AS term"
    )
    return lookup(terms.select(*_TERM_KEY, "contact_id"), probes.select(*_TERM_KEY))


def _compile_programs(predicates: DataFrame, postings: DataFrame) -> DataFrame:
    """Compile each `criteria_id` into its ordered `tests`, its index `lookups` and their `cost` in rows."""
    term_counts = skew_join(
        _explode_lookup_terms(predicates),
        postings.groupBy(*_TERM_KEY).count(),
        _TERM_KEY,
        "left",
    ).fillna(0, ["count"])
    rarest_terms = term_counts.groupBy(*predicates.columns).agg(
        F.expr("min(count) AS contacts"),
        F.expr(f"min_by(({', '.join(_TERM_KEY)}), count) AS lookup"),
    )
    predicate_struct = "struct(place, if_met, if_unmet, reading, fragment, low, high, contacts, lookup)"
    return (
        rarest_terms.groupBy("criteria_id")
        .agg(
            F.expr(f"sort_array(collect_list({predicate_struct})) AS tests"),
            F.expr("bool_or(is_faulty) AS is_faulty"),
        )
        .where("NOT is_faulty")
        .selectExpr("*", f"{_BOTTLENECK} AS needs")
        .selectExpr(
            "*", "filter(tests, test -> test.contacts BETWEEN 1 AND needs) AS needed"
        )
        .selectExpr(
            "criteria_id",
            "tests",
            "array_distinct(needed.lookup) AS lookups",
            f"if(needs = {_UNBOUNDED}, needs, aggregate(needed, 0L, (sum, test) -> sum + test.contacts)) AS cost",
        )
    )
