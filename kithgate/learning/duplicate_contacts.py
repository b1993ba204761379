"""Train a duplicate contact classifier on staff merge decisions to rank the merge queue."""

from datetime import date

from pyspark.sql import DataFrame

from kithgate.functions.dates import date_literal
from kithgate.learning.training import publish_scores, train
from kithgate.operators.feeds import distinct_requests
from kithgate.operators.filters import lookup
from kithgate.plans.staging import stage, stage_as_table
from kithgate.sources.store import Store


def _normalize_text(text_expr: str) -> str:
    """Build SQL that lowercases text and keeps only letters and digits, returning null if none remain."""
    return rf"nullif(regexp_replace(lower({text_expr}), r'[^\p{{L}}\p{{N}}]', ''), '')"


def _normalize_entries(array_expr: str, value_expr: str) -> str:
    return f"array_compact(transform({array_expr}, entry -> {_normalize_text(value_expr)}))"


# SQL expressions for the contact fields to compare. Sort names have the format "Family, Given".
_TEXT_FIELDS = {
    "name": _normalize_text("coalesce(sort_name, display_name)"),
    "family": _normalize_text("substring_index(sort_name, ',', 1)"),
    "given": _normalize_text("substring_index(sort_name, ',', -1)"),
}
_EXACT_MATCH_FIELDS = {
    "initial": f"left({_TEXT_FIELDS['given']}, 1)",
    "kind": "contact_type",
    "employer": "employer_id",
    "job": _normalize_text("job_title"),
}
_LIST_FIELDS = {
    "emails": _normalize_entries("emails", "entry.email"),
    "mailboxes": _normalize_entries("emails", "substring_index(entry.email, '@', 1)"),
    "phones": _normalize_entries("phones", "entry.phone"),
    "streets": _normalize_entries("addresses", "entry.street_address"),
    "postcodes": _normalize_entries("addresses", "entry.postal_code"),
}

# Each feature is symmetric in the two contacts: positive for a match, negative for a mismatch, null if unknown.
_COMPARISON_FEATURES = (
    *(
        f"1 - 2 * levenshtein(a_{n}, b_{n}) / greatest(length(a_{n}), length(b_{n}))"
        for n in _TEXT_FIELDS
    ),
    *(f"2 * int(a_{n} = b_{n}) - 1" for n in (*_TEXT_FIELDS, *_EXACT_MATCH_FIELDS)),
    *(
        f"if(size(a_{n}) > 0 AND size(b_{n}) > 0, 2 * int(arrays_overlap(a_{n}, b_{n})) - 1, NULL)"
        for n in _LIST_FIELDS
    ),
    "int(startswith(a_given, b_given) OR startswith(b_given, a_given))",
)


def add_pair_features(pairs: DataFrame, contacts: DataFrame) -> DataFrame:
    """Add symmetric comparison `features` to each (`contact_id`, `other_id`) pair where both contacts exist."""
    fields = _TEXT_FIELDS | _EXACT_MATCH_FIELDS | _LIST_FIELDS
    referenced = lookup(
        contacts, pairs.selectExpr("explode(array(contact_id, other_id)) AS id")
    )
    normalized = stage_as_table(
        referenced.selectExpr(
            "id", *(f"{sql} AS {name}" for name, sql in fields.items())
        )
    ).frame
    joined = pairs
    for side, join_key in (("a", "contact_id"), ("b", "other_id")):
        joined = joined.join(
            normalized.toDF(join_key, *(f"{side}_{name}" for name in fields)), join_key
        )
    features = ", ".join(
        f"coalesce(double({comparison}), 0)" for comparison in _COMPARISON_FEATURES
    )
    return joined.selectExpr(*pairs.columns, f"array({features}) AS features")


def learn_duplicate_contacts(
    store: Store, requests: DataFrame, cutoff: date
) -> DataFrame:
    """Train on 'merge' and 'keep_apart' decisions before `cutoff`, and score those on or after it."""
    decisions = distinct_requests(
        requests,
        ["merge", "keep_apart"],
        "contact_id",
        "other_id",
        "int(action = 'merge') AS label",
        f"to_date(ts) < {date_literal(cutoff)} AS is_past",
    )
    examples = stage(
        add_pair_features(
            decisions.where("contact_id != other_id"), store.latest().tables.contact
        )
    ).frame
    model_path = train(
        examples.where("is_past"), len(_COMPARISON_FEATURES), store, "duplicate"
    )
    return publish_scores(
        store,
        "duplicate",
        model_path,
        examples.where("NOT is_past").select("request_id", "label", "features"),
    )
