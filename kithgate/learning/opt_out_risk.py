"""Predict which members will opt out of a group, using only the subscription history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgate.functions.dates import date_literal
from kithgate.learning.training import publish_scores, train
from kithgate.operators.groups import GROUP_CONTACT_KEYS
from kithgate.plans.joins import skew_join
from kithgate.plans.staging import stage, stage_as_table
from kithgate.sources.store import Store

HORIZON_MONTHS = 6

METHODS = ("Admin", "Email", "Web", "API")

# Departures are counted over a fixed lookback window before the cutoff. Cumulative counts would
# grow between the training cutoff and the scoring cutoff and inflate all scores.
_FEATURES = (
    *(f"method <=> {index}" for index, _ in enumerate(METHODS, 1)),
    "ln(30 + days_in)",
    "ln(1 + departures)",
    "ln((group_id_departures + 2) / (group_id_members + group_id_departures + 10))",
    "ln((contact_id_departures + 0.5) / (contact_id_members + contact_id_departures + 2))",
)


def build_member_examples(history: DataFrame, cutoff: date) -> DataFrame:
    """Build scoring examples for members as of `cutoff`, and training examples (`is_past`) one horizon earlier.

    `features` use only rows dated before the example's own cutoff. `label` indicates whether the group-contact
    pair has a 'Removed' row within the following horizon, so the training label window ends at `cutoff`.
    """
    cutoff_expr = (
        f"add_months({date_literal(cutoff)}, if(is_past, -{HORIZON_MONTHS}, 0))"
    )
    memberships = stage_as_table(
        history.where("date IS NOT NULL")
        .selectExpr(
            "id",
            *GROUP_CONTACT_KEYS,
            "status",
            "to_date(date) AS day",
            f"array_position(array{METHODS}, method) AS method",
        )
        .distinct()
        .selectExpr("*", "explode(array(true, false)) AS is_past")
        .selectExpr("*", f"{cutoff_expr} AS cutoff")
        .where(f"day < add_months(cutoff, {HORIZON_MONTHS})")
        .groupBy("is_past", *GROUP_CONTACT_KEYS)
        .agg(
            F.expr(
                "max_by(status <=> 'Added', id) FILTER (WHERE day < cutoff) AS is_member"
            ),
            F.expr("max_by(method, id) FILTER (WHERE day < cutoff) AS method"),
            F.expr(
                "max_by(datediff(cutoff, day), id) FILTER (WHERE day < cutoff) AS days_in"
            ),
            F.expr(
                "count_if(status = 'Removed' AND datediff(cutoff, day) BETWEEN 1 AND 365) AS departures"
            ),
            F.expr("max(int(status <=> 'Removed' AND day >= cutoff)) AS label"),
        )
    ).frame
    members = memberships.where("is_member")
    for key in GROUP_CONTACT_KEYS:
        churn = memberships.groupBy("is_past", key).agg(
            F.expr(f"count_if(is_member) AS {key}_members"),
            F.expr(f"sum(departures) AS {key}_departures"),
        )
        members = skew_join(members, churn, ["is_past", key])
    features = ", ".join(f"double({feature})" for feature in _FEATURES)
    return members.selectExpr(
        "is_past", *GROUP_CONTACT_KEYS, "label", f"array({features}) AS features"
    )


def learn_opt_out_risk(store: Store, cutoff: date) -> DataFrame:
    """Train on the six months before `cutoff`, and score members as of that date for the next six months."""
    examples = stage(
        build_member_examples(store.latest().tables.subscription_history, cutoff)
    ).frame
    model_path = train(examples.where("is_past"), len(_FEATURES), store, "opt_out")
    return publish_scores(
        store, "opt_out", model_path, examples.where("NOT is_past").drop("is_past")
    )
