"""Model which relationships normally grant a permission, so that staff can review anomalous grants first.

The model is a hierarchy of grant rates, each shrunk towards its parent level's rate. Training needs only
counts, so all cross-validation folds are fitted in one pass by subtracting each fold's counts from the totals.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgate.learning.training import evaluate_scores
from kithgate.plans.joins import skew_join
from kithgate.plans.staging import stage, stage_as_table
from kithgate.sources.store import Store
from kithgate.sources.tables import Tables

FOLDS = 5

# A grant is flagged as unusual if its predicted probability is below this threshold.
UNUSUAL_SCORE_THRESHOLD = 0.05

# Weight of the parent level's rate, as a pseudo-count of relationships.
PRIOR_WEIGHT = 10

# Ordered from coarse to fine. Each level also conditions on the preceding levels.
_LEVELS = ("direction", "relationship_type_id", "holder", "subject")


def score_grants(tables: Tables) -> DataFrame:
    """Return the `granted` flag and its predicted probability, `score`, per active relationship and direction.

    Scores are out-of-fold. Folds are assigned by unordered contact pair, so that duplicate or
    reversed rows cannot leak labels across folds.
    """
    contact_types = tables.contact.selectExpr(
        "id", "xxhash64(contact_type, sort_array(array_distinct(contact_sub_type)))"
    )
    examples = stage_as_table(
        tables.contact_relationship.where("is_active")
        .join(contact_types.toDF("contact_id_a", "kind_a"), "contact_id_a", "left")
        .join(contact_types.toDF("contact_id_b", "kind_b"), "contact_id_b", "left")
        .selectExpr(
            "id AS relationship_id",
            "relationship_type_id",
            f"pmod(xxhash64(least(contact_id_a, contact_id_b), greatest(contact_id_a, contact_id_b)), {FOLDS}) AS fold",
            """stack(2, 'a_b', kind_a, kind_b, (is_permission_a_b OR is_permission_a_b_v) IS TRUE,
                        'b_a', kind_b, kind_a, (is_permission_b_a OR is_permission_b_a_v) IS TRUE
            ) AS (direction, holder, subject, granted)""",
        )
    ).frame
    counts = stage(
        examples.groupBy("fold", *_LEVELS).agg(
            F.expr("count(1) AS n"), F.expr("count_if(granted) AS yes")
        )
    ).frame

    rates = counts.selectExpr("fold", *_LEVELS, "0.5D AS score")
    for depth in range(1, len(_LEVELS) + 1):
        level_keys = _LEVELS[:depth]
        rates = skew_join(
            rates, _out_of_fold_counts(counts, level_keys), ["fold", *level_keys]
        ).selectExpr(
            "fold",
            *_LEVELS,
            f"(yes + {PRIOR_WEIGHT} * score) / (n + {PRIOR_WEIGHT}) AS score",
        )
    return skew_join(examples, rates, ["fold", *_LEVELS]).selectExpr(
        "relationship_id",
        "direction",
        "granted",
        "score",
        f"granted AND score < {UNUSUAL_SCORE_THRESHOLD} AS unusual",
    )


def learn_unusual_grants(store: Store) -> DataFrame:
    """Publish all scores as `grant_score`, grants to review as `unusual_grant`, and metrics as `grant_quality`."""
    version = store.latest()
    scored = stage(score_grants(version.tables)).frame
    version = version.publish(
        {
            "grant_score": scored,
            "unusual_grant": scored.where("unusual").select(
                "relationship_id", "direction", "score"
            ),
            "grant_quality": evaluate_scores(scored, "granted"),
        }
    )
    return version.read("grant_score")


def _out_of_fold_counts(counts: DataFrame, level_keys: tuple[str, ...]) -> DataFrame:
    """Sum the other folds' counts per fold and `level_keys`. A window partition has at most one row per fold."""
    return (
        counts.groupBy("fold", *level_keys)
        .agg(F.expr("sum(n) AS n"), F.expr("sum(yes) AS yes"))
        .selectExpr(
            "fold",
            *level_keys,
            *(
                f"sum({name}) OVER (PARTITION BY {', '.join(level_keys)}) - {name} AS {name}"
                for name in ("n", "yes")
            ),
        )
    )
