"""Approximate group statistics using sketches whose size is independent of group size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgate.operators.group_members import group_ancestors
from kithgate.operators.groups import GROUP_CONTACT_KEYS, get_active_groups
from kithgate.operators.subscriptions import get_finished_subscriptions
from kithgate.plans.joins import get_max_tasks
from kithgate.plans.ordering import with_row_number
from kithgate.plans.staging import broadcast_if_small, stage, stage_as_table
from kithgate.sources.tables import Tables

# A sketch has 2**14 registers, for a standard error of 0.8%.
AUDIENCE_SKETCH_BITS = 14

# A signature holds about this many members, for a standard error of at most 0.8% of the smaller group.
SIGNATURE_SIZE = 4096

# A percentile's relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def estimate_audiences(tables: Tables) -> DataFrame:
    """Estimate the distinct contacts who joined each group or any descendant, per year and for 'all'.

    The history is scanned once into a HyperLogLog sketch per group and year. Only sketches are rolled up.
    """
    sketches = (
        tables.subscription_history.where("status = 'Added' AND date IS NOT NULL")
        .groupBy("group_id", F.expr("year(date) AS year"))
        .agg(F.expr(f"hll_sketch_agg(contact_id, {AUDIENCE_SKETCH_BITS}) AS sketch"))
    )
    return (
        sketches.join(group_ancestors(tables.contact_group), "group_id")
        .selectExpr(
            "ancestor_id AS group_id",
            "explode(array(string(year), 'all')) AS period",
            "sketch",
        )
        .groupBy("group_id", "period")
        .agg(F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS contacts_estimate"))
    )


def estimate_overlaps(
    tables: Tables, signature_size: int = SIGNATURE_SIZE
) -> DataFrame:
    """Estimate the number of members shared by each pair of active, non-empty groups.

    A group's signature is its members with the lowest hashes. The fraction of the smaller group's signature
    that is also in the larger group estimates their overlap (containment MinHash), with an error relative
    to the smaller group regardless of the other's size. Groups that fit into a signature are counted exactly.
    """
    members = stage_as_table(
        tables.group_contact.where("status = 'Added'")
        .select(*GROUP_CONTACT_KEYS)
        .distinct()
    ).frame
    member_counts = stage(
        members.join(get_active_groups(tables.contact_group), "group_id", "left_semi")
        .groupBy("group_id")
        .agg(F.expr("count(1) AS members"))
    )
    group_sizes = broadcast_if_small(
        with_row_number(member_counts, [], ["members", "group_id"], "size_rank"),
        member_counts.rows,
    )
    members_with_size = members.join(group_sizes, "group_id")
    signatures = members_with_size.where(
        f"xxhash64(contact_id) / pow(2, 64) + 0.5 <= {signature_size:d} / members"
    )
    # Each group also joins to itself, which gives the size of its signature.
    overlap_counts = stage(
        signatures.selectExpr("contact_id", "size_rank AS smaller")
        .join(
            members_with_size.selectExpr("contact_id", "size_rank AS larger"),
            "contact_id",
        )
        .where("smaller <= larger")
        .groupBy("smaller", "larger")
        .agg(F.expr("count(1) AS hits"))
    ).frame
    return (
        group_sizes.where("size_rank > 1")
        .repartition(get_max_tasks(group_sizes), "size_rank")
        .selectExpr(
            "size_rank AS larger",
            "(group_id, members) AS large",
            "explode(sequence(1, size_rank - 1)) AS smaller",
        )
        .join(
            group_sizes.selectExpr(
                "size_rank AS smaller", "(group_id, members) AS small"
            ),
            "smaller",
        )
        .join(overlap_counts, ["smaller", "larger"], "left")
        .join(
            overlap_counts.where("smaller = larger").selectExpr(
                "smaller", "hits AS signed"
            ),
            "smaller",
            "left",
        )
        .selectExpr(
            "least(small, large).group_id AS group_id_a",
            "greatest(small, large).group_id AS group_id_b",
            "least(small, large).members AS members_a",
            "greatest(small, large).members AS members_b",
            "coalesce(bigint(rint(hits / signed * small.members)), 0) AS shared_estimate",
        )
    )


def estimate_subscription_lengths(history: DataFrame) -> DataFrame:
    """Count finished `subscriptions` per group and estimate their median, 90th and 99th percentile duration."""
    return (
        get_finished_subscriptions(history)
        .groupBy("group_id")
        .agg(
            F.expr("count(1) AS subscriptions"),
            F.expr(
                f"percentile_approx(seconds, array(0.5, 0.9, 0.99), {PERCENTILE_ACCURACY}) AS lengths"
            ),
        )
        .selectExpr(
            "group_id",
            "subscriptions",
            "lengths[0] AS p50_seconds",
            "lengths[1] AS p90_seconds",
            "lengths[2] AS p99_seconds",
        )
    )
