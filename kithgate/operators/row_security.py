"""Row-level security: restrict a table to the rows whose contacts each user may view."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgate.operators.audiences import Audiences
from kithgate.operators.filters import exclude_deleted_contacts
from kithgate.operators.policy import AccessPolicy
from kithgate.operators.reach import find_relay_hubs
from kithgate.plans.joins import FanOutJoin, skew_join, union_all
from kithgate.plans.set_unions import SetUnions
from kithgate.plans.staging import stage_as_table


def get_visible_pairs(
    policy: AccessPolicy, users: DataFrame | None = None
) -> DataFrame:
    """Return the non-deleted contacts visible to each restricted user. Unrestricted users get no rows."""
    requests = (policy.tables.capability if users is None else users).selectExpr(
        "user_id", "'view' AS action"
    )
    return stage_as_table(
        policy.permitted(requests)
        .where("NOT is_deleted")
        .select("user_id", "contact_id")
    ).frame


def secure(
    df: DataFrame, contact_columns: Sequence[str], visible_pairs: DataFrame
) -> DataFrame:
    """Return each row once per `user_id` who may view the contacts in all of its contact columns.

    `visible_pairs` comes from `get_visible_pairs`. The 'View' rows of the access cache also work, in which case
    users with access_deleted can see the rows of deleted contacts.

    With one contact column, `df` may be a streaming DataFrame. With several, each row is first joined to the viewers
    of its least visible contact, so a widely visible contact does not cause a large fan-out.
    """
    visible_pairs = visible_pairs.select("user_id", "contact_id")
    if len(contact_columns) == 1:
        secured = FanOutJoin(
            visible_pairs.toDF("user_id", *contact_columns), contact_columns
        ).join(df)
    else:
        viewer_join = FanOutJoin(visible_pairs.toDF("user_id", "_rarest"), ["_rarest"])
        secured = viewer_join.join(
            _with_least_visible_contact(df, contact_columns, visible_pairs)
        )
        for column in contact_columns:
            secured = secured.join(
                visible_pairs.toDF("user_id", column), ["user_id", column], "left_semi"
            )
    return secured.select("user_id", *df.columns)


def secure_by_policy(
    df: DataFrame, contact_columns: Sequence[str], policy: AccessPolicy
) -> DataFrame:
    """Return the same rows as `secure` with `get_visible_pairs`, without cross joining a hub's users and contacts."""
    hubs = find_relay_hubs(policy.graph)
    if hubs.rows:
        return Audiences.of(policy, hubs).secure(df, contact_columns)
    return secure(df, contact_columns, get_visible_pairs(policy))


def secure_for_user(
    df: DataFrame, contact_columns: Sequence[str], policy: AccessPolicy, user_id: int
) -> DataFrame:
    """Return the rows visible to one user, whether restricted or not. An unknown user gets no rows."""
    user_rights = policy.rights.where("action = 'view'").where(
        F.col("user_id") == user_id
    )
    if user_rights.where("on_all").isEmpty():
        visible_contacts = get_visible_pairs(policy, user_rights).select("contact_id")
    else:
        visible_contacts = policy.tables.contact.where("NOT is_deleted").select("id")
    secured = df
    for column in contact_columns:
        secured = secured.join(visible_contacts.toDF(column), column, "left_semi")
    return secured.select(*df.columns)


def create_secured_view(
    name: str,
    df: DataFrame,
    contact_columns: Sequence[str],
    policy: AccessPolicy,
    user_id: int,
) -> None:
    """Register the result of `secure_for_user` as a Spark SQL temporary view."""
    secure_for_user(df, contact_columns, policy, user_id).createOrReplaceTempView(name)


def compute_contribution_totals(records: DataFrame, policy: AccessPolicy) -> DataFrame:
    """Return the count, donor count and total amount of the completed contributions visible to each user.

    Contributions are pre-aggregated per donor before the join to users. Donors reached through hubs are aggregated
    using bitmaps, so they are never joined to individual users or double-counted when hubs overlap.
    """
    completed = records.where("record_type = 'contribution' AND status = 'Completed'")
    donor_totals = (
        completed.select("id", "contact_id", "amount")
        .distinct()
        .groupBy("contact_id")
        .agg(
            F.expr("count(1) AS contributions"),
            F.expr("1L AS donors"),
            F.expr("sum(amount) AS total_amount"),
        )
    )
    donor_totals = stage_as_table(
        exclude_deleted_contacts(donor_totals, policy.tables.contact)
    ).frame
    viewers = policy.rights.where("action = 'view'")
    hubs = find_relay_hubs(policy.graph)
    global_totals = _sum_measures(
        donor_totals.selectExpr("*", "true AS on_all"), ["on_all"]
    )
    partial_totals = [
        skew_join(
            viewers.select("user_id", "on_all"),
            stage_as_table(global_totals).frame,
            ["on_all"],
            "left",
        )
    ]
    user_contacts, user_hubs = policy.up_to_hubs(hubs, viewers)
    if hubs.rows:
        hub_donors = policy.beyond_hubs(user_hubs).join(
            donor_totals, "contact_id", "left_semi"
        )
        user_hubs, hub_donors = (
            df.withColumnRenamed("hub_id", "set_id") for df in (user_hubs, hub_donors)
        )
        donor_sets = SetUnions(user_hubs, ["user_id"], hub_donors, "contact_id")
        user_contacts = donor_sets.lacking(user_contacts)
        partial_totals.append(_sum_donor_totals(donor_sets, donor_totals))
    totals = _sum_measures(
        union_all(
            [*partial_totals, skew_join(user_contacts, donor_totals, ["contact_id"])]
        ),
        ["user_id"],
    )
    return totals.withColumn(
        "total_amount", F.expr("cast(total_amount AS decimal(38,2))")
    )


def _sum_donor_totals(donor_sets: SetUnions, donor_totals: DataFrame) -> DataFrame:
    """Sum donor totals per user. Amounts are split into two integers, since cents alone could overflow 64 bits."""
    split_totals = donor_totals.selectExpr(
        "*",
        "total_amount DIV 1000000 AS millions",
        "total_amount % 1000000 * 100 AS cents",
    )
    return donor_sets.sums(
        split_totals, ["contributions", "donors", "millions", "cents"]
    ).selectExpr(
        "user_id",
        "bigint(contributions) AS contributions",
        "bigint(donors) AS donors",
        "cast(millions * 100000000 + cents AS decimal(34,0)) * 0.01 AS total_amount",
    )


def _sum_measures(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    measures = ("contributions", "donors", "total_amount")
    return df.groupBy(*keys).agg(
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in measures)
    )


def _with_least_visible_contact(
    df: DataFrame, contact_columns: Sequence[str], visible_pairs: DataFrame
) -> DataFrame:
    viewer_counts = visible_pairs.groupBy("contact_id").agg(
        F.expr("count(1) AS viewers")
    )
    with_counts = df
    for column in contact_columns:
        with_counts = skew_join(
            with_counts, viewer_counts.toDF(column, f"_viewers_of_{column}"), [column]
        )
    candidates = ", ".join(
        f"struct(_viewers_of_{column} AS viewers, {column} AS id)"
        for column in contact_columns
    )
    return with_counts.selectExpr("*", f"least({candidates}).id AS _rarest")
