"""Compute the viewers of each contact, storing large viewer sets as bitmaps.

The users who reach a hub form a user set (`crowd`) with access to the contacts downstream of that hub. A contact's
audience is the union of its user sets plus a short explicit list of other viewers. Unions, intersections and counts
run on the bitmaps in buckets of 32,768 users, once per distinct combination of user sets. Bitmaps are exploded only
for the rows their users can view, so the cross product of users and contacts is never materialized, no matter how
many hubs overlap.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgate.functions import bitmaps
from kithgate.operators.filters import lookup, exclude_deleted_contacts
from kithgate.operators.policy import AccessPolicy
from kithgate.operators.reach import find_relay_hubs
from kithgate.plans.joins import FanOutJoin, skew_join, get_max_tasks, union_all
from kithgate.plans.ordering import with_row_number
from kithgate.plans.staging import Staged, stage, stage_as_table

# Number of paths through a relay that justifies storing its users as a bitmap. A contact's other viewers are also
# stored as a bitmap once their count exceeds the square root of this threshold.
CHAINS_PER_CROWD = 2_500

_LISTED = ["user_id", "contact_id"]


@dataclass(frozen=True)
class Audiences:
    """The restricted users who can view each non-deleted contact.

    `seats` assigns a contiguous index to the members of user sets, keeping bitmaps dense even when IDs are sparse.
    `crowds` holds one `bitmap` per user set (`crowd`) and index `bucket`, and `covers` maps each set to its contacts.
    `listed` holds explicit user-contact pairs for each contact's few other viewers.
    """

    seats: DataFrame
    crowds: DataFrame
    covers: DataFrame
    listed: DataFrame

    @classmethod
    def of(cls, policy: AccessPolicy, hubs: Staged | None = None) -> "Audiences":
        """Build the audiences for a policy. The choice of relays used as `hubs` does not affect the results."""
        hubs = hubs or find_relay_hubs(policy.graph, CHAINS_PER_CROWD)
        non_hub_access, hub_entries = policy.up_to_hubs(
            hubs, policy.rights.where("action = 'view'")
        )
        pairs = non_hub_access.where("NOT is_deleted").select(*_LISTED)
        pairs = stage_as_table(
            skew_join(pairs, pairs.groupBy("contact_id").count(), ["contact_id"])
        ).frame
        has_many_viewers = F.col("count") > isqrt(CHAINS_PER_CROWD)

        hub_set_expr = "struct(hub_id AS id, true AS is_hub) AS crowd"
        bitmap_pairs = pairs.where(has_many_viewers).selectExpr(
            *_LISTED, "struct(contact_id AS id, false AS is_hub) AS crowd"
        )
        members = hub_entries.selectExpr("user_id", hub_set_expr).union(
            bitmap_pairs.drop("contact_id")
        )
        # Assign adjacent indexes to users in the same set so that its bitmap spans few buckets.
        sort_keys = stage(
            members.groupBy("user_id").agg(F.expr("min(crowd.id) AS first"))
        )
        user_indexes = stage_as_table(
            with_row_number(sort_keys, [], ["first", "user_id"], "seat").drop("first")
        ).frame
        hub_contacts = exclude_deleted_contacts(
            policy.beyond_hubs(hub_entries), policy.tables.contact
        ).selectExpr("contact_id", hub_set_expr)
        return cls(
            user_indexes,
            bitmaps.build_bitmaps(
                members.join(user_indexes, "user_id"), ["crowd"], "seat"
            ),
            hub_contacts.union(bitmap_pairs.drop("user_id").distinct()),
            pairs.where(~has_many_viewers).select(*_LISTED),
        )

    def secure(self, rows: DataFrame, contact_columns: Sequence[str]) -> DataFrame:
        """Apply row-level security: return each row once per `user_id` who can view all of its `contact_columns`."""
        contact_tuples, shared_bitmaps, listed_viewers = self._viewers(
            rows, list(contact_columns)
        )
        user_indexes = bitmaps.explode_bitmaps(
            shared_bitmaps.repartition(get_max_tasks(rows), "mixes", "bucket"), "seat"
        )
        bitmap_viewers = stage_as_table(
            user_indexes.join(self.seats, "seat").select("mixes", "user_id")
        ).frame
        viewers = union_all(
            [FanOutJoin(bitmap_viewers, ["mixes"]).join(contact_tuples), listed_viewers]
        )
        contact_exprs = [
            f"parties[{i}] AS {column}" for i, column in enumerate(contact_columns)
        ]
        viewers = stage_as_table(viewers.selectExpr("user_id", *contact_exprs)).frame
        return (
            FanOutJoin(viewers, contact_columns)
            .join(rows)
            .select("user_id", *rows.columns)
        )

    def count_viewers(
        self, rows: DataFrame, contact_columns: Sequence[str]
    ) -> DataFrame:
        """Add `viewers`, the number of users `secure` would return for each row, without exploding the bitmaps."""
        contact_tuples, shared_bitmaps, listed_viewers = self._viewers(
            rows, list(contact_columns)
        )
        bitmap_counts = shared_bitmaps.groupBy("mixes").agg(
            F.expr("sum(bitmap_count(bitmap)) AS viewers")
        )
        counts = union_all(
            [
                skew_join(contact_tuples, bitmap_counts, ["mixes"]),
                listed_viewers.selectExpr("parties", "1L AS viewers"),
            ]
        )
        contact_exprs = [
            F.col("parties")[i].alias(column)
            for i, column in enumerate(contact_columns)
        ]
        totals = counts.groupBy(*contact_exprs).agg(F.expr("sum(viewers) AS viewers"))
        return skew_join(rows, totals, contact_columns, "left").fillna(0, ["viewers"])

    def _viewers(
        self, rows: DataFrame, columns: list[str]
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the distinct contact tuples, their intersected viewer bitmaps, and their remaining viewers.

        `parties` holds a tuple's contact IDs, and `mixes` holds a hash of each contact's combination of user sets.
        """
        distinct_keys = rows.select(*columns).dropna().distinct()
        contacts = distinct_keys.select(
            F.explode(F.array(*columns)).alias("contact_id")
        )
        sets_by_contact = lookup(self.covers, contacts).groupBy("contact_id")
        sets_by_contact = sets_by_contact.agg(
            F.expr("sort_array(collect_list(crowd)) AS crowds")
        )
        set_hashes = stage_as_table(
            sets_by_contact.selectExpr("*", "sha2(to_json(crowds), 256) AS mix")
        ).frame
        sets_by_hash = (
            set_hashes.select("mix", "crowds")
            .distinct()
            .selectExpr("mix", "explode(crowds) AS crowd")
        )
        partitioned = sets_by_hash.repartition(get_max_tasks(rows), "mix")
        union_bitmaps = stage(
            bitmaps.union(partitioned.join(self.crowds, "crowd"), ["mix"])
        ).frame

        hash_columns = [f"_mix_{i}" for i in range(len(columns))]
        for column, hash_column in zip(columns, hash_columns):
            distinct_keys = distinct_keys.join(
                set_hashes.select("contact_id", "mix").toDF(column, hash_column),
                column,
                "left",
            )
        contact_tuples = distinct_keys.select(
            F.array(*columns).alias("parties"), F.array(*hash_columns).alias("mixes")
        )
        contact_tuples = stage_as_table(contact_tuples).frame
        required_hashes = (
            contact_tuples.select("mixes")
            .distinct()
            .selectExpr("*", "explode(mixes) AS mix")
        )
        shared_bitmaps = bitmaps.intersect_bitmaps(
            required_hashes.join(union_bitmaps, "mix"), ["mixes"], len(columns)
        )
        return (
            contact_tuples,
            shared_bitmaps,
            self._listed_viewers(contact_tuples, union_bitmaps, len(columns)),
        )

    def _listed_viewers(
        self, contact_tuples: DataFrame, union_bitmaps: DataFrame, width: int
    ) -> DataFrame:
        """Return the users who can view every contact in a tuple but are not in its bitmap intersection.

        To avoid duplicates, each user is matched only at the first contact whose bitmap does not contain them.
        """
        viewers = (
            contact_tuples.selectExpr(
                "*", "posexplode(parties) AS (found_at, contact_id)"
            )
            .join(self.listed, "contact_id")
            .join(self.seats, "user_id", "left")
        )
        for i in range(width):
            is_in_bitmap = F.expr(f"mix = mixes[{i}]") & bitmaps.contains("seat")
            viewers = viewers.join(union_bitmaps, is_in_bitmap, "left")
            can_view = "mix IS NOT NULL"
            if i:
                is_listed = F.expr(
                    f"viewer = user_id AND party = parties[{i}] AND found_at < {i}"
                )
                viewers = viewers.join(
                    self.listed.toDF("viewer", "party"), is_listed, "left"
                )
                can_view += " OR party IS NOT NULL"
            viewers = viewers.where(f"if(found_at = {i}, mix IS NULL, {can_view})")
            viewers = viewers.drop(*union_bitmaps.columns, "viewer", "party")
        return viewers.select("parties", "user_id")
