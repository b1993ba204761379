"""Jobs that keep inherited memberships in sync with relationships."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgate.operators import memberships
from kithgate.operators.changes import get_latest_edits
from kithgate.plans.joins import union_all
from kithgate.plans.staging import stage
from kithgate.sources.store import Append, Merge, Store

# Version metadata key that records the date of the last repair and the state of its input tables afterwards.
LAST_REPAIR_MARK = "membership_repair"

_REPAIR_INPUT_TABLES = (
    "membership",
    "membership_type",
    "contact_relationship",
    "relationship_type",
    "contact",
)


def inherit_memberships(store: Store, as_of: date) -> DataFrame:
    """Propagate memberships along all live relationships and return the newly inherited memberships."""
    version = store.latest()
    tables = version.tables
    inherited = memberships.inherit(tables.contact_relationship, tables, as_of)
    new_memberships = stage(
        memberships.with_new_ids(inherited, tables.membership)
    ).frame
    version = version.publish(
        {
            "membership": Append(new_memberships.drop("relationship_id")),
            "inheritance_report": new_memberships,
        }
    )
    return version.read("inheritance_report")


def repair_inherited_memberships(store: Store, as_of: date) -> DataFrame:
    """Recursively revoke invalid inherited memberships, fill the available slots and return a report of both.

    `membership_repair_report` lists each 'membership_revoked' with its `wave` and `reason`, and each
    'membership_inherited' under its owner membership's id. Rerunning with the same date and tables is a no-op.
    """
    version = store.latest()
    tables = version.tables
    if version.marks.get(LAST_REPAIR_MARK) != [
        as_of.isoformat(),
        version.stamps(*_REPAIR_INPUT_TABLES),
    ]:
        revoked = stage(memberships.fallen_copies(tables, as_of)).frame
        pruned_tables = tables.replacing(
            membership=tables.membership.join(revoked, "id", "left_anti")
        )
        inherited = memberships.inherit(
            tables.contact_relationship, pruned_tables, as_of
        )
        new_memberships = stage(
            memberships.with_new_ids(inherited, tables.membership)
        ).frame.drop("relationship_id")
        effects = [
            revoked.selectExpr("'membership_revoked' AS effect", "*"),
            new_memberships.selectExpr(
                "'membership_inherited' AS effect",
                "owner_membership_id AS id",
                "contact_id",
                "status",
            ),
        ]
        changes = {
            "membership": Merge(["id"], None, revoked, new_memberships),
            "membership_repair_report": union_all(effects),
        }
        with store.transaction() as txn:
            repaired_version = txn.latest().publish(changes)
            repaired_version.publish(
                {},
                {
                    LAST_REPAIR_MARK: [
                        as_of.isoformat(),
                        repaired_version.stamps(*_REPAIR_INPUT_TABLES),
                    ]
                },
            )
    return store.latest().read("membership_repair_report")


def expire_retyped_memberships(store: Store, changes: DataFrame) -> DataFrame:
    """Mark inherited memberships as Expired when an edit changes the type of their last supporting relationship."""
    version = store.latest()
    expired = stage(
        memberships.expired_by_retyping(
            get_latest_edits(changes, "relationship_type_id"), version.tables
        )
    ).frame
    version = version.publish(
        {
            "membership": Merge(
                ["id"],
                expired.drop("relationship_id").withColumn("status", F.lit("Expired")),
            ),
            "retyping_report": expired.selectExpr(
                "id AS membership_id",
                "contact_id",
                "status AS old_status",
                "relationship_id",
            ),
        }
    )
    return version.read("retyping_report")


def revoke_backdated_memberships(
    store: Store, changes: DataFrame, as_of: date
) -> DataFrame:
    """Delete memberships inherited through relationships whose end date was last edited to a date before `as_of`."""
    version = store.latest()
    tables = version.tables
    backdated = get_latest_edits(changes, "end_date").where(F.col("new_value") < as_of)
    revoked = stage(
        memberships.revoked_by(
            tables.contact_relationship.join(backdated, "id", "left_semi"), tables
        ).join(
            backdated.selectExpr("id AS relationship_id", "new_value AS ended_on"),
            "relationship_id",
        )
    ).frame
    report = revoked.selectExpr(
        "id AS membership_id",
        "contact_id",
        "owner_membership_id",
        "relationship_id",
        "ended_on",
    )
    version = version.publish(
        {"membership": Merge(["id"], deletes=revoked), "backdating_report": report}
    )
    return version.read("backdating_report")
