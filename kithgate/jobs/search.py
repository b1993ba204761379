"""Jobs that search a store's contacts using its name index and keep that index up to date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgate.operators.filters import lookup
from kithgate.operators.name_index import NameIndex, build_name_postings
from kithgate.operators.policy import AccessPolicy
from kithgate.operators.search import run_searches, parse_search_requests
from kithgate.plans.staging import scratch_scope, stage
from kithgate.sources.store import Change, Merge, Store, Version

# Version metadata key that identifies the contact table snapshot the index was built from.
NAME_INDEX_BASIS = "name_index_basis"


def answer_searches(store: Store, requests: DataFrame, as_of: date) -> DataFrame:
    """Overwrite and return `search_page` with each 'search' request's result page, using the stored name index."""
    name_index = refresh_name_index(store)
    version = store.latest()
    pages = run_searches(
        parse_search_requests(requests),
        AccessPolicy(version.tables, as_of),
        names=name_index,
    ).pages()
    return version.publish({"search_page": pages}).read("search_page")


def refresh_name_index(store: Store) -> NameIndex:
    """Incrementally update `name_gram` and `name_gram_count` for contacts whose names have changed."""
    version = store.latest()
    indexed_version = version.as_it_was(version.marks.get(NAME_INDEX_BASIS, {}))
    if indexed_version.stamps("contact") != version.stamps("contact"):
        with scratch_scope(store.spark):
            changes = (
                _update_name_index(indexed_version, version)
                if indexed_version.has("contact")
                else _build_name_index(version.tables.contact)
            )
            version = version.publish(
                changes, {NAME_INDEX_BASIS: {"contact": version.entries["contact"]}}
            )
    return NameIndex(version.read("name_gram"), version.read("name_gram_count"))


def _build_name_index(contacts: DataFrame) -> dict[str, Change]:
    postings = build_name_postings(contacts)
    return {
        "name_gram": postings.sortWithinPartitions("gram", "contact_id"),
        "name_gram_count": postings.groupBy("gram").agg(F.expr("count(1) AS contacts")),
    }


def _update_name_index(indexed_version: Version, version: Version) -> dict[str, Change]:
    name_changes = stage(
        version.differences(indexed_version, "contact", ["id", "sort_name"])
    )
    if not name_changes.rows:
        return {}
    postings = build_name_postings(name_changes.frame, "is_current")
    count_deltas = postings.selectExpr("gram", "if(is_current, 1L, -1L) AS contacts")
    counts = count_deltas.unionByName(
        lookup(version.read("name_gram_count"), count_deltas.select("gram"))
    )
    changed_ids = name_changes.frame.selectExpr("id AS contact_id")
    return {
        "name_gram": Merge(
            ["contact_id"],
            deletes=changed_ids,
            inserts=postings.where("is_current").drop("is_current"),
        ),
        "name_gram_count": Merge(
            ["gram"], counts.groupBy("gram").agg(F.expr("sum(contacts) AS contacts"))
        ),
    }
