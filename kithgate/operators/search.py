"""Run batches of contact searches with access control.

Requests with the same criteria and scope are deduplicated into one search, which is matched and sorted once.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgate.functions import criteria
from kithgate.functions.dates import date_literal, has_status
from kithgate.operators.feeds import distinct_requests
from kithgate.operators.group_members import get_subtree_members
from kithgate.operators.name_index import NameIndex
from kithgate.operators.policy import AccessPolicy
from kithgate.operators.search_matching import CRITERIA, find_by_criteria, find_matches
from kithgate.plans.joins import FanOutJoin, skew_join, union_all
from kithgate.plans.paging import paginate
from kithgate.plans.staging import stage_as_table
from kithgate.sources.tables import Tables

# The record types that a search can return, and the mailing statuses that indicate recipient engagement.
RECORD_TYPES = ("contribution", "participant", "activity", "case", "mailing")
ENGAGED_MAILING_STATUSES = ("Opened", "Clicked", "Replied")

_FORM_CRITERIA = (
    "nullif(lower(params['name']), '') AS fragment",
    "nullif(params['tag'], '') AS tag",
    "nullif(params['contact_type'], '') AS of_type",
)

_NAME_INITIAL = "coalesce(upper(left(ltrim(sort_name), 1)), '')"

_SORT_COLUMNS = ["sort_key", "contact_id"]


def parse_search_requests(requests: DataFrame) -> DataFrame:
    """Parse the distinct 'search' requests into the schema that `run_searches` expects."""
    return distinct_requests(
        requests,
        ["search"],
        "user_id",
        "page",
        "page_size",
        "group_id AS in_group",
        *_FORM_CRITERIA,
        "params['operator'] <=> 'OR' AS needs_any",
        "params['deleted_contacts'] <=> '1' AS wants_deleted",
    )


def build_form_criteria() -> Column:
    """Convert the form fields of a `parse_search_requests` row into criteria that can be combined with others."""
    return criteria.of_form(
        F.col("needs_any"),
        (F.col("in_group"), criteria.equals("groups", F.col("in_group"))),
        (F.col("fragment"), criteria.contains("sort_name", F.col("fragment"))),
        (F.col("tag"), criteria.equals("tags", F.col("tag"), exact=True)),
        (
            F.col("of_type"),
            criteria.equals("contact_type", F.col("of_type"), exact=True),
        ),
    )


def parse_search_add_requests(requests: DataFrame, groups: DataFrame) -> DataFrame:
    """Parse the distinct 'search_add' requests for existing groups. `group_id` is the destination group."""
    add_requests = distinct_requests(
        requests, ["search_add"], "user_id", "group_id", "ts", *_FORM_CRITERIA
    )
    return add_requests.join(
        groups.selectExpr("id AS group_id"), "group_id"
    ).selectExpr(
        "*", "bigint(NULL) AS in_group", "false AS needs_any", "false AS wants_deleted"
    )


@dataclass(frozen=True)
class SearchResults:
    """Results of a search batch: the `requests`, each with its `search_id`, and the `matches` of every search."""

    requests: DataFrame
    matches: DataFrame
    policy: AccessPolicy

    def pages(
        self,
        initial: str | None = None,
        sort_by: str | None = None,
        descending: bool = False,
    ) -> DataFrame:
        """Return each request's page of results, optionally filtered to names starting with `initial`.

        Rows are ordered by lowercased sort name, or by `sort_by`, a SQL expression over the contact table.
        Ties are broken by contact ID.
        """
        matches = (
            self.matches
            if initial is None
            else self.matches.where(F.expr(_NAME_INITIAL) == initial)
        )
        if sort_by:
            sort_keys = self.policy.tables.contact.selectExpr(
                "id AS contact_id", f"{sort_by} AS sort_key"
            )
            matches = matches.drop("sort_key").join(sort_keys, "contact_id")
        requests = self.requests.select("request_id", "search_id", "page", "page_size")
        pages = paginate(matches, requests, ["search_id"], _SORT_COLUMNS, descending)
        return pages.select(
            "request_id", "contact_id", "position", "sort_name", "total"
        )

    def initial_index(self) -> DataFrame:
        """Return the match count and the position of the first match for each request and initial.

        Names that share a prefix up to their first letter sort into a contiguous run, so positions are derived from
        run counts. Individual matches are counted only in the rare run where two initials have the same lowercase form.
        """
        run_keys = ["search_id", "run"]
        prefix_expr = (
            "left(sort_key, length(sort_key) - length(ltrim(sort_key)) + 1) AS run"
        )
        matches = self.matches.selectExpr(
            "search_id",
            prefix_expr,
            f"{_NAME_INITIAL} AS initial",
            "(sort_key, contact_id) AS key",
        )
        run_window = "OVER (PARTITION BY search_id, run)"
        offset_expr = f"sum(contacts) OVER (PARTITION BY search_id ORDER BY run) - sum(contacts) {run_window}"
        runs = stage_as_table(
            matches.groupBy(*run_keys, "initial")
            .agg(F.expr("count(1) AS contacts"), F.expr("min(key) AS first"))
            .selectExpr(
                "*",
                f"{offset_expr} AS ahead",
                f"first > min(first) {run_window} AS is_inside",
            ),
            inside="count_if(is_inside)",
        )
        offsets = runs.frame
        if runs.observed["inside"]:
            preceding_matches = skew_join(
                offsets.where("is_inside"), matches.drop("initial"), run_keys
            ).where("key < first")
            sum_exprs = (
                F.expr(f"sum({name}) AS {name}") for name in ("contacts", "ahead")
            )
            offsets = union_all(
                [
                    offsets,
                    preceding_matches.selectExpr(*run_keys, "initial", "1L AS ahead"),
                ]
            )
            offsets = offsets.groupBy(*run_keys, "initial").agg(*sum_exprs)
        agg_exprs = [
            F.expr("sum(contacts) AS contacts"),
            F.expr("min(ahead) + 1 AS first_position"),
        ]
        return self._per_request(
            offsets.groupBy("search_id", "initial").agg(*agg_exprs)
        )

    def records(self, facts: DataFrame) -> DataFrame:
        """Return the rows of `facts`, any table with a `contact_id`, for each request's matched contacts."""
        return self._per_request(self._joined_with(facts))

    def mailing_recipients(self, records: DataFrame) -> DataFrame:
        """Return the mailing count and latest mailing timestamp for each request and matched contact.

        Mailings are filtered by the request's `mailing_status`, `first_day` and `last_day`, each null if unused.
        """
        daily_mailings = (
            records.where("record_type = 'mailing'")
            .select("id", "contact_id", "status", "ts")
            .distinct()
            .groupBy("contact_id", "status", F.expr("to_date(ts) AS day"))
            .agg(F.expr("count(1) AS mailings"), F.expr("max(ts) AS last_mailed"))
        )
        filters = self.requests.select(
            "request_id", "search_id", "mailing_status", "first_day", "last_day"
        )
        return (
            FanOutJoin(filters, ["search_id"])
            .join(self._joined_with(daily_mailings))
            .where("mailing_status IS NULL OR status = mailing_status")
            .where(
                "(first_day IS NULL OR day >= first_day) AND (last_day IS NULL OR day <= last_day)"
            )
            .groupBy("request_id", "contact_id")
            .agg(
                F.expr("sum(mailings) AS mailings"),
                F.expr("max(last_mailed) AS last_mailed"),
            )
        )

    def related(self, relationships: DataFrame, direction: str = "a_b") -> DataFrame:
        """Return the contacts currently related to each request's matches, with the number of matches linked to each.

        The matched contact is side A for direction 'a_b' and side B for 'b_a'. The user must also be allowed
        to view the related contact.
        """
        source_side, target_side = {"a_b": "ab", "b_a": "ba"}[direction]
        links = (
            relationships.where(has_status("current", self.policy.as_of))
            .selectExpr(
                f"contact_id_{source_side} AS contact_id",
                f"contact_id_{target_side} AS related_id",
            )
            .distinct()
        )
        names = self.policy.tables.contact.where("NOT is_deleted").selectExpr(
            "id AS contact_id", "sort_name"
        )
        related = stage_as_table(
            self._joined_with(links)
            .groupBy("search_id", F.expr("related_id AS contact_id"))
            .agg(F.expr("count(1) AS matches"))
            .join(names, "contact_id")
        ).frame
        view_requests = self.requests.selectExpr(
            "search_id", "request_id", "user_id", "'view' AS action"
        )
        allowed = self.policy.decide(
            FanOutJoin(view_requests, ["search_id"]).join(related)
        ).where("allowed")
        return allowed.select("request_id", "contact_id", "sort_name", "matches")

    def destinations(self) -> DataFrame:
        """Return the first and last 'search_add' request for each destination group and matched contact."""
        agg_exprs = [F.expr("min(first) AS first"), F.expr("max(last) AS last")]
        requests = self.requests.selectExpr(
            "*", "(request_id, ts AS date) AS first", "(request_id, ts AS date) AS last"
        )
        group_join = FanOutJoin(
            requests.groupBy("search_id", "group_id").agg(*agg_exprs), ["search_id"]
        )
        group_matches = (
            group_join.join(self.matches)
            .groupBy("group_id", "contact_id")
            .agg(*agg_exprs)
        )
        return group_matches.selectExpr(
            "group_id", "contact_id", "inline(array_distinct(array(first, last)))"
        )

    def _joined_with(self, facts: DataFrame) -> DataFrame:
        """Join the matches to `facts` with a fan-out join, since both sides may be heavily skewed on `contact_id`."""
        matches = stage_as_table(self.matches.select("search_id", "contact_id")).frame
        return FanOutJoin(matches, ["contact_id"]).join(facts)

    def _per_request(self, df: DataFrame) -> DataFrame:
        request_join = FanOutJoin(
            self.requests.select("request_id", "search_id"), ["search_id"]
        )
        return request_join.join(df).select("request_id", *df.columns).drop("search_id")


def run_searches(
    requests: DataFrame,
    policy: AccessPolicy,
    among: Column | str = "true",
    members: DataFrame | None = None,
    names: NameIndex | None = None,
) -> SearchResults:
    """Find the contacts that meet each request's criteria and are visible to its user.

    A request has `request_id`, `user_id` and the criteria `in_group`, `fragment` (a lowercased substring of the
    sort name), `tag` and `of_type`, each null if unused. Criteria are combined with AND, or with OR if `needs_any`.
    If `wants_deleted` is set and the user has access_deleted, only deleted contacts are searched.
    `among` is an additional predicate on the contact table, applied to all searches.

    By default, a group's members are its contacts with status 'Added'. If `members` (`group_id`, `contact_id`) is
    given instead, each search is restricted to its group, and `needs_any` applies only to the other criteria.
    If a persisted `names` index is given, it is used for fragment lookups instead of building one on the fly.
    """
    keyed_requests = _assign_search_ids(requests, policy, ["needs_any", *CRITERIA])
    matches = find_matches(
        keyed_requests.where("request_id = search_id"), policy, among, members, names
    )
    return SearchResults(keyed_requests, matches, policy)


def run_criteria_searches(requests: DataFrame, policy: AccessPolicy) -> SearchResults:
    """Like `run_searches`, but for requests that each have their own nested `criteria`; see `functions.criteria`.

    A request also has `request_id`, `user_id` and `wants_deleted`. Requests with invalid criteria return no matches.
    """
    keyed_requests = _assign_search_ids(requests, policy, ["criteria"])
    return SearchResults(
        keyed_requests,
        find_by_criteria(keyed_requests.where("request_id = search_id"), policy),
        policy,
    )


def search_within_groups(requests: DataFrame, policy: AccessPolicy) -> DataFrame:
    """Return a page of results for each request on an active group, searching that group and its subgroups.

    Members from saved searches are included and deleted contacts are excluded. `via_group_id` identifies the group
    that contains the contact.
    """
    active_groups = policy.tables.contact_group.where("is_active").selectExpr(
        "id AS in_group"
    )
    group_requests = stage_as_table(
        requests.join(active_groups, "in_group").withColumn(
            "wants_deleted", F.lit(False)
        )
    ).frame
    groups = group_requests.selectExpr("request_id", "in_group AS group_id")
    members = stage_as_table(
        get_subtree_members(groups.select("group_id"), policy.tables)
    ).frame
    pages = run_searches(group_requests, policy, members=members).pages()
    pages_with_groups = pages.join(groups, "request_id").join(
        members, ["group_id", "contact_id"]
    )
    return pages_with_groups.select(*pages.columns, "via_group_id")


def get_searchable_records(
    tables: Tables, start_date: date, end_date: date
) -> DataFrame:
    """Return the records and memberships in a date range in a common schema, excluding mailings with no engagement."""
    records = tables.contact_record.where(
        f"record_type IN {RECORD_TYPES} AND (record_type != 'mailing' OR status IN {ENGAGED_MAILING_STATUSES})"
    ).selectExpr(
        "record_type",
        "id AS record_id",
        "contact_id",
        "to_date(ts) AS record_date",
        "status",
        "amount",
    )
    memberships = tables.membership.selectExpr(
        "'membership'", "id", "contact_id", "start_date", "status", "NULL"
    )
    return (
        records.distinct()
        .union(memberships)
        .where(
            f"record_date BETWEEN {date_literal(start_date)} AND {date_literal(end_date)}"
        )
    )


def _assign_search_ids(
    requests: DataFrame, policy: AccessPolicy, criteria_columns: list[str]
) -> DataFrame:
    """Assign a shared `search_id` to requests with the same criteria and scope, dropping those of unknown users."""
    scoped_requests = requests.join(
        policy.rights.where("action = 'view'"), "user_id"
    ).selectExpr(
        *requests.columns,
        "if(on_all, NULL, user_id) AS viewer_id",
        "wants_deleted AND on_deleted AS is_deleted",
    )
    search_keys = ["viewer_id", "is_deleted", *criteria_columns]
    search_ids = scoped_requests.groupBy(*search_keys).agg(
        F.expr("min(request_id) AS search_id")
    )
    return stage_as_table(skew_join(scoped_requests, search_ids, search_keys)).frame
