"""Access policy: combine user rights with the grant graph to determine view and edit permissions."""

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgate.operators import reach
from kithgate.operators.filters import lookup
from kithgate.operators.grants import (
    stage_grant_graph,
    grant_arcs,
    grant_periods,
    explode_by_permission,
)
from kithgate.operators.reach_index import ReachIndex
from kithgate.operators.rights import get_action_rights
from kithgate.plans.joins import skew_join
from kithgate.plans.staging import Staged, stage, stage_as_table
from kithgate.sources.tables import Tables

_GRANT_ALLOWS_ACTION = "(can_edit OR action = 'view')"

# The rule that decides a request, or null if the decision depends on the grants.
_RULE_FROM_RIGHTS = """
    CASE WHEN on_all IS NULL OR is_hidden IS NULL THEN 'unknown'
         WHEN on_self AND user_id = contact_id THEN 'self'
         WHEN is_hidden AND NOT on_deleted THEN 'deleted'
         WHEN on_all THEN 'all'
         WHEN NOT on_assigned THEN 'none'
    END"""


@dataclass(frozen=True)
class AccessPolicy:
    """View and edit permissions on the date `as_of`. The first matching rule below applies.

    unknown   the user or the contact does not exist: denied
    self      the contact is the user, who has the right on their own record: allowed
    deleted   the contact's `is_deleted` is true or null, and the user lacks access_deleted: denied
    all       the user has the right on all contacts: allowed
    assigned  the user has the right on assigned contacts, and a grant path leads to the contact: allowed
    none      denied

    A path has at most two grants unless `cascade` is set. Editing requires a path of edit grants only,
    unless `any_grant_edits` is set: the legacy application's searches and cache do not distinguish grant types.
    With `cascade`, an `index` of that date's graph replaces traversal, but does not provide `depth`.
    """

    tables: Tables
    as_of: date
    cascade: bool = False
    any_grant_edits: bool = False
    index: ReachIndex | None = field(default=None, compare=False)

    @cached_property
    def graph(self) -> DataFrame:
        """The grant graph on `as_of`, computed once and shared by all queries against this policy."""
        arcs = grant_arcs(self.tables.contact_relationship, self.as_of)
        can_edit_expr = "true AS can_edit" if self.any_grant_edits else "can_edit"
        return stage_grant_graph(
            arcs.selectExpr("source_id", "target_id", can_edit_expr),
            self.tables.contact,
        )

    @cached_property
    def rights(self) -> DataFrame:
        """One row per user and action; see `get_action_rights`."""
        return get_action_rights(self.tables.capability)

    def prepared(self) -> "AccessPolicy":
        """Compute the graph eagerly and return this policy."""
        _ = self.graph
        return self

    def decide(self, requests: DataFrame) -> DataFrame:
        """Add `allowed`, `rule` and, for 'assigned', `depth` to rows of `user_id`, `contact_id`, `action`."""
        join_keys = ["user_id", "action", "contact_id"]
        prechecked = self._screen(requests)
        undecided_pairs = prechecked.where("rule IS NULL").select(*join_keys).distinct()
        if self.cascade and self.index:
            reachable = self.index.confirmed(undecided_pairs)
        elif self.cascade:
            reachable = _traverse_by_action(
                reach.within_reach, undecided_pairs, self.graph
            )
        else:
            reachable = reach.filter_within_two_hops(
                undecided_pairs, self.graph, _GRANT_ALLOWS_ACTION
            )
        return _finalize_decisions(prechecked, reachable, join_keys)

    def decide_on_day(self, requests: DataFrame, date_column: str) -> DataFrame:
        """Like `decide`, but every grant must be valid on the date in the request's `date_column`."""
        if self.cascade:
            raise ValueError("decisions on each request's own day need cascading off")
        join_keys = ["user_id", "action", "contact_id", date_column]
        prechecked = self._screen(requests)
        temporal_graph = stage_grant_graph(
            grant_periods(self.tables.contact_relationship), self.tables.contact
        )
        grant_condition = f"{_GRANT_ALLOWS_ACTION} AND unix_date({date_column}) BETWEEN first_day AND last_day"
        reachable = reach.filter_within_two_hops(
            prechecked.where("rule IS NULL").select(*join_keys).distinct(),
            temporal_graph,
            grant_condition,
        )
        return _finalize_decisions(prechecked, reachable, join_keys)

    def reached(self, user_actions: DataFrame) -> DataFrame:
        """Return the ids reachable through grants for distinct (`user_id`, `action`) pairs, ignoring user rights."""
        user_actions = user_actions.select("user_id", "action")
        return (
            self.index.reached(user_actions)
            if self.cascade and self.index
            else _traverse_by_action(self._chains, user_actions, self.graph)
        )

    def permitted(self, user_actions: DataFrame | None = None) -> DataFrame:
        """Return every allowed (`user_id`, `action`, `contact_id`), with the contact's `is_deleted`.

        `user_actions` restricts the result to the given (user, action) pairs. A user with the right on all
        contacts gets no rows for that action, since they would only duplicate the contact table.
        """
        rights = self._restricted(user_actions)
        return self._allowed(rights, self.reached(rights.where("on_assigned")))

    def up_to_hubs(
        self, hubs: Staged, user_actions: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the `permitted` rows reachable without passing through a hub, and the hub entry points.

        The entry points list, per user and action, each `hub_id` from which paths continue.
        """
        rights = self._restricted(user_actions)
        users = rights.where("on_assigned").select("user_id", "action")
        truncated_reach = stage_as_table(
            _traverse_by_action(
                self._chains, users, reach.truncate_at_hubs(hubs, self.graph)
            )
        ).frame
        extendable = truncated_reach.where("true" if self.cascade else "depth = 1")
        hub_entries = extendable.join(hubs.hinted, F.expr("contact_id = source_id"))
        return self._allowed(rights, truncated_reach), hub_entries.selectExpr(
            "user_id", "action", "source_id AS hub_id"
        )

    def beyond_hubs(self, hub_entries: DataFrame) -> DataFrame:
        """Return the ids reachable downstream of each `hub_id` and `action`, as `contact_id`."""
        traverse = reach.access_closure if self.cascade else reach.direct_access
        hubs = hub_entries.selectExpr("hub_id AS user_id", "action").distinct()
        return _traverse_by_action(traverse, hubs, self.graph).selectExpr(
            "user_id AS hub_id", "action", "contact_id"
        )

    def reached_neighbours(
        self, user_anchors: DataFrame, links: DataFrame
    ) -> DataFrame:
        """For distinct (`user_id`, `anchor_id`) pairs, return the anchor's linked contacts reachable by the user."""
        find_neighbours = (
            reach.neighbours_within_reach
            if self.cascade
            else reach.neighbours_within_two_hops
        )
        return find_neighbours(user_anchors, links, self.graph)

    def viewable_neighbours(
        self, user_anchors: DataFrame, links: DataFrame
    ) -> DataFrame:
        """For each (`user_id`, `anchor_id`), return the anchor's linked contacts that the user may view.

        `links` maps each `anchor_id` to non-deleted `contact_id`s. As in `permitted`, users who may
        view all contacts get no rows.
        """
        viewers = user_anchors.join(
            self.rights.where("action = 'view' AND NOT on_all"), "user_id"
        )
        self_access = viewers.where("on_self").selectExpr(
            "user_id", "anchor_id", "user_id AS contact_id"
        )
        assigned_access = self.reached_neighbours(
            viewers.where("on_assigned").select("user_id", "anchor_id"), links
        )
        return lookup(self_access, links).unionByName(assigned_access).distinct()

    @property
    def _chains(self) -> Callable[..., DataFrame]:
        return reach.access_closure if self.cascade else reach.inherited_access

    def _restricted(self, user_actions: DataFrame | None) -> DataFrame:
        rights = self.rights.where("NOT on_all")
        return (
            rights
            if user_actions is None
            else lookup(rights, user_actions.select("user_id", "action"))
        )

    def _allowed(self, rights: DataFrame, reachable: DataFrame) -> DataFrame:
        """Return the permissions that users with these rights have on reachable contacts and their own record."""
        assigned_access = reachable.join(self.rights, ["user_id", "action"]).where(
            "NOT (on_self AND contact_id = user_id)"
        )
        self_access = rights.where("on_self").selectExpr(
            "user_id", "action", "user_id AS contact_id", "true AS on_deleted"
        )
        return self._open(
            assigned_access.select(*self_access.columns).union(self_access), "user_id"
        )

    def _open(self, candidates: DataFrame, principal_column: str) -> DataFrame:
        """Keep rows whose contact exists and is either not deleted or allowed by the row's `on_deleted`."""
        return (
            candidates.join(
                self.tables.contact.selectExpr("id AS contact_id", "is_deleted"),
                "contact_id",
            )
            .where("on_deleted OR NOT is_deleted")
            .select(principal_column, "action", "contact_id", "is_deleted")
        )

    def _screen(self, requests: DataFrame) -> DataFrame:
        contacts = self.tables.contact.selectExpr(
            "id AS contact_id", "is_deleted IS NOT FALSE AS is_hidden"
        )
        return stage(
            requests.join(self.rights, ["user_id", "action"], "left")
            .join(contacts, "contact_id", "left")
            .selectExpr(*requests.columns, f"{_RULE_FROM_RIGHTS} AS rule")
        ).frame


def _traverse_by_action(
    traverse: Callable[..., DataFrame], queries: DataFrame, graph: DataFrame
) -> DataFrame:
    """Run a `reach` traversal for both actions at once: 'view' over all grants and 'edit' over edit grants."""
    reachable = traverse(
        queries.selectExpr("* EXCEPT (action)", "action = 'edit' AS is_edit"),
        explode_by_permission(graph),
        ["is_edit"],
    )
    return reachable.selectExpr(
        "* EXCEPT (is_edit)", "if(is_edit, 'edit', 'view') AS action"
    )


def _finalize_decisions(
    prechecked: DataFrame, reachable: DataFrame, join_keys: list[str]
) -> DataFrame:
    return skew_join(
        prechecked, reachable.selectExpr("*", "true AS _is_reached"), join_keys, "left"
    ).selectExpr(
        *prechecked.drop("rule").columns,
        "coalesce(rule IN ('self', 'all'), _is_reached, false) AS allowed",
        "coalesce(rule, if(_is_reached, 'assigned', 'none')) AS rule",
        *(
            ["if(rule IS NULL, depth, NULL) AS depth"]
            if "depth" in reachable.columns
            else []
        ),
    )
