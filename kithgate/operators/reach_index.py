"""A reachability index over the grant graph that avoids materializing the transitive closure.

Strongly connected components are condensed to form a DAG. The components are ranked by descending degree and assigned
two-hop labels (Cohen, Halperin, Kaplan and Zwick, 2003): a component lists each landmark that it reaches, or is reached
from, by a path on which nothing outranks that landmark. Every path has a highest-ranked component, so one component
reaches another if and only if the out-labels of the first and the in-labels of the second share a landmark.

A cycle therefore costs one row per contact and a hub one row per neighbour, whereas the closure is quadratic in both.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgate.operators.grants import explode_by_permission
from kithgate.plans.components import condense
from kithgate.plans.joins import FanOutJoin, skew_join
from kithgate.plans.routes import find_short_routes
from kithgate.plans.staging import stage, stage_as_table
from kithgate.plans.traversal import propagate

# Number of low bits in a rank that hold a unique ID. The high bits hold the component's degree bucket.
_NUMBER_BITS = 56

_COMPONENT_KEYS = ["from_id", "to_id"]

# A contact is reachable from itself only if it lies on a cycle.
_IS_CHAIN = "from_id != to_id OR on_cycle"


@dataclass(frozen=True)
class ReachIndex:
    """Reachability index of a grant graph for the view and edit actions.

    `members` maps each `action` and `contact_id` to its component as a path source (`from_id`), its component as a
    path target (`to_id`), and whether the latter is `on_cycle`. The two differ for a contact that does not relay grants.
    `labels` maps each `component` to its `landmark`s, including itself. `leads_there` is true for out-labels and
    false for in-labels.
    """

    members: DataFrame
    labels: DataFrame

    @classmethod
    def of(cls, graph: DataFrame) -> "ReachIndex":
        """Build the index for a graph from `grants.stage_grant_graph`.

        The number of iterations scales with the longest path of components, not of contacts.
        """
        action_arcs = explode_by_permission(graph).selectExpr(
            "*", "if(is_edit, 'edit', 'view') AS action", "NOT relays AS only_starts"
        )
        endpoints_expr = "stack(2, source_id, only_starts, target_id, false) AS (contact_id, only_starts)"
        nodes = (
            action_arcs.selectExpr("action", endpoints_expr)
            .distinct()
            .withColumn("node", F.monotonically_increasing_id())
        )
        nodes = stage_as_table(nodes).frame
        sources = nodes.toDF("action", "source_id", "only_starts", "source")
        targets = nodes.where("NOT only_starts")
        arcs = stage_as_table(
            action_arcs.join(sources, ["action", "source_id", "only_starts"])
            .join(
                targets.selectExpr("action", "contact_id AS target_id", "node"),
                ["action", "target_id"],
            )
            .selectExpr("source AS source_id", "node AS target_id")
        ).frame
        node_components = nodes.join(condense(arcs), "node", "left")
        node_components = stage_as_table(
            node_components.withColumn(
                "component", F.expr("nvl(component, xxhash64(node))")
            )
        ).frame
        condensed = stage_as_table(
            _rename_arc_columns(
                arcs, node_components.select("node", "component")
            ).distinct()
        ).frame
        ranks = _rank_components(condensed)
        members = (
            node_components.join(ranks, "component")
            .groupBy("action", "contact_id")
            .agg(
                F.expr("max_by(rank, only_starts) AS from_id"),
                F.expr("max(rank) FILTER (WHERE NOT only_starts) AS to_id"),
                F.expr("bool_or(on_cycle) AS on_cycle"),
            )
        )
        self_labels = ranks.selectExpr("rank", "rank", "explode(array(false, true))")
        labels = _labels(
            _rename_arc_columns(
                condensed.where("source_id != target_id"),
                ranks.select("component", "rank"),
            )
        )
        return cls(members, labels.union(self_labels))

    def confirmed(self, pairs: DataFrame) -> DataFrame:
        """Filter distinct (`user_id`, `action`, `contact_id`) rows to those where the user can reach the contact."""
        mapped_pairs = stage(
            pairs.join(self._starts, ["user_id", "action"]).join(
                self._ends, ["contact_id", "action"]
            )
        ).frame
        routes = find_short_routes(
            mapped_pairs.select(*_COMPONENT_KEYS).distinct(),
            *_COMPONENT_KEYS,
            self._outward,
            self._inward,
        )
        reachable = skew_join(
            mapped_pairs,
            routes.select(*_COMPONENT_KEYS).distinct(),
            _COMPONENT_KEYS,
            "left_semi",
        )
        return reachable.where(_IS_CHAIN).select(*pairs.columns)

    def reached(self, requests: DataFrame) -> DataFrame:
        """Return every `contact_id` reachable from each distinct (`user_id`, `action`), using only joins."""
        users = stage(requests.join(self._starts, ["user_id", "action"])).frame
        landmarks = self._outward.toDF("from_id", "landmark").join(
            users, "from_id", "left_semi"
        )
        reachable = FanOutJoin(
            self._inward.toDF("landmark", "to_id"), ["landmark"]
        ).join(landmarks)
        reachable = stage(reachable.select(*_COMPONENT_KEYS).distinct()).frame
        contacts = FanOutJoin(self._ends.drop("action"), ["to_id"]).join(reachable)
        pairs = FanOutJoin(users, ["from_id"]).join(contacts.where(_IS_CHAIN))
        return pairs.select("user_id", "action", "contact_id")

    @property
    def _starts(self) -> DataFrame:
        return self.members.selectExpr("action", "contact_id AS user_id", "from_id")

    @property
    def _ends(self) -> DataFrame:
        return self.members.where("to_id IS NOT NULL").drop("from_id")

    @property
    def _outward(self) -> DataFrame:
        return self.labels.where("leads_there").selectExpr(
            "component AS source_id", "landmark AS target_id"
        )

    @property
    def _inward(self) -> DataFrame:
        return self.labels.where("NOT leads_there").selectExpr(
            "landmark AS source_id", "component AS target_id"
        )


def _rename_arc_columns(arcs: DataFrame, id_mapping: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        arcs = arcs.join(id_mapping.toDF(f"{endpoint}_id", endpoint), f"{endpoint}_id")
    return arcs.selectExpr("source AS source_id", "target AS target_id")


def _rank_components(condensed: DataFrame) -> DataFrame:
    """Assign each component a unique `rank`, with the lowest values for the highest degrees.

    Ties are broken by component hash, which splits up long paths.
    """
    endpoints_expr = "stack(2, source_id, 1, target_id, 0) AS (component, leaves)"
    degree_product_expr = "double(1 + sum(leaves)) * (1 + sum(1 - leaves))"
    return stage_as_table(
        condensed.selectExpr(endpoints_expr, "source_id = target_id AS is_loop")
        .groupBy("component")
        .agg(
            F.expr(f"bigint(log2({degree_product_expr})) AS class"),
            F.expr("bool_or(is_loop) AS on_cycle"),
        )
        .sortWithinPartitions("component")
        .selectExpr(
            "* EXCEPT (class)",
            f"shiftleft(-class, {_NUMBER_BITS}) + monotonically_increasing_id() AS rank",
        )
    ).frame


def _labels(arcs: DataFrame) -> DataFrame:
    """Build labels by propagating each component as a landmark in both directions, only into components it outranks."""
    bidirectional_expr = (
        "stack(2, false, source_id, target_id, true, target_id, source_id)"
    )
    staged_arcs = stage(
        arcs.selectExpr(f"{bidirectional_expr} AS (leads_there, source_id, target_id)")
    )
    seeds = staged_arcs.frame.where("target_id > source_id").selectExpr(
        "leads_there", "source_id AS landmark", "target_id AS node", "0 AS value"
    )
    propagated = propagate(
        seeds,
        staged_arcs,
        "if(target_id > landmark, 0, NULL)",
        ["landmark"],
        ["leads_there"],
    )
    return propagated.selectExpr("node AS component", "landmark", "leads_there")
