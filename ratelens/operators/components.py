"""Find the connected components of nodes that share links."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.operators.lookup import SizedLookup, join_lookup
from ratelens.sources.scratch import materialize_and_count

# A hub first adopts its minimum neighbour's label, and needs a second pass with the same ordering
# to propagate that label to its other neighbours.
_PASSES_PER_ORDER = 3


def connected_components(memberships: DataFrame) -> DataFrame:
    """Assign a `component` label to every `node` (bigint) that shares a `link` with another.

    Each link becomes a star around one of its nodes, so the edge count is linear rather than
    quadratic. The graph is then reduced by randomized contraction (Boegeholz, Brand and Todor,
    2020): each node is relabeled with the minimum hash among itself and its neighbours, and
    self-loops are dropped. The graph shrinks geometrically for any topology, including long
    chains. The hash is one-to-one on 64-bit integers, so the result is exact.
    """
    centers = memberships.groupBy("link").agg(
        F.expr("min(node) AS other"), F.expr("count(*) AS n_nodes")
    )
    edges = join_lookup(
        memberships, centers.filter("n_nodes > 1"), ["link"], "inner", "n_nodes"
    )
    mappings = []
    for iteration in count():
        edges, n_edges = materialize_and_count(_to_undirected(edges), "edges")
        if not n_edges:
            break
        mapping = _min_neighbour_labels(
            edges, None if iteration % _PASSES_PER_ORDER else iteration
        )
        mappings.append(mapping)
        for endpoint in ("node", "other"):
            labels = mapping.part(f"node AS {endpoint}", "component", "degree")
            relabeled = join_lookup(edges, labels, [endpoint], group_size="degree")
            edges = relabeled.drop(endpoint).withColumnRenamed("component", endpoint)
    return (
        _compose_label_mappings(mappings)
        if mappings
        else edges.selectExpr("node", "'' AS component")
    )


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = ("least(node, other) AS node", "greatest(node, other) AS other")
    return edges.filter("node != other").selectExpr(*endpoints).distinct()


def _min_neighbour_labels(edges: DataFrame, seed: int | None) -> SizedLookup:
    """Map each node to the minimum label of itself and its neighbours, hashed first if seeded."""
    label_exprs = (
        endpoint if seed is None else f"xxhash64({seed}, {endpoint})"
        for endpoint in ("node", "other")
    )
    return SizedLookup.of(
        edges.selectExpr(
            "explode(array(node, other)) AS end",
            f"least({', '.join(label_exprs)}) AS name",
        )
        .groupBy(F.expr("end AS node"))
        .agg(F.expr("min(name) AS component"), F.expr("count(*) AS degree"))
    )


def _compose_label_mappings(mappings: list[SizedLookup]) -> DataFrame:
    """Resolve each node's final label by joining the mappings in reverse, smallest table first.

    Different iterations can produce the same label, so labels are prefixed with the iteration.
    """
    labels = None
    for iteration, mapping in reversed(list(enumerate(mappings))):
        mapping_df = mapping.table
        label_sql = f"concat({iteration}, ':', component)"
        if labels is not None:
            next_labels = labels.selectExpr("node AS component", "component AS later")
            mapping_df = join_lookup(mapping_df, next_labels, ["component"])
            label_sql = f"coalesce(later, {label_sql})"
        labels = mapping_df.selectExpr("node", f"{label_sql} AS component")
    return labels
