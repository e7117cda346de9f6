"""Connected components by iterative graph contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each pass assigns every node to the lowest-hash node among itself and its neighbours. Each new hash seed shrinks
any graph by a constant factor, so even a long chain converges in O(log n) passes. Neighbours are aggregated
rather than collected, so high-degree nodes do not cause skew. The initial passes rank nodes by value instead
of by hash, which immediately resolves components whose nodes all link to their smallest member.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from haulbook.operators.joins import Lookup, lookup, lookup_all
from haulbook.sources.scratch import materialize

PASSES_PER_HASH = 3
"""Reusing a seed merges all of a hub's neighbours in the next pass; reseeding keeps chains contracting."""


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each node of a two-column edge list with its `component`.

    The label is one of the component's nodes. Nodes with only self-loops are omitted.
    """
    edges = _normalize_edges(input_edges.toDF("a", "b"))
    leaders_by_pass = []
    while not edges.isEmpty():
        leaders = materialize(
            _select_leaders(edges, seed=len(leaders_by_pass) // PASSES_PER_HASH)
        )
        leaders_by_pass.append(leaders)
        lookups = [
            Lookup(leaders.toDF(endpoint, f"{endpoint}_leader"), [endpoint], "inner")
            for endpoint in ("a", "b")
        ]
        edges = _normalize_edges(
            lookup_all(edges, lookups, "a, b").selectExpr(
                "a_leader AS a", "b_leader AS b"
            )
        )

    labels = (leaders_by_pass.pop() if leaders_by_pass else edges).toDF(
        "node", "component"
    )
    for leaders in reversed(leaders_by_pass):
        joined = lookup(
            leaders, labels.toDF("leader", "component"), ["leader"], spread_by="node"
        )
        labels = joined.selectExpr("node", "coalesce(component, leader) AS component")
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def rank_sql(node: str) -> str:
        return f"xxhash64({seed}, {node})" if seed else node

    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"if({rank_sql('a')} <= {rank_sql('b')}, a, b) AS offer",
    )
    return candidates.groupBy("node").agg(
        expr(f"min_by(offer, {rank_sql('offer')}) AS leader")
    )
