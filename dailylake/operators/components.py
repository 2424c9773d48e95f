"""Connected components by iterative graph contraction.

In each iteration, every node selects the neighbour (or itself) with the minimum hash as its
representative. Nodes with the same representative merge, and self-loops are dropped. Each new hash
shrinks the graph by a constant factor in expectation regardless of topology, so the iteration count
is logarithmic in the largest component's size and iterations get cheaper (Bögeholz, Brand and
Todor, "In-database connected component analysis", ICDE 2020).

Each hash seed is used for two iterations. After the first, a hub has the minimum hash in its
neighbourhood, so all its neighbours merge into it in the second.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailylake.operators.skew import lookup_join
from dailylake.runtime import store, tidy


@tidy
def connected_components(edges: DataFrame) -> DataFrame:
    """Return one `(node, component)` row for each node in the undirected edges `(a, b)`.

    Each component is labelled with one of its nodes. Nodes with only self-loops are excluded.
    """
    mappings = []
    edges = store(_canonicalize_edges(edges), "edges")
    while not edges.isEmpty():
        representatives = store(
            _select_representatives(edges, seed=len(mappings) // 2), "picks"
        )
        mappings.append(representatives)
        edges = store(
            _canonicalize_edges(
                _relabel_endpoint(
                    _relabel_endpoint(edges, "a", representatives), "b", representatives
                )
            ),
            "edges",
        )
    labels = edges.selectExpr("a AS node", "b AS component")
    for representatives in reversed(mappings):
        parent_labels = labels.selectExpr("node AS pick", "component")
        labels = lookup_join(
            representatives, parent_labels, ["pick"], "left"
        ).selectExpr("node", "coalesce(component, pick) AS component")
    return labels


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def rank_expr(node_col: str) -> str:
        return f"struct(xxhash64({node_col}, {seed}) AS rank, {node_col} AS node)"

    symmetric_edges = edges.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    )
    return symmetric_edges.groupBy(F.expr("a AS node")).agg(
        F.expr(f"min(least({rank_expr('a')}, {rank_expr('b')})).node AS pick")
    )


def _relabel_endpoint(
    edges: DataFrame, endpoint_col: str, representatives: DataFrame
) -> DataFrame:
    joined = lookup_join(
        edges, representatives.withColumnRenamed("node", endpoint_col), [endpoint_col]
    )
    return joined.drop(endpoint_col).withColumnRenamed("pick", endpoint_col)
