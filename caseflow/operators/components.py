"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows logarithmically, rather than linearly, with the length of the longest chain.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.operators.joins import splittable_join
from caseflow.storage.workspace import materialize


def component_roots(
    df: DataFrame, group_cols: Sequence[str], src_col: str, dst_col: str
) -> DataFrame:
    """Map each ``node`` in an edge list to its ``root``, the smallest node in its connected component.

    Node IDs are scoped to ``group_cols``. Roots and isolated nodes have no output row.
    """
    edges = df.filter(f"{src_col} <> {dst_col}").selectExpr(
        *group_cols,
        f"greatest({src_col}, {dst_col}) AS node",
        f"least({src_col}, {dst_col}) AS root",
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges, group_cols):
        edges = materialize(_small_star(_large_star(edges, group_cols), group_cols))
    return edges


def _symmetrize_edges(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return edges.selectExpr(
        *group_cols, "stack(2, node, root, root, node) AS (node, neighbour)"
    )


def _with_min_neighbour(
    edges: DataFrame, group_cols: Sequence[str], candidate_expr: str
) -> DataFrame:
    min_neighbours = edges.groupBy(*group_cols, "node").agg(
        F.expr(f"min({candidate_expr}) AS smallest")
    )
    return splittable_join(edges, min_neighbours, [*group_cols, "node"])


def _large_star(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    neighbours = _with_min_neighbour(
        _symmetrize_edges(edges, group_cols), group_cols, "least(node, neighbour)"
    )
    return neighbours.filter("neighbour > node").selectExpr(
        *group_cols, "neighbour AS node", "smallest AS root"
    )


def _small_star(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours = _with_min_neighbour(edges, group_cols, "root")
    return neighbours.selectExpr(
        *group_cols, "if(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame, group_cols: Sequence[str]) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges, group_cols)
        .groupBy(*group_cols, "node")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("smallest"))
    )
    return not degrees.filter("smallest < node AND degree > 1").count()
