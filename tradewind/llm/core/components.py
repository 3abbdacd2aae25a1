"""Connected components via iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.operators.joins import LookupTable
from tradewind.storage.scratch import materialize


def connected_components(
    edges_df: DataFrame, initial_roots: LookupTable | None = None
) -> LookupTable:
    """Map each non-root `node` of the edges (`a`, `b`) to `root`, its component's smallest node.

    `initial_roots` is a previous result to extend with the new edges. Each iteration attaches every
    node to its smallest neighbour and contracts the resulting trees to their roots, so the number
    of iterations is logarithmic. Each iteration is materialized to scratch storage, and the edges
    of high-degree nodes are salted to avoid skew.
    """
    roots = initial_roots
    edges_df = _contract_edges(edges_df, initial_roots)
    while roots is None or not edges_df.isEmpty():
        forest = _compress_paths(LookupTable(_min_neighbours(edges_df)))
        if roots is None:
            roots = forest
        else:
            roots = LookupTable(
                with_root(roots.rows, "root", forest, "node").unionByName(forest.rows)
            )
        edges_df = _contract_edges(edges_df, forest)
    return roots


def with_root(
    df: DataFrame, node_col: str, roots: LookupTable, salt_col: str | None = None
) -> DataFrame:
    """Replace each node in `node_col` with its root. Nodes missing from `roots` are unchanged."""
    column_mapping = {"root": "new_root", "node": node_col}
    joined_df = roots.join_to(df, node_col, "left", salt_col, column_mapping)
    return joined_df.withColumn(node_col, F.coalesce("new_root", node_col)).drop(
        "new_root"
    )


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("root"))


def _compress_paths(forest: LookupTable) -> LookupTable:
    """Point every node directly at the root of its tree using pointer jumping."""
    column_mapping = {"root": "new_root", "node": "root"}
    while not forest.join_to(
        forest.rows, "root", "left_semi", "node", column_mapping
    ).isEmpty():
        forest = LookupTable(with_root(forest.rows, "root", forest, "node"))
    return forest


def _contract_edges(edges_df: DataFrame, roots: LookupTable | None) -> DataFrame:
    """Map endpoints to their roots, drop self-loops and order each edge so that `a` < `b`."""
    if roots is not None:
        edges_df = edges_df.withColumn("link", F.xxhash64("a", "b"))
        edges_df = with_root(
            with_root(edges_df, "a", roots, "link"), "b", roots, "link"
        )
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return materialize(edges_df.filter(F.col("a") != F.col("b")).select(*endpoints))
