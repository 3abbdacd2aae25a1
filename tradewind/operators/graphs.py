"""Iterative graph algorithms."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.storage.scratch import materialize


def page_rank(
    edges: DataFrame,
    graph: str,
    iterations: int,
    damping: float = 0.85,
    max_task_edges: int = 500_000,
) -> DataFrame:
    """Compute weighted PageRank for multiple graphs, with one `score` per `graph` and `node`.

    `edges` has `source`, `target` and a positive double `weight`. Dangling nodes (no outgoing
    edges) distribute their score uniformly across all nodes. If every graph has at most
    `max_task_edges` edges, each is solved within a single task, using one shuffle in total.
    Otherwise, the iterations run as distributed joins.
    """
    edges = materialize(edges)
    oversized = edges.groupBy(graph).count().where(F.col("count") > max_task_edges)
    solver = _page_rank_in_tasks if oversized.isEmpty() else _page_rank_by_joins
    return solver(edges, graph, iterations, damping)


def _page_rank_in_tasks(
    edges: DataFrame, graph: str, iterations: int, damping: float
) -> DataFrame:
    def compute_scores(edges_pdf: pd.DataFrame) -> pd.DataFrame:
        endpoints, nodes = pd.factorize(
            pd.concat([edges_pdf["source"], edges_pdf["target"]])
        )
        source, target = np.split(endpoints, 2)
        num_nodes = len(nodes)
        weight = edges_pdf["weight"].to_numpy()
        out_weight = np.bincount(source, weight, num_nodes)
        score = np.full(num_nodes, 1 / num_nodes)
        for _ in range(iterations):
            contribs = np.bincount(
                target, score[source] * weight / out_weight[source], num_nodes
            )
            score = (1 - damping) / num_nodes + damping * (
                contribs + score[out_weight == 0].sum() / num_nodes
            )
        return pd.DataFrame(
            {graph: edges_pdf[graph].iloc[0], "node": nodes, "score": score}
        )

    dtypes = dict(edges.dtypes)
    schema = f"{graph} {dtypes[graph]}, node {dtypes['source']}, score double"
    return edges.groupBy(graph).applyInPandas(compute_scores, schema)


def _page_rank_by_joins(
    edges: DataFrame, graph: str, iterations: int, damping: float
) -> DataFrame:
    out_edges = edges.withColumnRenamed("source", "node")
    target_nodes = edges.select(graph, F.col("target").alias("node"))
    nodes = (
        out_edges.unionByName(target_nodes, allowMissingColumns=True)
        .groupBy(graph, "node")
        .agg(F.sum("weight").alias("outgoing"))
    )
    node_counts = nodes.groupBy(graph).agg(F.count("*").alias("size"))
    scores = materialize(
        nodes.join(node_counts, graph).withColumn("score", 1 / F.col("size"))
    )
    for _ in range(iterations):
        contribs = (
            out_edges.join(scores, [graph, "node"])
            .groupBy(graph, F.col("target").alias("node"))
            .agg(
                F.sum(F.col("score") * F.col("weight") / F.col("outgoing")).alias(
                    "received"
                )
            )
        )
        dangling_mass = scores.groupBy(graph).agg(
            F.sum(
                F.when(F.col("outgoing").isNull(), F.col("score")).otherwise(0)
            ).alias("stranded")
        )
        base_score = (1 - damping + damping * F.col("stranded")) / F.col("size")
        scores = materialize(
            scores.join(contribs, [graph, "node"], "left")
            .join(dangling_mass, graph)
            .withColumn("score", base_score + damping * F.zeroifnull("received"))
            .drop("received", "stranded")
        )
    return scores.select(graph, "node", "score")


def find_roots(forest: DataFrame) -> DataFrame:
    """Return the `root` of each node in a forest of `node` and `parent` pairs.

    A root is its own parent. Pointer jumping doubles the distance covered on each pass, so the
    number of passes is logarithmic in the tree depth.
    """
    # No path is longer than 2 ** 64, so only a cycle can exhaust the loop.
    for _ in range(64):
        ancestors = materialize(_with_grandparent(forest))
        forest = ancestors.select("node", F.col("grandparent").alias("parent"))
        if ancestors.where(F.col("grandparent") != F.col("parent")).isEmpty():
            return forest.withColumnRenamed("parent", "root")
    raise ValueError("the parent links hold a cycle")


def nearest_neighbour_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the `root` of its connected component.

    `edges` gives each node's `nearest` neighbour, or null, under a symmetric measure with a
    deterministic tie-break. Following these edges always ends in a pair of mutual nearest
    neighbours, so making the smaller of the two the root turns the component into a tree.
    """
    ancestors = _with_grandparent(
        edges.select("node", F.coalesce("nearest", "node").alias("parent"))
    )
    is_mutual = F.col("grandparent") == F.col("node")
    parent = F.when(is_mutual, F.least("node", "parent")).otherwise(F.col("parent"))
    return find_roots(ancestors.select("node", parent.alias("parent")))


def _with_grandparent(nodes: DataFrame) -> DataFrame:
    parents = nodes.select(
        F.col("node").alias("parent"), F.col("parent").alias("grandparent")
    )
    return nodes.join(parents, "parent")
