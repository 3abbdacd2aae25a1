"""Pairwise co-occurrence and similarity of dimension members across any number of baskets."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.operators.ranking import top_code_by

# Number of dense matrix columns that a task builds at a time.
_BASKETS_PER_BATCH = 8192


def overlap_matrix(
    df: DataFrame,
    group_col: str,
    basket_cols: Sequence[str],
    member_col: str,
    weight_col: str | None = None,
    min_members: int = 1,
) -> DataFrame:
    """Build a co-occurrence matrix per group: `member_a`, `member_b`, `shared` and `overlap`.

    `shared` counts the baskets containing both members, and `overlap` sums the smaller of their
    two weights in each. The matrix is symmetric, includes the diagonal, and omits empty cells.
    `df` has one row per group, basket and member, with a positive weight. Baskets with fewer
    than `min_members` members are ignored.

    A self-join would emit a row for every pair in every basket. Instead, baskets are distributed
    across tasks, each task accumulates one dense matrix per group, and only the matrix rows are
    shuffled. Members must come from a low-cardinality dimension, such as states.
    """

    def aggregate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shared, overlap = {}, {}
        for batch in batches:
            for key, baskets in batch.groupby(group_col):
                col_idx, members = pd.factorize(
                    np.concatenate(baskets["members"].to_numpy())
                )
                row_idx = np.repeat(np.arange(len(baskets)), baskets["size"])
                incidence = np.zeros((len(baskets), len(members)), dtype=np.float32)
                incidence[row_idx, col_idx] = 1
                counts = sums = (incidence.T @ incidence).astype(float)
                if weight_col:
                    weights = np.zeros(incidence.shape)
                    weights[row_idx, col_idx] = np.concatenate(
                        baskets["weights"].to_numpy()
                    )
                    submatrices = (
                        weights[incidence[:, i] > 0] for i in range(len(members))
                    )
                    sums = [
                        np.minimum(w, w[:, [i]]).sum(0)
                        for i, w in enumerate(submatrices)
                    ]
                for totals, values in ((shared, counts), (overlap, sums)):
                    matrix = pd.DataFrame(np.asarray(values), members, members)
                    totals[key] = (
                        matrix.add(totals[key], fill_value=0)
                        if key in totals
                        else matrix
                    )
        for key, counts in shared.items():
            members = counts.index.to_numpy()
            matrix_rows = zip(members, counts.to_numpy(), overlap[key].to_numpy())
            yield pd.DataFrame(
                (
                    key,
                    member,
                    members[count > 0],
                    count[count > 0].astype(np.int64),
                    sums[count > 0],
                )
                for member, count, sums in matrix_rows
            )

    fields = (
        {"members": member_col, "weights": weight_col}
        if weight_col
        else {"members": member_col}
    )
    baskets_df = df.groupBy(group_col, *basket_cols).agg(
        F.collect_list(F.struct(*fields.values())).alias("cells")
    )
    arrays = [F.col(f"cells.{field}").alias(name) for name, field in fields.items()]
    baskets_df = baskets_df.select(group_col, F.size("cells").alias("size"), *arrays)
    dtypes = dict(df.dtypes)
    partial_sums = baskets_df.where(F.col("size") >= min_members).mapInPandas(
        aggregate_partition,
        f"{group_col} {dtypes[group_col]}, member_a {dtypes[member_col]}, member_b array<{dtypes[member_col]}>, "
        "shared array<bigint>, overlap array<double>",
    )
    return (
        partial_sums.repartition(group_col, "member_a")
        .select(
            group_col,
            "member_a",
            F.inline(F.arrays_zip("member_b", "shared", "overlap")),
        )
        .groupBy(group_col, "member_a", "member_b")
        .agg(F.sum("shared").alias("shared"), F.sum("overlap").alias("overlap"))
    )


def find_nearest_neighbours(df: DataFrame, block_size: int = 256) -> DataFrame:
    """Return the `nearest` neighbour and Jaccard `similarity` of each member that shares a basket.

    `df` holds distinct integer (`member`, `basket`) pairs and is scanned more than once. Ties go to
    the smallest member. Members are hashed into blocks of about `block_size`. A task compares two
    blocks and keeps each member's best match, so its memory does not grow with the member count.
    """

    def find_nearest_in_tile(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("member")
        members = tile["member"].to_numpy()
        sizes = tile["baskets"].map(len).to_numpy()
        row_idx = np.repeat(np.arange(len(tile)), sizes)
        batch_ids, col_idx = np.divmod(
            pd.factorize(np.hstack(tile["baskets"]))[0], _BASKETS_PER_BATCH
        )
        intersection = np.zeros((len(tile), len(tile)))
        for batch_id in range(batch_ids.max() + 1):
            incidence = np.zeros((len(tile), _BASKETS_PER_BATCH), np.float32)
            incidence[
                row_idx[batch_ids == batch_id], col_idx[batch_ids == batch_id]
            ] = 1
            intersection += incidence @ incidence.T
        similarity = intersection / (sizes[:, None] + sizes - intersection)
        np.fill_diagonal(similarity, 0)
        nearest = members[similarity.argmax(axis=1)]
        max_similarity = similarity.max(axis=1)
        matches = pd.DataFrame(
            {"member": members, "nearest": nearest, "similarity": max_similarity}
        )
        return matches[max_similarity > 0]

    num_blocks = df.select("member").distinct().count() // block_size + 1
    block = F.pmod(F.xxhash64("member"), F.lit(num_blocks))
    other_block = F.col("other")
    candidates = (
        df.groupBy("member")
        .agg(F.collect_list("basket").alias("baskets"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
        .withColumn(
            "tile",
            F.least(block, other_block) * num_blocks + F.greatest(block, other_block),
        )
        .groupBy("tile")
        .applyInPandas(
            find_nearest_in_tile, "member bigint, nearest bigint, similarity double"
        )
    )
    return candidates.groupBy("member").agg(
        top_code_by("nearest", "similarity").alias("nearest"),
        F.max("similarity").alias("similarity"),
    )
