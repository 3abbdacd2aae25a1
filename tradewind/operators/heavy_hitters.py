"""Find the most frequent keys in one pass with bounded memory (Misra and Gries, 1982)."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.storage.scratch import materialize

# Number of rows a task buffers before merging them into its counters.
_ROWS_PER_MERGE = 500_000


def heavy_hitters(
    rows: DataFrame, keys: Sequence[str], support: float, error: float
) -> DataFrame:
    """Return keys with a relative frequency of at least `support`, ignoring rows with a null key.

    `estimated_rows` never overcounts and undercounts by at most `error * total_rows`, so no
    frequent key is missed and none below `support - error` is reported. Each task keeps
    `1 / error` counters, and only those are shuffled.
    """
    if not 0 < error < support:
        raise ValueError("the error must lie between 0 and the support")
    keys, capacity, rows_per_merge = list(keys), math.ceil(1 / error), _ROWS_PER_MERGE

    def merge_counters(tables: list[pa.Table]) -> pa.Table:
        merged = pa.concat_tables(tables, promote_options="default")
        merged = merged.group_by(keys, use_threads=False).aggregate([("rows", "sum")])
        counts = merged["rows_sum"].to_numpy()
        if len(counts) > capacity:
            counts = counts - np.partition(counts, -capacity - 1)[-capacity - 1]
        return (
            merged.select(keys)
            .append_column("rows", pa.array(counts))
            .filter(counts > 0)
        )

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, row_count, rows_merged = [], 0, 0
        for batch in batches:
            buffer.append(pa.Table.from_batches([batch]))
            row_count += len(batch)
            if row_count - rows_merged >= rows_per_merge:
                buffer = [merge_counters(buffer)]
                rows_merged = row_count
        if row_count:
            # A sentinel row with null keys stores the task's total row count.
            summary = [merge_counters(buffer), pa.table({"rows": [row_count]})]
            yield from pa.concat_tables(summary, promote_options="default").to_batches()

    initial_counts = rows.dropna(subset=keys).select(
        *keys, F.lit(1).cast("bigint").alias("rows")
    )
    counters = materialize(
        initial_counts.mapInArrow(
            summarise_partition, initial_counts.schema.toNullable()
        )
        .groupBy(*keys)
        .agg(F.sum("rows").alias("estimated_rows"))
    )
    total_rows = (
        counters.filter(F.col(keys[0]).isNull()).select("estimated_rows").scalar()
    )
    return (
        counters.dropna(subset=keys)
        .withColumn("total_rows", total_rows)
        .filter(F.col("estimated_rows") >= (support - error) * F.col("total_rows"))
    )
