"""Compact the small delta files written by streaming jobs into a table's base files."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.storage.table import DELTA, Table

# Compact a partition once deltas exceed this fraction of its bytes. It then grows by a fixed factor
# between compactions, so the amortized cost of a batch is a small multiple of its size.
COMPACTION_THRESHOLD = 0.3


def compact_deltas(
    table: Table,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    min_delta_ratio: float = 0.0,
    only: Sequence[int] | None = None,
) -> None:
    """Rewrite the partitions where delta files exceed `min_delta_ratio` of the total bytes.

    By default, every partition with deltas is compacted. `merge_fn` takes the base rows and delta
    rows and returns the new partition contents. `only` limits the partitions that are considered.
    """
    (partition_col,) = table.spec.partition_by
    is_delta = F.col("file_name").startswith(DELTA)
    delta_ratio = (F.sum(F.when(is_delta, F.col("bytes"))) / F.sum("bytes")).alias(
        "share"
    )
    files_df = (
        table.files()
        if only is None
        else table.files().filter(F.col(partition_col).isin(only))
    )
    to_compact = (
        files_df.groupBy(partition_col)
        .agg(delta_ratio)
        .filter(F.col("share") > min_delta_ratio)
        .collect()
    )

    def compact(df: DataFrame) -> DataFrame:
        df = df.filter(
            F.col(partition_col).isin(
                [partition[partition_col] for partition in to_compact]
            )
        )
        return merge_fn(df.filter(~is_delta), df.filter(is_delta))

    if to_compact:
        table.rewrite(f"fold-{uuid.uuid4().hex}", compact)
