"""Iterative proportional fitting: scale a table of cells until its margins match target totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.operators.totals import group_total
from tradewind.storage.scratch import cached, materialize


def rake(
    cells: DataFrame,
    start_col: str,
    target_col: str,
    margins: Sequence[str],
    iterations: int,
) -> DataFrame:
    """Add `estimate` by rescaling `start_col` to the `target_col` totals of each margin in turn.

    `cells` has one row per combination of margin values. List the highest-cardinality margin first.

    The cells are partitioned by that margin once and never rewritten. The only state between
    iterations is one factor per block (a combination of the other margins), since rescaling along
    those margins scales a block's cells equally. Each iteration therefore takes one pass and
    materializes one small table.
    """
    if iterations < 1:
        raise ValueError("raking takes at least one iteration")
    first_margin, *block_cols = margins
    double_cols = {
        "_start": F.col(start_col).cast("double"),
        "_target": F.col(target_col).cast("double"),
    }
    initial = materialize(cells.withColumns(double_cols))
    # The first margin adjusts `_start`; the remaining margins adjust `_factor`.
    estimate = F.col("_start") * F.col("_factor")
    scaled_start = F.col("_start") * _scale_factor(estimate, first_margin)
    scaled_factors = [
        F.col("_factor") * _scale_factor(estimate, margin) for margin in block_cols
    ]
    sums = [F.sum(name).alias(name) for name in ("_start", "_target")]

    # AQE does not coalesce cached partitions, so derive their count from the materialized data.
    num_partitions = max(initial.rdd.getNumPartitions(), 2)
    with cached(
        initial.select(*margins, *double_cols).repartition(num_partitions, first_margin)
    ) as partitioned:
        weighted = partitioned.withColumn("_factor", F.lit(1.0))
        for _ in range(iterations):
            rescaled = weighted.withColumn("_start", scaled_start)
            blocks = rescaled.groupBy(*block_cols, "_factor").agg(*sums)
            blocks = blocks.withColumn("_previous", F.col("_factor"))
            for scaled_factor in scaled_factors:
                blocks = blocks.withColumn("_factor", scaled_factor)
            factors = materialize(blocks.select(*block_cols, "_previous", "_factor"))
            weighted = partitioned.join(factors, block_cols)

    last_pass = initial.join(factors.toDF(*block_cols, "_factor", "_final"), block_cols)
    return last_pass.select(
        *cells.columns, (scaled_start * F.col("_final")).alias("estimate")
    )


def _scale_factor(estimate: Column, margin: str) -> Column:
    """Return target total / estimated total over a margin's window; 0 if the estimates sum to 0."""
    return F.zeroifnull(
        F.try_divide(group_total("_target", margin), group_total(estimate, margin))
    )
