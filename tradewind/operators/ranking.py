"""Rank totals within groups, with deterministic tie-breaking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def ranking_window(
    group_cols: Sequence[str], amount_col: str, tiebreak_col: str
) -> WindowSpec:
    """Return a per-group window ordered by amount descending, tie-break ascending, nulls last."""
    return Window.partitionBy(*group_cols).orderBy(
        F.desc_nulls_last(amount_col), F.asc_nulls_last(tiebreak_col)
    )


def with_rank(
    totals: DataFrame, group_cols: Sequence[str], amount_col: str, tiebreak_col: str
) -> DataFrame:
    """Add `place`, the 1-based row number over `ranking_window`."""
    return totals.withColumn(
        "place",
        F.row_number().over(ranking_window(group_cols, amount_col, tiebreak_col)),
    )


def top_per_group(
    totals: DataFrame,
    group_cols: Sequence[str],
    amount_col: str,
    tiebreak_col: str,
    k: int = 1,
) -> DataFrame:
    """Return the top `k` rows per group in `ranking_window` order, with their rank in `place`."""
    return with_rank(totals, group_cols, amount_col, tiebreak_col).filter(
        F.col("place") <= k
    )


def top_code_by(code_col: str, amount_col: str) -> Column:
    """Aggregate to the non-null code with the largest amount; ties go to the smallest code."""
    return F.min_by(
        code_col,
        F.when(
            F.col(code_col).isNotNull(), F.struct(-F.col(amount_col), F.col(code_col))
        ),
    )
