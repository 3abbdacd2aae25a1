"""Broadcast and salted joins for handling skewed join keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.functions.columns import ColumnOrName
from tradewind.storage.scratch import materialize

# For a narrow table, broadcasting this many rows takes tens of megabytes.
MAX_BROADCAST_ROWS = 500_000
_NUM_SALT_BUCKETS = 4096


class LookupTable:
    """A narrow, materialized lookup table with a known row count, for joining to larger tables.

    A table of at most `MAX_BROADCAST_ROWS` rows is broadcast to avoid shuffling the other side.
    A larger one uses a shuffle join, with the same result.
    """

    def __init__(self, rows: DataFrame, stored: bool = False) -> None:
        self.rows = rows if stored else materialize(rows)
        self.size = self.rows.count()

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size <= MAX_BROADCAST_ROWS

    def join_to(
        self,
        rows: DataFrame,
        key: str | list[str],
        how: str = "inner",
        spread_by: ColumnOrName | None = None,
        renamed: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Join `rows` to this table, after applying the `renamed` mapping to the table's columns.

        If the join key is skewed in `rows`, pass `spread_by` (see `salted_join`).
        """
        table = self.rows.withColumnsRenamed(dict(renamed or {}))
        if self.is_small:
            return rows.join(F.broadcast(table), key, how)
        if spread_by is None:
            return rows.join(table, key, how)
        return salted_join(rows, table, key, spread_by, how)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str | Sequence[str],
    spread_by: ColumnOrName,
    how: str = "inner",
) -> DataFrame:
    """Join `rows`, whose join key may be skewed, to a table with few rows per key.

    The salt is a hash of `spread_by`, which should vary among rows with the same key. Each `table`
    row is replicated only for the salts that occur with its key, so non-hot keys add little cost.
    """
    keys = [key] if isinstance(key, str) else list(key)
    salt_col = unique_column_name("salt", rows, table)
    salted = rows.withColumn(
        salt_col, F.pmod(F.xxhash64(spread_by), F.lit(_NUM_SALT_BUCKETS))
    )
    replicated = salted.select(*keys, salt_col).distinct().join(table, keys)
    return salted.join(replicated, [*keys, salt_col], how).drop(salt_col)


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to the lower-case `name` until it collides with no column in `dfs`."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
