"""General helpers for building column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def number_array(numbers: Iterable[float], sql_type: str) -> Column:
    """Build a numeric array literal in one JVM call instead of one per element."""
    return F.expr(f"array({', '.join(map(repr, numbers))})").cast(f"array<{sql_type}>")


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; return false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def any_null(names: Iterable[str]) -> Column:
    """Return true where at least one of the named columns is null."""
    return any_of(F.col(name).isNull() for name in names)


def first_match(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none is true."""
    return F.coalesce(
        *[F.when(condition, label) for label, condition in conditions.items()]
    )


def fingerprint(*names: str) -> Column:
    """Return a 64-bit hash of the columns, including the null positions a plain hash ignores."""
    return F.xxhash64(*names, *map(F.isnull, names))


def evaluate_once(*columns: Column) -> Column:
    """Project named columns so that downstream filters reuse their values.

    Predicate pushdown inlines projected expressions into the filter, so expensive ones, such as
    parsing, are re-evaluated for every reference. A single-row generator acts as a pushdown
    barrier.
    """
    return F.inline(F.array(F.struct(*columns)))
