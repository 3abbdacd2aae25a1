"""Herfindahl-Hirschman index (HHI): the sum of squared percentage shares, 10,000 for a monopoly."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradewind.functions.columns import ColumnOrName, as_column


def hhi_contribution(share: ColumnOrName) -> Column:
    """Return the HHI contribution of a share given as a fraction."""
    return F.pow(as_column(share) * 100, 2)


def concentration_index(amount: ColumnOrName) -> Column:
    """Aggregate a group's positive amounts into an unrounded HHI without computing shares first."""
    sum_of_squares = F.sum(F.pow(amount, 2))
    return F.try_divide(sum_of_squares, F.pow(F.sum(amount), 2)) * 10_000


def round_index(index: ColumnOrName) -> Column:
    """Round the index to a whole number, with halves rounded away from zero.

    Floating-point noise is removed first, so that rounding an exact half does not depend on
    summation order.
    """
    return F.round(F.round(index, 9))
