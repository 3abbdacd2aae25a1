"""Year and month helpers. Month numbers count from year 0, so consecutive months differ by 1."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from tradewind.functions.columns import ColumnOrName, as_column


def year_start(year: ColumnOrName) -> Column:
    """Return 1 January of the year, for tools that compare dates; null outside years 1 to 9999."""
    year = as_column(year)
    return F.when(
        year.between(1, 9999), F.make_date(year.cast("int"), F.lit(1), F.lit(1))
    )


def has_valid_month() -> Column:
    """Return true for rows with a non-null year and a month between 1 and 12."""
    return F.col("co_ano").isNotNull() & F.col("co_mes").between(1, 12)


def month_number() -> Column:
    """Compute the month number from `co_ano` and `co_mes`."""
    return F.col("co_ano") * 12 + F.col("co_mes") - 1


def year_of(month: ColumnOrName) -> Column:
    """Extract the year from a month number."""
    return F.floor(as_column(month) / 12)


def month_of(month: ColumnOrName) -> Column:
    """Extract the calendar month (1 to 12) from a month number."""
    return (F.pmod(month, 12) + 1).cast("bigint")


def months_of_years(first_year: int, last_year: int) -> range:
    """Return all month numbers from January of `first_year` through December of `last_year`."""
    return range(first_year * 12, (last_year + 1) * 12)


def lag_by_period(
    value: ColumnOrName, *series_keys: str, period: str = "co_ano", by: int = 1
) -> Column:
    """Lag `value` by exactly `by` periods over a per-series window; a missing period gives null."""
    return F.max(value).over(
        Window.partitionBy(*series_keys).orderBy(period).rangeBetween(-by, -by)
    )
