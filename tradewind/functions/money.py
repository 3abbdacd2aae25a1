"""Monetary arithmetic: sums and differences are exact decimals, ratios are doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradewind.functions.columns import ColumnOrName, as_column
from tradewind.specs import MONEY

# At maximum precision, Spark reduces the scale by one to allow for a carry. Using one less digit of
# precision avoids this, so the result is exact and has the MONEY type.
_OPERAND_TYPE = "decimal(37,9)"

_LIMB_DIGITS = 13


def zero_if_null(amount: ColumnOrName) -> Column:
    """Cast the amount to the money type, replacing null with 0."""
    return F.coalesce(as_column(amount), F.lit(0)).cast(MONEY)


def total(amount: ColumnOrName) -> Column:
    """Aggregate amounts into an exact sum, or 0 if there are no non-null values."""
    return zero_if_null(F.sum(amount))


def add_amounts(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the exact sum of two amounts, or null if either is null."""
    return as_column(left).cast(_OPERAND_TYPE) + as_column(right).cast(_OPERAND_TYPE)


def subtract_amounts(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the exact difference `left - right`, or null if either is null."""
    return as_column(left).cast(_OPERAND_TYPE) - as_column(right).cast(_OPERAND_TYPE)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is 0 or null."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def growth(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the growth rate as a fraction of `previous`, or null if `previous` is 0 or null."""
    return ratio(subtract_amounts(current, previous), previous)


def share_at_least(
    left_num: Column, left_denom: Column, right_num: Column, right_denom: Column
) -> Column:
    """Evaluate `left_num / left_denom >= right_num / right_denom` exactly for positive amounts.

    Doubles are sufficient except for near ties. Those are cross-multiplied with multi-precision
    (limb) arithmetic, because a product of two amounts can need twice the maximum decimal precision.
    """
    relative_diff = ratio(left_num, left_denom) / ratio(right_num, right_denom) - 1
    products = zip(
        _multiply_limbs(left_num, right_denom), _multiply_limbs(right_num, left_denom)
    )
    final_carry = F.aggregate(
        F.array([left - right for left, right in products]),
        F.lit(0).cast("bigint"),
        lambda carry, limb_diff: F.call_function(
            "div", F.floor(limb_diff + carry, -_LIMB_DIGITS), F.lit(10**_LIMB_DIGITS)
        ),
    )
    return F.when(F.abs(relative_diff) > 1e-12, relative_diff > 0).otherwise(
        final_carry >= 0
    )


def _multiply_limbs(left: Column, right: Column) -> list[Column]:
    """Return the limbs of the product before carry propagation, least significant first."""
    sums = [F.lit(0)] * 5
    right_limbs = _split_into_limbs(right)
    for i, left_limb in enumerate(_split_into_limbs(left)):
        for j, right_limb in enumerate(right_limbs):
            sums[i + j] = sums[i + j] + left_limb * right_limb
    return sums


def _split_into_limbs(amount: Column) -> list[Column]:
    """Split an amount's unscaled value into three 13-digit limbs, least significant first."""
    dollars = F.floor(amount)
    limbs = [
        (amount % 10**4).cast("decimal(13,9)") * 10**9,
        F.call_function("div", dollars % 10**17, F.lit(10**4)),
        F.call_function("div", dollars, F.lit(10**17)),
    ]
    return [limb.cast(f"decimal({_LIMB_DIGITS},0)") for limb in limbs]
