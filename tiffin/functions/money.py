"""Exact decimal arithmetic for amounts, fees and totals."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

AMOUNT_TYPE = "decimal(19,5)"
TOTAL_TYPE = "decimal(29,5)"

_UNIT = Decimal("0.00001")
_UNITS_PER_ONE = 100_000

# The platform's commission on every product line.
FEE_RATE = Decimal("0.25")


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return amount_or_zero(F.sum(amount))


def amount_or_zero(amount: Column | str) -> Column:
    """Cast an amount to `TOTAL_TYPE`, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def processing_fee(cost: Column) -> Column:
    """Compute the platform fee for one line, rounded to cents (half away from zero)."""
    return F.round(cost * lit(FEE_RATE), 2)


def restaurant_reward(cost: Column, bonus_payment: Column) -> Column:
    """Compute the restaurant's payout for one line: cost minus the fee and the bonus payment."""
    return cost - processing_fee(cost) - bonus_payment


def extended_price(quantity: Column, price: Column) -> Column:
    """Multiply quantity by price and round to cents (half away from zero)."""
    scaled_total = F.round(_to_scaled_integer(quantity) * price, -3).cast(
        "decimal(31,0)"
    )
    return (scaled_total * lit(_UNIT)).cast(TOTAL_TYPE)


def is_cost_within_tolerance(
    cost: Column, quantity: Column, price: Column, tolerance: Decimal
) -> Column:
    """Check whether a cost differs from quantity times price by at most `tolerance`."""
    lower_bound, upper_bound = (
        ((cost + lit(offset)) * _UNITS_PER_ONE**2).cast("decimal(38,0)")
        for offset in (-tolerance, tolerance)
    )
    return (_to_scaled_integer(quantity) * _to_scaled_integer(price)).between(
        lower_bound, upper_bound
    )


def _to_scaled_integer(amount: Column) -> Column:
    """Convert an amount to an integer count of its smallest unit.

    The product of two amounts needs a precision of 39, so Spark reduces the scale to fit its limit
    of 38. Using a scaled integer as a factor avoids this precision loss, so the product is exact.
    """
    return (amount * _UNITS_PER_ONE).cast("decimal(19,0)")
