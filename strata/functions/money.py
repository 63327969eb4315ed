"""Exact decimal arithmetic for monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

PRICE = DecimalType(10, 2)
PRODUCT_REVENUE = DecimalType(32, 2)
TOTAL = DecimalType(38, 2)


def to_price(number: Column) -> Column:
    """Round a number half-up to cents. Return null on overflow so that the load does not fail."""
    return number.try_cast(PRICE)


def total(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL)


def add_known(left: Column, right: Column) -> Column:
    """Add two values with SQL ``sum`` semantics: ignore a single null and return null if both are null."""
    return F.coalesce(left + right, left, right)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two amounts as doubles, returning null if the denominator is zero.

    Dividing the high-precision decimals directly would keep only six decimal places.
    """
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
