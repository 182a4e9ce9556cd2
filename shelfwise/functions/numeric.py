"""Exact money arithmetic and exactly rounded ratios.

Money is never computed in doubles.  Ratios of counts are rounded half away
from zero with integer arithmetic, so the result is exact however large the
counts grow (a decimal quotient of two huge counts would be rounded twice).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.schemas import MONEY

WIDE_INT = "decimal(38,0)"


def line_amount(price: Column | str = "price", quantity: Column | str = "quantity") -> Column:
    """``price * quantity`` computed exactly and stored as decimal(10,2).

    Under ANSI mode a value that does not fit fails the job instead of
    wrapping or turning into NULL.  NULL when either input is NULL.
    """
    p = F.col(price) if isinstance(price, str) else price
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return (p * q).cast(MONEY)


def _int_div(numerator: Column, denominator: Column) -> Column:
    return F.call_function("div", numerator, denominator)


def ratio_half_up(numerator: Column, denominator: Column, scale: int, factor: int = 1) -> Column:
    """``factor * numerator / denominator`` rounded half away from zero to ``scale`` places.

    Both inputs must be integral (counts, or money in cents).  Returns a
    decimal(38, scale); NULL when either input is NULL or the denominator is 0.
    """
    n = numerator.cast(WIDE_INT)
    d = denominator.cast(WIDE_INT)
    an = F.abs(n) * F.lit(factor * 10**scale * 2).cast(WIDE_INT)
    ad = F.abs(d)
    magnitude = _int_div(an + ad, ad * F.lit(2).cast(WIDE_INT)).cast("decimal(30,0)")
    unit = F.lit(Decimal(1).scaleb(-scale)) if scale > 0 else F.lit(Decimal(1))
    value = magnitude * unit
    negative = (n < 0) != (d < 0)
    signed = F.when(negative & (n != 0), -value).otherwise(value)
    return F.when(d != 0, signed.cast(f"decimal(38,{scale})"))


def cents(amount: Column) -> Column:
    """A decimal(·,2) money value as an integral decimal count of cents."""
    return (amount * F.lit(100)).cast(WIDE_INT)


def percent_of(valid: Column, tested: Column) -> Column:
    """``valid * 100 / tested`` rounded half away from zero to 4 places, as decimal(10,4)."""
    return ratio_half_up(valid, tested, 4, factor=100).cast("decimal(10,4)")
