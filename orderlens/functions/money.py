"""Exact money arithmetic as JVM-side Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.schemas import MONEY, PERCENT

_CENTS = T.DecimalType(38, 0)


def line_amount(price: Column, quantity: Column) -> Column:
    """price x quantity as DECIMAL(24,2); NULL if either side is NULL."""
    return (price * quantity).cast(MONEY)


def money_sum(amount: Column) -> Column:
    """Sum of amounts, NULLs skipped, NULL when all are NULL, as DECIMAL(24,2)."""
    return F.sum(amount).cast(MONEY)


def _divide_half_away(units: Column, den: Column) -> Column:
    """Integer ``units / den`` rounded half away from zero (DECIMAL(38,0)).

    Splits the quotient into a truncated part and a remainder and moves one
    unit away from zero when twice the remainder reaches the divisor: no
    intermediate rounding step, unlike a decimal division rounded to a fixed
    scale first.  NULL when ``den`` is zero or either side is NULL.
    """
    den = F.when(den != 0, den)
    rem = units % den
    trunc = ((units - rem) / den).cast(_CENTS)
    away = F.when(F.abs(rem) * 2 >= F.abs(den), F.signum(units) * F.signum(den)).otherwise(0)
    return trunc + away.cast(_CENTS)


def growth_percent(current: Column, previous: Column) -> Column:
    """(current - previous) x 100 / previous, rounded once to 2 decimals.

    Computed exactly in integer hundredths of a percent from the change and
    the previous value in cents, rounded half away from zero.  NULL when
    either side is NULL or ``previous`` is zero.
    """
    d = ((current - previous) * 100).cast(_CENTS) * 10000
    p = (previous * 100).cast(_CENTS)
    return (_divide_half_away(d, p) / 100).cast(PERCENT)


def exact_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """numerator / denominator rounded once to ``scale`` decimals, half away
    from zero, computed in integers.

    ``numerator`` is a decimal with at most ``scale`` decimals and
    ``denominator`` an integer count; NULL when either is NULL or the
    denominator is zero.  Returns DECIMAL(38, scale).
    """
    units = (numerator * (10**scale)).cast(_CENTS)
    den = denominator.cast(_CENTS)
    return (_divide_half_away(units, den) / (10**scale)).cast(T.DecimalType(38, scale))


def percent_of(part: Column, whole: Column) -> Column:
    """part x 100 / whole for money amounts, rounded once to 2 decimals half
    away from zero; NULL when either is NULL or ``whole`` is zero."""
    units = (part * 100).cast(_CENTS) * 10000
    den = (whole * 100).cast(_CENTS)
    return (_divide_half_away(units, den) / 100).cast(PERCENT)


def month_label(date: Column) -> Column:
    """Calendar month of a date as 'yyyy-MM' text; NULL for a NULL date."""
    return F.date_format(date, "yyyy-MM")
