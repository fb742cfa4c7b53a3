"""Column builders shared by every stage: typed dates, money, periods and exact rounding.

All of them are plain Catalyst expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerflow.schemas import MONEY

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c: str | Column) -> Column:
    """The date of a valid ``yyyy-MM-dd`` text; NULL for empty, malformed or impossible dates.

    The pattern leaves only texts that a cast reads alike, and much faster than a date format."""
    c = col(c)
    return F.when(c.rlike(_ISO_DATE), c.try_cast("date"))


def money(c: str | Column) -> Column:
    """A raw double amount as decimal(18,2), rounded half-up; NULL when it does not fit."""
    return col(c).try_cast(MONEY)


def period(c: str | Column) -> Column:
    """The ``yyyy-MM`` month of a date; NULL stays NULL."""
    return F.date_format(col(c), "yyyy-MM")


def period_start(c: str | Column) -> Column:
    """The first day of a ``yyyy-MM`` month text."""
    return F.try_to_date(F.concat(col(c), F.lit("-01")), "yyyy-MM-dd")


def clean_code(c: str | Column) -> Column:
    """Trim surrounding white space and upper-case a code."""
    return F.upper(F.trim(col(c)))


def _unscaled(c: Column, scale: int) -> Column:
    """A decimal or double as an integer count of 10^-scale units (decimal(38,0))."""
    return (c.cast(DecimalType(38, scale)) * F.lit(10**scale)).cast(DecimalType(38, 0))


def ratio_half_up(numerator: str | Column, denominator: str | Column, digits: int,
                  scale: int = 2) -> Column:
    """numerator / denominator rounded half away from zero to ``digits`` places, as double.

    Rounding a decimal quotient in Spark first truncates it to the division's result scale,
    which can round twice. Here both sides become integers of 10^-scale units and the
    rounding is one integer division: q = (2|n| 10^k + |d|) div (2|d|), then the sign.
    NULL when either side is NULL or the denominator is zero.
    """
    n = _unscaled(col(numerator), scale)
    d = _unscaled(col(denominator), scale)
    d = F.when(d != 0, d)
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    top = (F.abs(n) * F.lit(2 * 10**digits) + F.abs(d)).cast(DecimalType(38, 0))
    bottom = (F.abs(d) * F.lit(2)).cast(DecimalType(38, 0))
    whole = ((top - top % bottom) / bottom).cast(DecimalType(38, 0))
    # One rounding to double: the exact decimal result, read from its decimal text.
    exact = ((sign * whole).cast(DecimalType(38, 0)) * F.lit(10**-digits if digits else 1)
             .cast(DecimalType(digits + 1, digits))).cast(DecimalType(38, digits))
    return exact.cast("string").cast("double")


def row_ratio_half_up(numerator: str | Column, denominator: str | Column, digits: int) -> Column:
    """``ratio_half_up`` at scale 10 for every row of a large table, with up to 6 ``digits``.

    A quotient of doubles names the same rounded value unless it lies next to a rounding edge,
    or an amount is too small or too large to tell; those rows take the exact way.
    """
    n, d = (col(c).cast("double") for c in (numerator, denominator))
    units = F.abs(F.try_divide(n, d)) * F.lit(float(10**digits))
    rounded = F.floor(units + F.lit(0.5))
    clear = (F.abs(d).between(1.0, 1e15) & (units <= 1e6)
             & (F.abs(units - F.floor(units) - F.lit(0.5)) >= 1e-3))
    negative = ((n < 0) != (d < 0)) & (rounded > 0)
    quick = F.when(negative, -rounded).otherwise(rounded).cast("double") / F.lit(float(10**digits))
    return F.when(clear, quick).otherwise(ratio_half_up(numerator, denominator, digits, scale=10))


def mean_half_up(c: str | Column, digits: int, scale: int = 10) -> Column:
    """The mean of the non-NULL values, rounded half away from zero; NULL if there are none.

    Values are summed exactly as decimals (doubles by their shortest decimal form), so the
    result does not depend on the order in which partitions are combined.
    """
    v = col(c)
    total = F.sum(v.cast(DecimalType(28, scale)))
    return ratio_half_up(total, F.count(v), digits, scale=scale)


def plain_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """An unrounded ratio of sums as double; NULL when the denominator is zero or NULL."""
    d = col(denominator)
    return F.when(d != 0, col(numerator).cast("double") / d.cast("double"))
