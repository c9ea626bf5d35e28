"""Number parsing and numeric helpers that are safe under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kilim.functions.text import WHITE_SPACE, col_

_PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def plain_decimal(c: Column | str) -> Column:
    """Read a plain point decimal ('12.5', '-3'); anything else (commas, junk, 'nan') is NULL."""
    x = col_(c)
    return F.when(x.rlike(_PLAIN_DECIMAL), x.try_cast("double"))


def locale_number(c: Column | str) -> Column:
    """Read a locale-formatted number: delete all white space (no-break spaces too), comma to point."""
    x = F.translate(col_(c), "," + WHITE_SPACE, ".")
    return F.when(x.rlike(_PLAIN_DECIMAL), x.try_cast("double"))


def clip(c: Column | str, lo: float | None = None, hi: float | None = None) -> Column:
    """Clip into [lo, hi]; NULL stays NULL (unlike greatest/least)."""
    x = col_(c)
    out = x
    if lo is not None:
        out = F.when(x < lo, F.lit(float(lo))).otherwise(out)
    if hi is not None:
        out = F.when(x > hi, F.lit(float(hi))).otherwise(out)
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(out)


def signed_divide(num: Column | str, den: Column | str) -> Column:
    """num / den where a zero denominator gives +inf or -inf by the numerator's sign and NULL for 0/0."""
    n, d = col_(num), col_(den)
    return (
        F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
        .when((d == 0) & (n > 0), F.lit(float("inf")))
        .when((d == 0) & (n < 0), F.lit(float("-inf")))
        .when(d == 0, F.lit(None).cast("double"))
        .otherwise(n / d)
    )


def round2(c: Column | str) -> Column:
    """Half-even rounding to 2 places."""
    return F.bround(col_(c), 2)


def exact_sum(c: Column | str, scale: int = 2) -> Column:
    """Sum of values carrying ``scale`` decimals, exact and independent of summation order."""
    return F.sum(col_(c).cast(f"decimal(38,{scale})")).cast("double")
