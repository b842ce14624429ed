"""Numeric parsing and exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional leading spaces, optional sign, ASCII digits.
INT_TEXT_PATTERN = r"^ *[+-]?[0-9]+\z"
# A plain or exponent-form decimal number once a decimal comma became a dot.
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_or_null(c: str | Column) -> Column:
    """Text read as a 32-bit integer; NULL when it is not one ('07' and ' 7' give 7)."""
    return _col(c).try_cast("int")


def is_int_text(c: str | Column) -> Column:
    """True when non-NULL text is optional spaces, sign and digits within the 32-bit range."""
    c = _col(c)
    return c.rlike(INT_TEXT_PATTERN) & c.try_cast("int").isNotNull()


def strict_int(c: str | Column, what: str = "value") -> Column:
    """Text read as a 32-bit integer; NULL stays NULL and any other text fails the job.

    Spark's ``try_cast`` turns bad text into NULL, so a non-NULL input that
    gives NULL raises an error instead of passing silently.
    """
    c = _col(c)
    parsed = c.try_cast("int")
    return F.when(c.isNotNull() & parsed.isNull(), F.raise_error(
        F.concat(F.lit(f"not an integer {what}: '"), c, F.lit("'"))
    ).cast("int")).otherwise(parsed)


def decimal_comma_number(c: str | Column, what: str = "value") -> Column:
    """Text with a decimal comma read as a double; bad text fails the job.

    '12,5' and '12.5' give 12.5, '12' gives 12.0 and surrounding spaces are
    ignored.  Text that is not then a plain or exponent-form number ('1,2,3',
    'abc', 'NaN', '1d') raises an error instead of turning into NULL.
    """
    c = _col(c)
    text = F.trim(F.translate(c, ",", "."))
    ok = text.rlike(DECIMAL_TEXT_PATTERN)
    return F.when(c.isNull(), F.lit(None).cast("double")).when(
        ok, text.try_cast("double")
    ).otherwise(
        F.raise_error(F.concat(F.lit(f"not a number {what}: '"), c, F.lit("'"))).cast("double")
    )


def mean_to_two_places(total: str | Column, count: str | Column) -> Column:
    """The exact mean ``total / count`` rounded to two decimals, halves to even.

    Works on the integer sum and count, so the result does not depend on
    floating-point error in the mean.  NULL when ``count`` is 0 or NULL.
    """
    s = _col(total).cast("long") * F.lit(100)
    n = _col(count).cast("long")
    rem = F.pmod(s, n)
    # s - rem is a multiple of n, so the decimal quotient is an exact integer.
    quot = ((s - rem).cast("decimal(38,0)") / n.cast("decimal(38,0)")).cast("long")
    twice = rem * F.lit(2)
    up = (twice > n) | ((twice == n) & (F.pmod(quot, F.lit(2)) == 1))
    rounded = quot + F.when(up, F.lit(1)).otherwise(F.lit(0))
    return F.when(n > 0, rounded.cast("double") / F.lit(100.0))
