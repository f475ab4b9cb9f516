"""Exact decimal arithmetic with rounding half away from zero.

Spark's decimal division keeps a limited number of digits, so a quotient that
is rounded twice (once by the division, once for display) can land on the
wrong side of a tie. These helpers keep operands as integers (unscaled
decimals) and round a ratio once, exactly.
"""

from pyspark.sql import Column, functions as F

INT38 = "decimal(38,0)"


def unscaled(col: Column, scale: int = 6) -> Column:
    """Integer value of a decimal with ``scale`` places: 1.5 at scale 6 → 1500000."""
    return (col * F.lit(10**scale)).cast(INT38)


def as_int38(col: Column) -> Column:
    """An integer-valued column as decimal(38,0)."""
    return col.cast(INT38)


def round_ratio(x: Column, y: Column, digits: int) -> Column:
    """x / y rounded half away from zero to ``digits`` places, as decimal(38, digits).

    ``x`` and ``y`` are integer-valued. NULL when either is NULL or y is 0.
    Computed as sign * floor((2|x|·10^d + |y|) / (2|y|)) / 10^d with exact
    integer steps.
    """
    ax, ay = F.abs(as_int38(x)), F.abs(as_int38(y))
    den = F.when(ay != 0, ay * F.lit(2))
    num = ax * F.lit(2 * 10**digits) + ay
    q = F.try_divide(num - F.pmod(num, den), den).cast(INT38)
    negative = (x < 0) != (y < 0)
    signed = F.when(negative, -q).otherwise(q)
    return (signed / F.lit(10**digits)).cast(f"decimal(38,{digits})")


def round_decimal(col: Column, digits: int) -> Column:
    """Round a decimal half away from zero (Spark's HALF_UP on BigDecimal)."""
    return F.round(col, digits)


def to_measure(value: Column) -> Column:
    """A double reading as decimal(18,6), rounded half away from zero.

    Non-finite values, and those of 10^12 or more, have no such form and give NULL.
    """
    finite = ~(F.isnan(value) | (F.abs(value) == float("inf")))
    return F.when(finite, F.round(value, 6).try_cast("decimal(18,6)"))


def fits_measure(value: Column) -> Column:
    """True for a value that :func:`to_measure` gives a form, without working it out."""
    # NaN counts as larger than any number. No double below 10^12 is rounded up to it.
    return value.isNotNull() & (F.abs(value) < F.lit(1e12))


def is_finite(value: Column) -> Column:
    """True for a non-NULL value that is neither NaN nor infinite."""
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))
