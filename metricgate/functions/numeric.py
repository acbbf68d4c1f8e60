"""Exact sums, exact rounding and safe ratios as Spark column expressions.

Money arrives as doubles with at most two decimals. Summing doubles depends on
the order in which partitions are combined, so each value is turned into whole
cents (a BIGINT), the cents are summed exactly, and the total is converted
back once through DECIMAL, so the double is the correctly rounded total.
Integer sums stay on the fast primitive path of the aggregation buffer.
Rounding is half away from zero on the exact binary value of a double
(2.01 / 2 is stored just below 1.005, so it rounds to 1.0); it is computed
with an error-free product so no digits are lost to the scaling.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.window import WindowSpec
from pyspark.sql import functions as F

# One cent as a DECIMAL: a total in cents times this is the exact amount.
_CENT = "0.01"

_INF = float("inf")
# Veltkamp splitting constant 2^27 + 1: splits a double into two halves of at
# most 26 significant bits each, so their products with 10^n are exact.
_SPLITTER = 134217729.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: Column | str) -> Column:
    """True for ordinary numbers, false for NaN and infinities, NULL for NULL."""
    c = _col(c)
    return ~F.isnan(c) & (F.abs(c) != F.lit(_INF))


def cents(c: Column | str) -> Column:
    """A two-decimal amount as whole cents (BIGINT); NULL for NULL, NaN or infinity."""
    c = _col(c)
    return F.when(is_finite(c), F.rint(c * F.lit(100.0))).cast("bigint")


def exact_decimal_sum(c: Column | str, window: WindowSpec | None = None) -> Column:
    """Exact sum of a money column as DECIMAL(38,2), NULL if all NULL.

    An aggregate, or a window function over ``window`` when one is given.
    """
    total = F.sum(cents(c))
    if window is not None:
        total = total.over(window)
    return total.cast("decimal(38,0)") * F.lit(_CENT).cast("decimal(2,2)")


def exact_sum(c: Column | str, window: WindowSpec | None = None) -> Column:
    """Exact sum of a two-decimal money column, as a double; over ``window`` if one is given.

    NULLs are ignored and a sum over only NULLs is NULL. If any value is NaN
    or infinite, the plain double sum is returned so the fault shows.
    """
    c = _col(c)
    odd, plain = F.max(~is_finite(c)), F.sum(c)
    if window is not None:
        odd, plain = odd.over(window), plain.over(window)
    return F.when(odd, plain).otherwise(exact_decimal_sum(c, window).cast("double"))


def round_half_away(c: Column | str, digits: int) -> Column:
    """Round a double to ``digits`` decimals, half away from zero, exactly.

    Scales by 10^digits and corrects the one case where the scaled double
    lands on an exact .5 although the true product lies just below or above
    it: the rounding error of the product (Dekker's two-product) decides.
    NULL, NaN and infinities pass through. ``-0.0`` becomes ``0.0``.
    """
    x = _col(c).cast("double")
    scale = float(10 ** digits)
    ax = F.abs(x)
    product = ax * F.lit(scale)
    split = ax * F.lit(_SPLITTER)
    high = split - (split - ax)
    low = ax - high
    error = (high * F.lit(scale) - product) + low * F.lit(scale)
    whole = F.floor(product).cast("double")
    fraction = product - whole
    up = (fraction > 0.5) | ((fraction == 0.5) & (error >= 0))
    magnitude = (whole + F.when(up, F.lit(1.0)).otherwise(F.lit(0.0))) / F.lit(scale)
    rounded = F.when(x < 0, -magnitude).otherwise(magnitude) + F.lit(0.0)
    return F.when(is_finite(x) & (ax < F.lit(2.0 ** 52 / scale)), rounded).otherwise(x)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as doubles; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
