"""Sentiment labels and exact decimal rounding.

Scores are stored with four decimals and labels are decided on the rounded
value, so rounding must not depend on floating-point summation order or on
how a binary double happens to sit near a tie.  The helpers here work on
integer sums: a mean of values with ``d`` decimals is carried as
``sum(round(value * 10^d))`` and a count, and rounded with integer
arithmetic, halves away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE = "positive"
NEUTRAL = "neutral"
NEGATIVE = "negative"
LABELS = (POSITIVE, NEUTRAL, NEGATIVE)

# Polarity above the upper bound is positive, below the lower bound
# negative; the bounds themselves are neutral.
POSITIVE_ABOVE = 0.1
NEGATIVE_BELOW = -0.1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def classify_polarity(
    polarity: Column | str,
    positive_above: float = POSITIVE_ABOVE,
    negative_below: float = NEGATIVE_BELOW,
) -> Column:
    """Label a rounded polarity; null polarity counts as 0.0 (neutral)."""
    p = F.coalesce(_col(polarity), F.lit(0.0))
    return (
        F.when(p > positive_above, F.lit(POSITIVE))
        .when(p < negative_below, F.lit(NEGATIVE))
        .otherwise(F.lit(NEUTRAL))
    )


def scaled(value: Column | str, decimals: int) -> Column:
    """``value * 10^decimals`` rounded to the nearest integer, as bigint."""
    return F.round(_col(value) * (10**decimals), 0).cast("bigint")


def div_round_half_away(numerator: Column, denominator: Column) -> Column:
    """Integer ``numerator / denominator`` rounded half away from zero.

    Exact for bigint inputs with ``denominator > 0``: the quotient is
    ``floor((2|n| + d) / 2d)`` with the sign of ``n``.
    """
    n = numerator.cast("bigint")
    d = denominator.cast("bigint")
    top = F.abs(n) * 2 + d
    bottom = d * 2
    # top - (top mod bottom) is an exact multiple of bottom, so the decimal
    # division below has no remainder and no rounding.
    whole = (top - F.pmod(top, bottom)).cast("decimal(38,0)")
    mag = (whole / bottom.cast("decimal(38,0)")).cast("bigint")
    return F.when(n < 0, -mag).otherwise(mag)


def exact_mean(scaled_sum: Column, count: Column, decimals: int, out_decimals: int) -> Column:
    """Mean of values given as ``sum(round(v * 10^decimals))`` and a count,
    rounded half away from zero to ``out_decimals`` places, as a double.

    Null when the count is zero.
    """
    shift = 10 ** (decimals - out_decimals)
    q = div_round_half_away(scaled_sum, count * shift)
    return F.when(count > 0, q / float(10**out_decimals))
