"""Numeric column expressions evaluated inside Spark's generated code.

Spark has no log-gamma or hypergeometric function, so both are written here as
plain column arithmetic; they stay JVM-side and fuse into whole-stage codegen.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lanczos approximation, g = 7, nine coefficients (the standard published set).
LANCZOS_G = 7.0
LANCZOS_COEFFICIENTS = [
    0.99999999999980993,
    676.5203681218851,
    -1259.1392167224028,
    771.32342877765313,
    -176.61502916214059,
    12.507343278686905,
    -0.13857109526572012,
    9.9843695780195716e-6,
    1.5056327351493116e-7,
]
HALF_LOG_TWO_PI = 0.5 * math.log(2.0 * math.pi)


def _as_col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(float(value))


def lgamma(value) -> Column:
    """ln Γ(x) for x > 0 as a column expression.

    Uses lnΓ(x) = lnΓ(x + 1) − ln x so the Lanczos series is only evaluated
    at arguments ≥ 1, where it is accurate to about 1e-15.
    """
    x = _as_col(value)
    shifted = x  # Γ(x + 1) evaluated via Lanczos at (x + 1) - 1 = x
    series = F.lit(LANCZOS_COEFFICIENTS[0])
    for i, coefficient in enumerate(LANCZOS_COEFFICIENTS[1:], start=1):
        series = series + F.lit(coefficient) / (shifted + F.lit(float(i)))
    t = shifted + F.lit(LANCZOS_G + 0.5)
    lgamma_x_plus_1 = (F.lit(HALF_LOG_TWO_PI) + (shifted + F.lit(0.5)) * F.log(t)
                       - t + F.log(series))
    return lgamma_x_plus_1 - F.log(x)


def polygamma(value) -> tuple[Column, Column]:
    """First and second derivative of ln Γ(x) for x > 0.

    Both recurrences move the argument up by eight, where the asymptotic
    series is accurate to about 1e-14.
    """
    x = _as_col(value)
    first, second = F.lit(0.0), F.lit(0.0)
    for i in range(8):
        inverse = F.lit(1.0) / (x + F.lit(float(i)))
        first, second = first - inverse, second + inverse * inverse
    y = F.lit(1.0) / (x + F.lit(8.0))
    z = y * y
    # Terms of the Bernoulli numbers 1/6, -1/30, 1/42, -1/30, 5/66, -691/2730.
    first += -F.log(y) - y / 2 - z * (1 / 12 - z * (1 / 120 - z * (1 / 252 - z * (1 / 240 - z * (
        1 / 132 - z * (691 / 32760))))))
    second += y + z / 2 + y * z * (1 / 6 - z * (1 / 30 - z * (1 / 42 - z * (1 / 30 - z * (5 / 66 - z * (691 / 2730))))))
    return first, second


def exact_sum(value: Column | str) -> Column:
    """Sum of doubles that does not depend on row order or partitioning.

    Each value is widened to a decimal with ten places before summing, so the
    total is exact and rounds once, back to double.
    """
    col = F.col(value) if isinstance(value, str) else value
    return F.sum(col.cast("decimal(38,10)")).cast("double")


def nan_to_null(value) -> Column:
    """NaN becomes NULL (NaN > 0 is true in Spark, so it must not survive)."""
    x = _as_col(value)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def sigmoid(margin) -> Column:
    m = _as_col(margin)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-m))
