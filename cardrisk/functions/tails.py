"""Tail probabilities for the drift tests. They are evaluated on one row per tested column."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_P_VALUE = 1e-9
_KOLMOGOROV_TERMS = 100
_CONTINUED_FRACTION_DEPTH = 200
_STIRLING_SHIFT = 16


def clip_p_value(p_value: Column) -> Column:
    """Clip a p-value for reporting: cap it at 1 and set negligible values (below `MIN_P_VALUE`) to 0."""
    return F.when(p_value < MIN_P_VALUE, 0.0).when(p_value > 1, 1.0).otherwise(p_value)


def kolmogorov_tail(x: Column) -> Column:
    """Compute P(K > x) under the limiting Kolmogorov distribution. For x < 0.15 this is 1 to double precision."""
    terms = F.sequence(F.lit(_KOLMOGOROV_TERMS), F.lit(1))
    alternating_sum = F.aggregate(
        terms, F.lit(0.0), lambda acc, k: F.exp(-2 * (k * x) ** 2) - acc
    )
    return F.when(x < 0.15, 1.0).otherwise(2 * alternating_sum)


def _log_gamma(a: Column) -> Column:
    """Compute log-gamma with Stirling's series, shifting `a` up for accuracy and back via the gamma recurrence."""
    z = a + _STIRLING_SHIFT
    correction = 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - 1 / (1680 * z**7)
    steps = F.sequence(F.lit(0), F.lit(_STIRLING_SHIFT - 1))
    shift_adjustment = F.aggregate(steps, F.lit(0.0), lambda acc, k: acc + F.ln(a + k))
    return (
        (z - 0.5) * F.ln(z)
        - z
        + math.log(2 * math.pi) / 2
        + correction
        - shift_adjustment
    )


def chi_square_tail(statistic: Column, dof: Column) -> Column:
    """Compute P(X > statistic) under the chi-square distribution with `dof` >= 1 degrees of freedom.

    This is the regularised upper incomplete gamma function. It uses a power series below the mean and Legendre's
    continued fraction above it (Abramowitz and Stegun 6.5.29 and 6.5.31), both evaluated backwards from the last term.
    """
    a, x = dof / 2.0, statistic / 2.0
    terms = F.sequence(
        (_CONTINUED_FRACTION_DEPTH + 10 * F.sqrt(a)).cast("int"), F.lit(1)
    )
    scale = F.exp(a * F.ln(x) - x - _log_gamma(a))
    series = F.aggregate(terms, F.lit(1.0), lambda acc, k: 1 + acc * x / (a + k))
    fraction = F.aggregate(
        terms, F.lit(0.0), lambda acc, k: k * (a - k) / (x + 2 * k + 1 - a + acc)
    )
    return (
        F.when(x <= 0, 1.0)
        .when(x < a + 1, 1 - scale * series / a)
        .otherwise(scale / (x + 1 - a + fraction))
    )


def normal_two_sided_tail(z: Column) -> Column:
    """Compute P(|Z| > |z|) under the standard normal distribution."""
    return chi_square_tail(z**2, F.lit(1))
