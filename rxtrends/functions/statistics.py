"""Column expressions for Student's t distribution and normality tests."""

import math
from functools import cache
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asinh,
    atan2,
    cbrt,
    coalesce,
    cos,
    exp,
    expr,
    get,
    greatest,
    lit,
    ln,
    sequence,
    sin,
    sqrt,
    try_divide,
    when,
)

from rxtrends.functions.arrays import let

# Each tail term is less than half the previous one, so this many terms reach double precision.
_NUM_TAIL_TERMS = 54
# Above this many degrees of freedom, the t quantile expansion is accurate to about ten digits.
_MAX_TABULATED_DOF = 100


def student_p_value(t: Column, freedom: Column) -> Column:
    """Return the two-sided p-value of ``t`` for positive integer degrees of freedom.

    The probability within ``[-t, t]`` is a partial sum of a series that sums to one (Abramowitz and
    Stegun, 26.7.3 and 26.7.4). For large ``t`` the tail of the series is summed instead, since
    subtracting the partial sum from one would lose small p-values to cancellation.
    """

    def p_value_from_angle(angle: Column) -> Column:
        is_odd = freedom % 2 == 1
        ratio = sin(angle) ** 2
        use_tail = ratio < 0.5
        initial = array(
            when(is_odd, sin(2 * angle) / math.pi).otherwise(cos(angle)),
            when(is_odd, 1 - 2 * angle / math.pi).otherwise(0.0),
            lit(0.0),
        )

        def add_term(acc: Column, order: Column) -> Column:
            term, head, tail = acc[0], acc[1], acc[2]
            next_term = term * ratio * (order + 1) / (order + 2)
            return when(order < freedom, array(next_term, head + term, tail)).otherwise(
                array(next_term, head, tail + term)
            )

        last_order = freedom + when(use_tail, 2 * _NUM_TAIL_TERMS).otherwise(0)
        return aggregate(
            sequence(freedom % 2, last_order, lit(2)),
            initial,
            add_term,
            lambda acc: when(use_tail, acc[2]).otherwise(
                greatest(1 - acc[1], lit(0.0))
            ),
        )

    p_value = let(atan2(sqrt(freedom), F.abs(t)), p_value_from_angle)
    return when(t.isNotNull() & (freedom > 0), p_value)


def student_critical(freedom: Column, confidence: float) -> Column:
    """Compute :func:`student_critical_value` as a column expression.

    Small degrees of freedom use a lookup table. Larger ones use an asymptotic expansion around the
    normal quantile (Abramowitz and Stegun, 26.7.5).
    """
    tabulated_dofs = range(1, _MAX_TABULATED_DOF + 1)
    values_sql = ", ".join(
        f"{student_critical_value(dof, confidence)}D" for dof in tabulated_dofs
    )
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    terms = (
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    )
    approximation = z + sum(
        term / freedom**power for power, term in enumerate(terms, 1)
    )
    return coalesce(get(expr(f"array({values_sql})"), freedom - 1), approximation)


@cache
def student_critical_value(freedom: int, confidence: float) -> float:
    """Return the two-sided critical ``t`` value, using bisection on ``atan(t / sqrt(freedom))``."""

    def central_probability(angle: float) -> float:
        parity = freedom % 2
        term = math.sin(2 * angle) / math.pi if parity else math.sin(angle)
        partial_sum = 2 * angle / math.pi if parity else 0.0
        for order in range(parity, freedom, 2):
            partial_sum += term
            term *= math.cos(angle) ** 2 * (order + 1) / (order + 2)
        return partial_sum

    low, high = 0.0, math.pi / 2
    while low < (mid := (low + high) / 2) < high:
        low, high = (mid, high) if central_probability(mid) < confidence else (low, mid)
    return math.sqrt(freedom) * math.tan(mid)


def jarque_bera(n: Column, skew: Column, kurtosis: Column) -> Column:
    return n / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4)


def omnibus(n: Column, skew: Column, kurtosis: Column) -> Column:
    """Return the D'Agostino-Pearson statistic, or null for fewer than eight observations."""
    n = n.cast("double")
    return when(n >= 8, _skew_z(n, skew) ** 2 + _kurtosis_z(n, kurtosis) ** 2)


def chi_squared_2_p_value(statistic: Column) -> Column:
    """Return the upper-tail chi-squared probability for two degrees of freedom."""
    return exp(-statistic / 2)


def _skew_z(n: Column, skew: Column) -> Column:
    """Convert sample skewness to a z-score (D'Agostino, 1970)."""
    scaled = skew * sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    beta = (
        3
        * (n**2 + 27 * n - 70)
        * (n + 1)
        * (n + 3)
        / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w_squared = sqrt(2 * (beta - 1)) - 1
    return asinh(scaled * sqrt((w_squared - 1) / 2)) / sqrt(ln(w_squared) / 2)


def _kurtosis_z(n: Column, kurtosis: Column) -> Column:
    """Convert sample kurtosis to a z-score (Anscombe and Glynn, 1983)."""
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    standardized = (kurtosis - 3 * (n - 1) / (n + 1)) / sqrt(variance)
    scale_factor = sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    sqrt_beta = 6 * (n**2 - 5 * n + 2) / ((n + 7) * (n + 9)) * scale_factor

    def to_z_score(a: Column) -> Column:
        ratio = try_divide(1 - 2 / a, 1 + standardized * sqrt(2 / (a - 4)))
        return (1 - 2 / (9 * a) - cbrt(ratio)) / sqrt(2 / (9 * a))

    return let(
        6 + 8 / sqrt_beta * (2 / sqrt_beta + sqrt(1 + 4 / sqrt_beta**2)), to_z_score
    )
