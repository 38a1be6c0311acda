"""Beta distribution quantiles as native column expressions, since Spark has no such function.

The solver works in logit space, where the log-CDF is concave, so Newton's method converges from any
initial guess, and quantiles very close to 0 or 1 remain distinguishable.
"""

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

from spinlake.llm.support.columns import let

_NEWTON_STEPS = 8
_CONTINUED_FRACTION_DEPTH = 30
_STIRLING_SHIFT = 8

# Lower bound for parameters and probabilities, which rounding can leave at or below zero.
_EPSILON = 1e-12


def beta_quantile(a: Column, b: Column, probability: float) -> Column:
    """Return the quantile (inverse CDF) of Beta(``a``, ``b``) at the given probability."""
    z_score = NormalDist().inv_cdf(probability)

    def solve(shape_params: Column) -> Column:
        a, b = shape_params[0], shape_params[1]
        initial_logit = F.log(a / b) + z_score * F.sqrt(1 / (a + 1) + 1 / (b + 1))
        log_beta = _log_gamma(a) + _log_gamma(b) - _log_gamma(a + b)
        return F.aggregate(
            F.array_repeat(log_beta, _NEWTON_STEPS),
            initial_logit,
            lambda logit, log_beta: _newton_step(logit, a, b, log_beta, probability),
            lambda logit: F.exp(_log_sigmoid(logit)),
        )

    return let(
        F.array(F.greatest(a, F.lit(_EPSILON)), F.greatest(b, F.lit(_EPSILON))), solve
    )


def _newton_step(
    logit: Column, a: Column, b: Column, log_beta: Column, target: float
) -> Column:
    """Apply one Newton update to ``logit``, moving its CDF towards the ``target`` probability."""
    log_x = _log_sigmoid(logit)
    log_1mx = _log_sigmoid(-logit)
    log_pdf = a * log_x + b * log_1mx - log_beta
    # The continued fraction converges quickly left of the mean. Otherwise use the right tail's.
    use_left_tail = logit < F.log((a + 1) / (b + 1))
    log_left_tail = log_pdf - F.log(a * _continued_fraction(a, b, F.exp(log_x)))
    right_tail = F.exp(log_pdf) / (b * _continued_fraction(b, a, F.exp(log_1mx)))
    log_cdf = F.when(use_left_tail, log_left_tail).otherwise(
        F.log(F.greatest(1 - right_tail, F.lit(_EPSILON)))
    )
    return let(
        log_cdf,
        lambda log_p: logit - (log_p - math.log(target)) * F.exp(log_p - log_pdf),
    )


def _continued_fraction(a: Column, b: Column, x: Column) -> Column:
    """Evaluate the incomplete beta denominator (NIST DLMF 8.17.22) by backward recurrence."""

    def evaluate(x: Column) -> Column:
        def recurrence_step(acc: Column, m: Column) -> Column:
            odd_coeff = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
            even_coeff = (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))
            return 1 + odd_coeff / (1 + even_coeff / acc)

        return F.aggregate(
            F.sequence(F.lit(_CONTINUED_FRACTION_DEPTH), F.lit(0)),
            F.lit(1.0),
            recurrence_step,
        )

    return let(x, evaluate)


def _log_gamma(value: Column) -> Column:
    """Approximate log-gamma by Stirling's series, shifted up for accuracy and then corrected."""
    z = value + _STIRLING_SHIFT
    series = 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    rising_factorial = math.prod(value + i for i in range(_STIRLING_SHIFT))
    return (
        (z - 0.5) * F.log(z)
        - z
        + math.log(math.tau) / 2
        + series
        - F.log(rising_factorial)
    )


def _log_sigmoid(logit: Column) -> Column:
    return F.least(logit, F.lit(0.0)) - F.log1p(F.exp(-F.abs(logit)))
