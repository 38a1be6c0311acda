"""Test beta quantiles against closed forms, binomial sums and Monte Carlo estimates."""

import math
from itertools import product
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from spinlake.llm.beta_quantile import beta_quantile
from tests.builders import make_df

PROBABILITIES = [0.001, 0.05, 0.5, 0.95]


def compute_quantiles(spark, shapes, probability) -> list[float]:
    shapes_df = make_df(
        spark, [(float(a), float(b)) for a, b in shapes], a="double", b="double"
    )
    quantiles_df = shapes_df.select(beta_quantile(F.col("a"), F.col("b"), probability))
    return [value for (value,) in quantiles_df.collect()]


@pytest.mark.parametrize("probability", PROBABILITIES)
def test_matches_closed_forms_across_parameter_magnitudes(spark, probability):
    magnitudes = [1e-9, 1e-4, 0.01, 0.3, 1, 7, 1e3, 1e6]
    expected = {(a, 1): probability ** (1 / a) for a in magnitudes}
    expected |= {(1, b): 1 - (1 - probability) ** (1 / b) for b in magnitudes}
    expected[0.5, 0.5] = math.sin(probability * math.pi / 2) ** 2
    expected[1e10, 1e10] = NormalDist(0.5, 0.5 / math.sqrt(2e10)).inv_cdf(probability)
    actual = compute_quantiles(spark, expected, probability)
    assert actual == pytest.approx(list(expected.values()), abs=1e-6)


@pytest.mark.parametrize("probability", PROBABILITIES)
def test_matches_binomial_sums_for_integer_parameters(spark, probability):
    shapes = list(product([2, 5, 40, 400], repeat=2))
    for (a, b), x in zip(
        shapes, compute_quantiles(spark, shapes, probability), strict=True
    ):
        n = a + b - 1
        cdf = sum(math.comb(n, k) * x**k * (1 - x) ** (n - k) for k in range(a, n + 1))
        assert cdf == pytest.approx(probability, rel=1e-6)


def test_matches_monte_carlo_estimates_for_skewed_distributions(spark):
    rng = np.random.default_rng(0)
    shapes = list(product([0.05, 0.5, 3.9, 300], repeat=2))
    expected = [np.quantile(rng.beta(a, b, 10**6), 0.05) for a, b in shapes]
    assert compute_quantiles(spark, shapes, 0.05) == pytest.approx(expected, abs=0.003)


def test_zero_parameter_returns_boundary_value(spark):
    assert compute_quantiles(spark, [(0, 5), (5, 0), (1e9, 0)], 0.05) == pytest.approx(
        [0, 1, 1], abs=1e-6
    )
