"""Tail probabilities against closed forms and numeric integration."""

from __future__ import annotations

import math

import numpy as np
import pytest

from strata.operators.choice import betainc_regularized, chi2_sf, f_sf


@pytest.mark.parametrize("df", [1, 2, 3, 4, 7, 30])
@pytest.mark.parametrize("x", [0.01, 1.0, 5.5, 40.0])
def test_chi_squared_tail_equals_the_integrated_density(df, x):
    root = np.linspace(0, math.sqrt(x), 200_001)  # in the root of x the density is smooth
    density = 2 * root ** (df - 1) * np.exp(-(root**2) / 2) / (2 ** (df / 2) * math.gamma(df / 2))
    assert chi2_sf(x, df) == pytest.approx(1 - np.trapezoid(density, root), abs=1e-8)


@pytest.mark.parametrize("x", [0.001, 0.4, 1.0, 3.0, 50.0])
def test_f_tail_equals_closed_forms(x):
    assert f_sf(x, 1, 1) == pytest.approx(1 - 2 / math.pi * math.atan(math.sqrt(x)), rel=1e-10)
    for d in (1, 5, 400, 2_000_000):
        assert f_sf(x, 2, d) == pytest.approx((1 + 2 * x / d) ** (-d / 2), rel=1e-6, abs=1e-300)
    assert f_sf(x, 5, 10**8) == pytest.approx(chi2_sf(5 * x, 5), rel=1e-4, abs=1e-12)


def test_incomplete_beta_function_is_symmetric():
    assert betainc_regularized(2.5, 7, 0.3) + betainc_regularized(7, 2.5, 0.7) == pytest.approx(1)
    assert betainc_regularized(2, 3, 0) == 0 and betainc_regularized(2, 3, 1) == 1
