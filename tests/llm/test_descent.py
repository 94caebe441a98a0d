"""Test the optimiser on loss functions with known minima."""

import numpy as np
import pytest

from chartloom.llm.descent import minimise


def test_converges_on_ill_conditioned_quadratic():
    curvature = np.array([900, 30, 1, 0.1])
    optimum = np.array([1, -2, 3, -4])

    def evaluate(point):
        return curvature @ (point - optimum) ** 2 / 2, curvature * (point - optimum)

    assert minimise(evaluate, 4, 60) == pytest.approx(optimum, abs=1e-5)


def test_zero_initial_gradient_stops_after_one_evaluation():
    evaluations = iter([(0.0, np.zeros(3))])
    assert minimise(lambda _: next(evaluations), 3, 25).tolist() == [0, 0, 0]
