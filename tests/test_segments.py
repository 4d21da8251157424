"""Segmentation laws: nearest centroids, exact k = 1 costs, k-modes assignment rules."""

from __future__ import annotations

import numpy as np
import pytest

from curbside.ml.kmodes import kmodes_numpy


def test_kmodes_numpy_exact_when_k_covers_combinations():
    x = np.array([[0, 1], [1, 0], [1, 1]])
    w = np.array([3.0, 2.0, 1.0])
    _, cost = kmodes_numpy(x, w, 3, seed=1)
    assert cost == 0
    _, cost1 = kmodes_numpy(x, w, 1, seed=1)
    assert cost1 == pytest.approx(2 + 3)
