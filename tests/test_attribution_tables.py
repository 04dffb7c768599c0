"""Tests for looking up the precomputed Shapley contributions of a forest's leaves."""

import numpy as np

from motecast.domain import FEATURES
from motecast.ml import attributions


def test_threshold_shared_across_leaves_is_compared_once():
    compared_thresholds = []

    class ComparisonSpy(np.ndarray):
        def __gt__(self, threshold):
            compared_thresholds.append(threshold)
            return np.asarray(self) > threshold

    table = attributions._build_shapley_table(
        1.0, dict.fromkeys(FEATURES[:9], (0.0, 2.0, 0.5))
    )
    values = np.random.default_rng(0).integers(0, 4, (len(FEATURES), 200)).astype(float)
    contributions = attributions._lookup_contributions(
        [table] * 4, values.view(ComparisonSpy)
    )
    bitmasks = 2 ** np.arange(8, -1, -1) @ ((values[:9] > 0) & (values[:9] <= 2))
    np.testing.assert_allclose(contributions[:9], 4 * table[-1][:, bitmasks])
    assert len(compared_thresholds) == 2 * 9 and not contributions[9:].any()
