"""The matrix work inside tasks, on generated matrices."""

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.plain_pandas import find_connected_components
from wickline.operators.correlation import (
    TilePair,
    top_k_selector,
    connectivity_selector,
    pairwise_pearson,
)

VALUES_WITH_NANS = st.sampled_from([np.nan, np.nan, 0.0, 0.1, 0.1, -0.3, 0.25, 500.0])


@settings(deadline=None, derandomize=True, database=None)
@given(arrays(float, (5, 12), elements=VALUES_WITH_NANS, fill=st.nothing()))
def test_correlations_over_shared_days_match_pandas(series):
    series[:, 0] = 0.1
    shared, correlations = pairwise_pearson(series, series)
    present = (~np.isnan(series)).astype(int)
    assert (shared == present @ present.T).all()
    assert np.allclose(correlations, pd.DataFrame(series.T).corr(), equal_nan=True)


@settings(deadline=None, derandomize=True, database=None)
@given(
    arrays(
        float,
        (9, 9),
        elements=st.sampled_from([np.nan, 0.0, 0.1, 0.2, 0.3, 0.4, 0.6]),
        fill=st.nothing(),
    )
)
def test_stars_connect_what_the_strong_correlations_of_two_tiles_connect(correlations):
    def links(pairs):
        return [(f"left {i}", f"right {j}") for i, j in zip(*np.nonzero(pairs))]

    picked = connectivity_selector(0.6)(
        TilePair(correlations, ~np.isnan(correlations), is_one_tile=False)
    )
    assert find_connected_components(links(picked)) == find_connected_components(
        links(correlations >= 0.6)
    )
    assert picked.sum() < sum(correlations.shape)


def test_equal_correlations_go_to_the_first_names_and_never_to_all_pairs():
    correlations = np.ones((50, 40))
    picked = top_k_selector(3, decimals=9)(
        TilePair(correlations, correlations > 0, is_one_tile=False)
    )
    assert picked[:3].all() and picked[:, :3].all() and not picked[3:, 3:].any()
