"""Property tests of the in-task kernels over generated inputs."""

import math

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from tickframe.operators import recurrent as rn
from tickframe.operators.indicators import ema_path

prices = st.lists(
    st.one_of(st.none(), st.floats(min_value=0.01, max_value=1e6, allow_nan=False)), min_size=1, max_size=120
)


@settings(max_examples=150, deadline=None)
@given(prices, st.sampled_from([2, 9, 12, 26, 50, 200]))
def test_ema_path_matches_unadjusted_pandas_ewm(values, span):
    x = np.array([math.nan if v is None else v for v in values])
    got = ema_path(x, span)
    want = pd.Series(x).ewm(span=span, adjust=False, ignore_na=False).mean().to_numpy()
    first = np.argmax(~np.isnan(x)) if (~np.isnan(x)).any() else len(x)
    assert np.isnan(got[:first]).all()
    np.testing.assert_allclose(got[first:], want[first:], rtol=1e-9, atol=1e-9)


@settings(max_examples=30, deadline=None)
@given(st.sampled_from(["gru", "lstm"]), st.booleans(), st.integers(1, 6), st.integers(1, 6), st.integers(1, 5),
       st.integers(0, 1000))
def test_network_output_is_deterministic_and_round_trips(cell, bidirectional, u1, u2, n_in, seed):
    spec = rn.NetworkSpec(cell, bidirectional, (u1, u2), (0.3, 0.3))
    params = rn.init_params(spec, n_in, np.random.default_rng(seed))
    x = np.random.default_rng(seed + 1).normal(size=(7, n_in))
    out = rn.predict(spec, params, x)
    assert out.shape == (7,) and np.isfinite(out).all()
    np.testing.assert_array_equal(out, rn.predict(spec, rn.unpack(rn.pack(params)), x))
