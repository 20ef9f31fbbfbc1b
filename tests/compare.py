"""Frame comparison used by the oracle tests: same rows, columns equal within a tolerance."""

import numpy as np
import pandas as pd


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, keys=None, tol=1e-9):
    keys = keys or list(actual.columns)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = actual.sort_values(keys, na_position="first").reset_index(drop=True)
    b = expected.sort_values(keys, na_position="first").reset_index(drop=True)
    for c in a.columns:
        assert c in b.columns, f"column {c} missing from expected"
        x, y = a[c], b[c]
        try:
            xf, yf = x.astype(float), y.astype(float)
        except (TypeError, ValueError):
            bad = x.astype(str) != y.astype(str)
        else:
            bad = ~(((xf - yf).abs() <= tol * np.maximum(1.0, yf.abs())) | (xf.isna() & yf.isna()))
        assert not bad.any(), f"column {c}: {int(bad.sum())} differences, e.g.\n{pd.concat([a[keys][bad], x[bad], y[bad]], axis=1).head()}"
