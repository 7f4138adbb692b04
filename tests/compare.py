"""Frame comparison used by the tests: same rows, doubles within tolerance."""

import numpy as np
import pandas as pd


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if str(s.dtype).startswith("datetime64"):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            nn = s.dropna()
            if len(nn) and (nn == nn.dt.normalize()).all():
                df[c] = [None if pd.isna(v) else str(v.date()) for v in s]
            else:
                df[c] = [None if pd.isna(v) else str(v) for v in s]
        elif s.dtype == object:
            df[c] = s.map(lambda v: None if v is None or v is pd.NaT or (isinstance(v, float) and np.isnan(v)) else str(v))
    return df


def assert_same_rows(got: pd.DataFrame, exp: pd.DataFrame, rtol=1e-6, atol=1e-9):
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), (len(got), len(exp))
    g = _norm(got).sort_values(list(got.columns), na_position="first").reset_index(drop=True)
    e = _norm(exp).sort_values(list(exp.columns), na_position="first").reset_index(drop=True)
    for c in g.columns:
        a, b = g[c], e[c]
        if a.dtype.kind in "fcbiu" and b.dtype.kind in "fcbiu":
            ok = np.isclose(a.astype(float), b.astype(float), rtol=rtol, atol=atol, equal_nan=True)
        else:
            ok = (a.astype(str) == b.astype(str)).values
        assert ok.all(), f"column {c}: {list(zip(a[~ok][:5], b[~ok][:5]))}"
