"""Vectorised AED over trailing row windows, for one sorted block of a stream.

Used inside Spark tasks (``applyInPandas`` over blocks with a halo). For every
row i the window holds rows i-W .. i-1 of the block (the halo supplies the rows
before the block). Per class, prefix sums of counts and values give each
window's class means; per class and value, prefix counts give each window's
value shares. All of it is NumPy over whole blocks, no per-row Python.
"""

from __future__ import annotations

import numpy as np
import pandas as pd


def _window_bounds(n: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    hi = np.arange(n)
    lo = np.maximum(hi - window, 0)
    return lo, hi


def _prefix(m: np.ndarray) -> np.ndarray:
    out = np.zeros((m.shape[0] + 1,) + m.shape[1:], dtype=m.dtype)
    np.cumsum(m, axis=0, out=out[1:])
    return out


def numeric_window_aed(x: np.ndarray, codes: np.ndarray, n_classes: int, window: int) -> np.ndarray:
    """AED over each row's trailing window; NaN where the window holds no value."""
    n = len(x)
    present = ~np.isnan(x)
    cnt = np.zeros((n, n_classes))
    tot = np.zeros((n, n_classes))
    rows = np.arange(n)
    cnt[rows, codes] = present
    tot[rows, codes] = np.where(present, x, 0.0)
    lo, hi = _window_bounds(n, window)
    pc, ps = _prefix(cnt), _prefix(tot)
    wc = pc[hi] - pc[lo]
    ws = ps[hi] - ps[lo]
    has = wc > 0
    mean = np.divide(ws, wc, out=np.zeros_like(ws), where=has)
    acc = np.zeros(n)
    for i in range(n_classes):
        for j in range(i + 1, n_classes):
            both = has[:, i] & has[:, j]
            d = mean[:, i] - mean[:, j]
            acc += np.where(both, d * d, 0.0)
    aed = np.sqrt(acc)
    aed[wc.sum(axis=1) == 0] = np.nan
    return aed


def categorical_window_aed(values: pd.Series, codes: np.ndarray, n_classes: int, window: int) -> np.ndarray:
    """Categorical AED over each row's trailing window; NaN where the window holds no value."""
    n = len(values)
    vcodes, levels = pd.factorize(values, use_na_sentinel=True)
    n_levels = len(levels)
    if n_levels == 0:
        return np.full(n, np.nan)
    present = vcodes >= 0
    m = np.zeros((n, n_classes * n_levels))
    rows = np.arange(n)[present]
    m[rows, codes[present] * n_levels + vcodes[present]] = 1.0
    lo, hi = _window_bounds(n, window)
    p = _prefix(m)
    w = (p[hi] - p[lo]).reshape(n, n_classes, n_levels)
    tot = w.sum(axis=2)
    has = tot > 0
    share = np.divide(w, tot[:, :, None], out=np.zeros_like(w), where=has[:, :, None])
    seen = w > 0
    acc = np.zeros(n)
    for i in range(n_classes):
        for j in range(i + 1, n_classes):
            both = has[:, i] & has[:, j]
            union = (seen[:, i, :] | seen[:, j, :]).sum(axis=1)
            diff = np.abs(share[:, i, :] - share[:, j, :]).sum(axis=1)
            term = np.divide(diff, union, out=np.zeros(n), where=union > 0)
            acc += np.where(both, term, 0.0)
    acc[tot.sum(axis=1) == 0] = np.nan
    return acc


def merit_from_aed(aed: np.ndarray, price: float | None) -> np.ndarray:
    p = 1.0 if price is None else float(price)
    return aed / p if p > 0 else aed
