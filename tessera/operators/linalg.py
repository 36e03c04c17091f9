"""Small dense solves and distribution tails used inside per-series tasks.

Everything here works on matrices whose size is fixed by the model (number
of variables and lags), never by the number of rows.
"""

from __future__ import annotations

import math

import numpy as np

# Relative eigenvalue cut-off below which a Gram direction counts as null.
GRAM_RCOND = 1e-11


def pinv_psd(g: np.ndarray, rcond: float = GRAM_RCOND) -> np.ndarray:
    """Pseudo-inverse of a symmetric positive semi-definite matrix."""
    if g.size == 0:
        return g.copy()
    vals, vecs = np.linalg.eigh((g + g.T) / 2.0)
    top = max(vals.max(initial=0.0), 0.0)
    keep = vals > rcond * top if top > 0 else np.zeros_like(vals, dtype=bool)
    inv = np.zeros_like(vals)
    inv[keep] = 1.0 / vals[keep]
    return (vecs * inv) @ vecs.T


def null_directions(g: np.ndarray, rcond: float = GRAM_RCOND) -> np.ndarray:
    """Columns that span what a positive semi-definite matrix maps to zero."""
    vals, vecs = np.linalg.eigh((g + g.T) / 2.0)
    return vecs[:, vals <= rcond * max(vals.max(initial=0.0), 0.0)]


def ols_from_gram(g: np.ndarray, x_idx, y_idx):
    """Minimum-norm least squares from a Gram matrix.

    Returns (coefficients [len(x) x len(y)], residual cross-product
    [len(y) x len(y)], inverse of the regressor block).
    """
    x_idx, y_idx = list(x_idx), list(y_idx)
    gxx = g[np.ix_(x_idx, x_idx)]
    gxy = g[np.ix_(x_idx, y_idx)]
    gyy = g[np.ix_(y_idx, y_idx)]
    inv = pinv_psd(gxx)
    beta = inv @ gxy
    resid = gyy - beta.T @ gxy - gxy.T @ beta + beta.T @ gxx @ beta
    resid = (resid + resid.T) / 2.0
    return beta, resid, inv


def log_det(m: np.ndarray) -> float:
    sign, val = np.linalg.slogdet(m)
    return float(val) if sign > 0 else float("-inf")


def norm_cdf(x: float) -> float:
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def _gammainc_lower_series(a: float, x: float) -> float:
    term = total = 1.0 / a
    ap = a
    for _ in range(1000):
        ap += 1.0
        term *= x / ap
        total += term
        if abs(term) < abs(total) * 1e-16:
            break
    return total * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _gammainc_upper_cf(a: float, x: float) -> float:
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 1000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def chi2_sf(x: float, df: float) -> float:
    """Upper tail of the chi-squared distribution (regularized incomplete gamma)."""
    if not math.isfinite(x):
        return 0.0 if x > 0 else 1.0
    if x <= 0:
        return 1.0
    a, y = df / 2.0, x / 2.0
    if y < a + 1.0:
        return max(0.0, 1.0 - _gammainc_lower_series(a, y))
    return _gammainc_upper_cf(a, y)


def _betacf(a: float, b: float, x: float) -> float:
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = tiny if abs(d) < tiny else d
    d = 1.0 / d
    h = d
    for m in range(1, 1000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                     + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def f_sf(f: float, d1: float, d2: float) -> float:
    """Upper tail of the F distribution."""
    if not math.isfinite(f):
        return 0.0 if f > 0 else 1.0
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def mackinnon_pvalue(stat: float) -> float:
    """Approximate p-value of an ADF statistic with a constant (MacKinnon 1994)."""
    if stat < -18.83:
        return 0.0
    if stat > 2.74:
        return 1.0
    if stat <= -1.61:
        z = 2.1659 + 1.4412 * stat + 0.038269 * stat ** 2
    else:
        z = 1.7339 + 0.93202 * stat - 0.12745 * stat ** 2 - 0.010368 * stat ** 3
    return norm_cdf(z)
