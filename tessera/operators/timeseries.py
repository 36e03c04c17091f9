"""Per-series time-series tests and vector autoregression, for every series at once.

Each operator builds lagged Gram blocks with Spark (``tessera.operators.gram``),
then solves every series' small system in one ``applyInPandas`` task group.
Results are tables: one row per series and statistic, coefficient or step.
Short or degenerate series get a ``status`` instead of failing the job.

Least squares means the minimum-norm solution (pseudo-inverse), so collinear
or constant regressors still give an answer. Regressions run on per-series
shifted and scaled values; coefficients are mapped back to the raw scale.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.operators.gram import SeriesGram, lagged_gram, transform_gram
from tessera.operators.linalg import (null_directions, chi2_sf, f_sf, log_det, mackinnon_pvalue, norm_cdf,
                                      ols_from_gram, pinv_psd)
from tessera.operators.windows import series_window


def _key_schema(df: DataFrame, keys: Sequence[str]) -> str:
    return ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys)


def _key_values(pdf: pd.DataFrame, keys: Sequence[str]) -> list:
    return [pdf.iloc[0][k] for k in keys]


def _frame(rows: list, columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=columns)


def _names(cols: Sequence[str], names: Sequence[str] | None) -> list[str]:
    return list(names) if names else list(cols)


# ---------------------------------------------------------------- VAR core

class VarFit:
    """A least-squares VAR(p) with intercept fitted from a series Gram, in raw units."""

    def __init__(self, sg: SeriesGram, p: int, min_lags: int | None = None):
        k = sg.k
        self.k, self.p = k, p
        g = sg.rows(p if min_lags is None else min_lags)
        self.n = float(g[0, 0])
        x_idx = [0] + [sg.idx(v, lag) for lag in range(1, p + 1) for v in range(k)]
        y_idx = [sg.idx(v, 0) for v in range(k)]
        beta, resid, inv = ols_from_gram(g, x_idx, y_idx)
        s, mu = sg.scale, sg.mu
        self.a = np.zeros((p, k, k))
        for lag in range(1, p + 1):
            for v in range(k):
                row = 1 + (lag - 1) * k + v
                self.a[lag - 1, :, v] = beta[row, :] * s / s[v]
        self.c = mu + s * beta[0, :] - sum(self.a[i] @ mu for i in range(p))
        self._to_minimum_norm(null_directions(g[np.ix_(x_idx, x_idx)]), np.tile(mu, p), np.tile(s, p))
        self.resid_z = resid
        self.inv_z = inv
        self.beta_z = beta
        self.scale = s
        self.mu = mu
        self.sum_z = g[0, x_idx]

    def _to_minimum_norm(self, null: np.ndarray, mu: np.ndarray, s: np.ndarray) -> None:
        """Of all solutions that fit equally well, the one of least norm in the measures' own units.

        ``null`` holds the directions, in standardised regressors, that change
        no fitted value; what the coefficients have of them is taken out.
        """
        if not null.shape[1]:
            return
        raw = np.concatenate([(null[0] - (mu / s) @ null[1:])[None], null[1:] / s[:, None]])
        free, _ = np.linalg.qr(raw / np.linalg.norm(raw, axis=0))
        theta = np.concatenate([self.c[None], self.a.transpose(0, 2, 1).reshape(-1, self.k)])
        theta -= free @ (free.T @ theta)
        self.c = theta[0]
        self.a = theta[1:].reshape(self.p, self.k, self.k).transpose(0, 2, 1)

    @property
    def df_resid(self) -> float:
        return self.n - (self.k * self.p + 1)

    def sigma_mle(self) -> np.ndarray:
        d = np.diag(self.scale)
        return d @ (self.resid_z / self.n) @ d

    def coefficient_rows(self, names: Sequence[str]) -> list[tuple]:
        rows = []
        for e in range(self.k):
            rows.append((names[e], "const", 0, float(self.c[e])))
            for lag in range(1, self.p + 1):
                for v in range(self.k):
                    rows.append((names[e], names[v], lag, float(self.a[lag - 1, e, v])))
        return rows

    def spectral_radius(self) -> float:
        k, p = self.k, self.p
        comp = np.zeros((k * p, k * p))
        comp[:k, :] = np.concatenate(list(self.a), axis=1)
        if p > 1:
            comp[k:, :-k] = np.eye(k * (p - 1))
        return float(np.max(np.abs(np.linalg.eigvals(comp)))) if comp.size else 0.0

    def forecast(self, history: np.ndarray, steps: int) -> np.ndarray:
        """Recursive mean forecast from the last p rows (oldest first); values are not clipped."""
        hist = [np.asarray(r, dtype=float) for r in history[-self.p:]] if self.p else []
        out = []
        for _ in range(steps):
            y = self.c.copy()
            for i in range(1, self.p + 1):
                y = y + self.a[i - 1] @ hist[-i]
            out.append(y)
            hist.append(y)
        return np.array(out).reshape(steps, self.k)


class StationaryFit(VarFit):
    """A VAR(p) with intercept that is stable by construction (Yule-Walker).

    Its coefficients solve the equations between the series' autocovariances. Those
    are sums over all rows divided by the same number, so together they are the
    autocovariances of some stationary process, and the solution is too. A trace of
    white noise keeps this strict for constant and collinear measures.
    """

    def __init__(self, sg: SeriesGram, p: int, noise: float = 1e-6):
        k = sg.k
        self.k, self.p = k, p
        g = sg.rows(0)
        now = [sg.idx(v, 0) for v in range(k)]
        cov = [g[np.ix_(now, [sg.idx(v, lag) for v in range(k)])] / g[0, 0] for lag in range(p + 1)]
        cov[0] = (cov[0] + cov[0].T) / 2 + noise * np.eye(k)
        between = lambda lag: cov[lag] if lag >= 0 else cov[-lag].T
        blocks = np.block([[between(j - i) for j in range(1, p + 1)] for i in range(1, p + 1)])
        a = np.linalg.solve(blocks.T, np.concatenate(cov[1:], axis=1).T).T
        self.a = np.stack([a[:, i * k:(i + 1) * k] * sg.scale[:, None] / sg.scale for i in range(p)])
        self.c = sg.mu - self.a.sum(axis=0) @ sg.mu


def _apply(gram: DataFrame, keys: Sequence[str], fn, schema: str) -> DataFrame:
    return gram.groupBy(*keys).applyInPandas(fn, schema)


def var_fit(df: DataFrame, keys: Sequence[str], time: str, cols: Sequence[str], p: int = 1,
            names: Sequence[str] | None = None) -> DataFrame:
    """Coefficient rows (keys, equation, regressor, lag, coef) of a VAR(p) per series.

    Series with N <= p + 1 rows get no rows.
    """
    k, nm = len(cols), _names(cols, names)

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        sg = SeriesGram(pdf, k, p)
        if sg.n_series <= p + 1:
            return _frame([], [*keys, "equation", "regressor", "lag", "coef"])
        kv = _key_values(pdf, keys)
        return _frame([(*kv, *r) for r in VarFit(sg, p).coefficient_rows(nm)],
                      [*keys, "equation", "regressor", "lag", "coef"])

    schema = f"{_key_schema(df, keys)}, equation string, regressor string, lag int, coef double"
    return _apply(lagged_gram(df, keys, time, cols, p), keys, fn, schema)


def var_fit_stationary(df: DataFrame, keys: Sequence[str], time: str, cols: Sequence[str],
                       p: int = 5, names: Sequence[str] | None = None) -> DataFrame:
    """VAR(p) per series that is stationary, however explosive the series looks (``StationaryFit``).

    Rows (keys, equation, regressor, lag, coef, spectral_radius); the radius is below 1.
    Series of at most ``p + 1`` rows are left out.
    """
    k, nm = len(cols), _names(cols, names)
    cols_out = [*keys, "equation", "regressor", "lag", "coef", "spectral_radius"]

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        sg = SeriesGram(pdf, k, p)
        if sg.n_series <= p + 1:
            return _frame([], cols_out)
        fit, kv = StationaryFit(sg, p), _key_values(pdf, keys)
        return _frame([(*kv, *row, fit.spectral_radius()) for row in fit.coefficient_rows(nm)], cols_out)

    schema = (f"{_key_schema(df, keys)}, equation string, regressor string, lag int, "
              "coef double, spectral_radius double")
    return _apply(lagged_gram(df, keys, time, cols, p), keys, fn, schema)


def var_summary(df: DataFrame, keys: Sequence[str], time: str, cols: Sequence[str], p: int = 1,
                names: Sequence[str] | None = None) -> DataFrame:
    """Per coefficient: estimate, standard error, z statistic and p-value, with per-series
    residual covariance row of its equation, log-likelihood and information criteria.
    """
    k, nm = len(cols), _names(cols, names)
    sig_cols = [f"sigma_{n}" for n in nm]
    cols_out = [*keys, "equation", "regressor", "lag", "coef", "stderr", "z_stat", "p_value",
                *sig_cols, "n_obs", "llf", "aic", "bic", "hqic", "fpe"]

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        sg = SeriesGram(pdf, k, p)
        if sg.n_series <= p + 1:
            return _frame([], cols_out)
        fit = VarFit(sg, p)
        n, dfr = fit.n, fit.df_resid
        s = fit.scale
        sig_mle = fit.sigma_mle()
        ld = log_det(sig_mle)
        sig_u = sig_mle * n / dfr if dfr > 0 else np.full((k, k), np.nan)
        llf = -(n * k / 2) * math.log(2 * math.pi) - (n / 2) * ld - n * k / 2
        q = p * k * k + k
        aic, bic = ld + 2 * q / n, ld + q * math.log(n) / n
        hqic = ld + 2 * q * math.log(math.log(n)) / n if n > math.e else float("nan")
        fpe = ((n + k * p + 1) / dfr) ** k * math.exp(ld) if dfr > 0 else float("nan")
        inv = fit.inv_z
        kv = _key_values(pdf, keys)
        rows = []
        for e in range(k):
            var_z = sig_u[e, e] / (s[e] * s[e])
            # Intercept: c_e = mu_e + s_e (b0 - sum_j b_j mu_v/s_v); gradient w over z-coefficients.
            w = np.zeros(inv.shape[0])
            w[0] = 1.0
            for lag in range(1, p + 1):
                for v in range(k):
                    w[1 + (lag - 1) * k + v] = -fit.mu[v] / s[v]
            entries = [("const", 0, fit.c[e], s[e] * math.sqrt(max(var_z * (w @ inv @ w), 0.0)))]
            for lag in range(1, p + 1):
                for v in range(k):
                    j = 1 + (lag - 1) * k + v
                    se = math.sqrt(max(var_z * inv[j, j], 0.0)) * s[e] / s[v]
                    entries.append((nm[v], lag, fit.a[lag - 1, e, v], se))
            for reg, lag, coef, se in entries:
                z = coef / se if se > 0 else float("nan")
                pv = 2 * (1 - norm_cdf(abs(z))) if math.isfinite(z) else float("nan")
                rows.append((*kv, nm[e], reg, lag, float(coef), float(se), float(z), float(pv),
                             *[float(x) for x in sig_u[e]], int(n), llf, aic, bic, hqic, fpe))
        return _frame(rows, cols_out)

    schema = (f"{_key_schema(df, keys)}, equation string, regressor string, lag int, "
              "coef double, stderr double, z_stat double, p_value double, "
              + ", ".join(f"`{c}` double" for c in sig_cols)
              + ", n_obs int, llf double, aic double, bic double, hqic double, fpe double")
    return _apply(lagged_gram(df, keys, time, cols, p), keys, fn, schema)


def var_forecast(df: DataFrame, keys: Sequence[str], time: str, cols: Sequence[str], p: int = 1,
                 steps: int | str = 10, names: Sequence[str] | None = None,
                 min_rows: int | None = None) -> DataFrame:
    """Recursive forecast per series: rows (keys, step, date, variable, forecast).

    ``steps`` is a number or the name of a per-series column holding it. The
    date of step h is the series' last date plus h days. Series with fewer
    than ``min_rows`` rows (default p + 2) get no rows.
    """
    k, nm = len(cols), _names(cols, names)
    need = min_rows if min_rows is not None else p + 2
    carry = [steps] if isinstance(steps, str) else []
    cols_out = [*keys, "step", "date", "variable", "forecast"]

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        sg = SeriesGram(pdf, k, p)
        if sg.n_series < need:
            return _frame([], cols_out)
        h = int(sg.first[steps]) if isinstance(steps, str) else int(steps)
        fit = VarFit(sg, p)
        path = fit.forecast(sg.tail, h)
        kv = _key_values(pdf, keys)
        last = pd.Timestamp(sg.last_time).date()
        rows = [(*kv, step + 1, last + timedelta(days=step + 1), nm[v], float(path[step, v]))
                for step in range(h) for v in range(k)]
        return _frame(rows, cols_out)

    schema = (f"{_key_schema(df, keys)}, step int, date date, variable string, "
              "forecast double")
    return _apply(lagged_gram(df, keys, time, cols, p, tail=p, carry=carry), keys, fn, schema)


def var_select_order(df: DataFrame, keys: Sequence[str], time: str, cols: Sequence[str],
                     max_lags: int = 20) -> DataFrame:
    """AIC, BIC, FPE and HQIC of VAR orders 0..max_lags on a common sample, best flagged.

    All orders share n = N - max_lags rows; series with n - (K max_lags + 1) < 1
    get no rows. Ties go to the smaller order.
    """
    k = len(cols)
    crit = ["aic", "bic", "fpe", "hqic"]
    cols_out = [*keys, "p", *crit, *[f"best_{c}" for c in crit]]

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        sg = SeriesGram(pdf, k, max_lags)
        g = sg.rows(max_lags)
        n = float(g[0, 0])
        if n - (k * max_lags + 1) < 1:
            return _frame([], cols_out)
        y_idx = [sg.idx(v, 0) for v in range(k)]
        shift = 2.0 * float(np.sum(np.log(sg.scale)))
        values = []
        for p in range(max_lags + 1):
            x_idx = [0] + [sg.idx(v, lag) for lag in range(1, p + 1) for v in range(k)]
            _, resid, _ = ols_from_gram(g, x_idx, y_idx)
            ld = log_det(resid / n) + shift
            q = p * k * k + k
            aic = ld + 2 * q / n
            bic = ld + q * math.log(n) / n
            hqic = ld + 2 * q * math.log(math.log(n)) / n
            dof = n - k * p - 1
            fpe = ((n + k * p + 1) / dof) ** k * math.exp(ld) if dof > 0 else float("nan")
            values.append((p, aic, bic, fpe, hqic))
        best = {}
        for j, c in enumerate(crit):
            col = [v[1 + j] for v in values]
            finite = [(x if not math.isnan(x) else float("inf")) for x in col]
            best[c] = int(np.argmin(finite))
        kv = _key_values(pdf, keys)
        rows = [(*kv, p, a, b, f, h, *(best[c] == p for c in crit))
                for p, a, b, f, h in values]
        return _frame(rows, cols_out)

    schema = (f"{_key_schema(df, keys)}, p int, aic double, bic double, fpe double, "
              "hqic double, best_aic boolean, best_bic boolean, best_fpe boolean, "
              "best_hqic boolean")
    return _apply(lagged_gram(df, keys, time, cols, max_lags), keys, fn, schema)


# ---------------------------------------------------------------- tests

def granger_test(df: DataFrame, keys: Sequence[str], time: str, cols: Sequence[str],
                 max_lag: int = 4, names: Sequence[str] | None = None) -> DataFrame:
    """Granger causality in both directions of a variable pair, at lags 1..max_lag.

    For lag L the sample is the N - L rows with L lags. Restricted model: the
    effect on a constant and its own lags; unrestricted adds the cause's lags.
    Reports F, chi-squared and likelihood-ratio statistics with p-values.
    """
    if len(cols) != 2:
        raise ValueError("granger_test takes exactly two columns")
    nm = _names(cols, names)
    cols_out = [*keys, "cause", "effect", "lag", "f_stat", "f_p", "chi2_stat", "chi2_p",
                "lr_stat", "lr_p", "status"]

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        sg = SeriesGram(pdf, 2, max_lag)
        kv = _key_values(pdf, keys)
        rows = []
        for cause, effect in ((0, 1), (1, 0)):
            for lag in range(1, max_lag + 1):
                g = sg.rows(lag)
                n = float(g[0, 0])
                y = [sg.idx(effect, 0)]
                xr = [0] + [sg.idx(effect, j) for j in range(1, lag + 1)]
                xu = xr + [sg.idx(cause, j) for j in range(1, lag + 1)]
                _, rss_r, _ = ols_from_gram(g, xr, y)
                _, rss_u, _ = ols_from_gram(g, xu, y)
                rr, ru, yy = float(rss_r[0, 0]), float(rss_u[0, 0]), float(g[y[0], y[0]])
                dof = n - 2 * lag - 1
                if dof < 1 or yy <= 0 or ru <= 1e-12 * yy:
                    rows.append((*kv, nm[cause], nm[effect], lag, *([None] * 6), "degenerate"))
                    continue
                f = ((rr - ru) / lag) / (ru / dof)
                chi2 = n * (rr - ru) / ru
                lr = n * math.log(rr / ru) if rr > 0 else float("nan")
                rows.append((*kv, nm[cause], nm[effect], lag, f, f_sf(f, lag, dof), chi2,
                             chi2_sf(chi2, lag), lr, chi2_sf(lr, lag), "ok"))
        return _frame(rows, cols_out)

    schema = (f"{_key_schema(df, keys)}, cause string, effect string, lag int, f_stat double, "
              "f_p double, chi2_stat double, chi2_p double, lr_stat double, lr_p double, "
              "status string")
    return _apply(lagged_gram(df, keys, time, cols, max_lag), keys, fn, schema)


def adf_maxlag(m: int) -> int:
    """Default maximum lag of the ADF regression for a series of length m."""
    return min(int(math.ceil(12.0 * (m / 100.0) ** 0.25)), m // 2 - 2)


def adf_test(df: DataFrame, keys: Sequence[str], time: str, col: str,
             max_lag: int | None = None, longest: int | None = None) -> DataFrame:
    """Augmented Dickey-Fuller test with a constant, lag chosen by AIC, per series.

    Regresses dx[t] on a constant, x[t-1] and dx[t-1..t-p]. Every p up to
    the maximum is fitted on the rows usable at the maximum, the AIC-best p
    is refitted on all rows usable at p, and the statistic is the t-ratio of
    x[t-1] with MacKinnon's approximate p-value. Series too short for any lag
    get status 'short'.

    ``longest`` is a bound on the rows of a series; without it the data are read once more to find it.
    """
    top = max_lag
    if top is None:
        longest = longest or df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
        top = max(adf_maxlag(int(longest)), 0)
    width = top + 1
    cols_out = [*keys, "adf_stat", "p_value", "used_lag", "n_obs", "status"]

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        sg = SeriesGram(pdf, 1, width)
        kv = _key_values(pdf, keys)
        m = sg.n_series
        ml = adf_maxlag(m) if max_lag is None else max_lag
        if ml < 0 or m - ml - 2 < 1:
            return _frame([(*kv, None, None, None, None, "short")], cols_out)
        ml = min(ml, top)
        d = sg.blocks.shape[1]
        # New design: [1, x[t-1], dx[t-1..t-ml], dx[t]] from [1, x[t], x[t-1], ...].
        t = np.zeros((ml + 3, d))
        t[0, 0] = 1.0
        t[1, sg.idx(0, 1)] = 1.0
        for i in range(1, ml + 1):
            t[1 + i, sg.idx(0, i)] = 1.0
            t[1 + i, sg.idx(0, i + 1)] = -1.0
        t[ml + 2, sg.idx(0, 0)] = 1.0
        t[ml + 2, sg.idx(0, 1)] = -1.0
        y = [ml + 2]
        common = transform_gram(sg.rows(ml + 1), t)
        n_c = float(common[0, 0])
        best_p, best_aic = 0, float("inf")
        for p in range(ml + 1):
            _, ssr, _ = ols_from_gram(common, list(range(p + 2)), y)
            val = float(ssr[0, 0])
            aic = n_c * math.log(val / n_c) + 2 * (p + 2) if val > 0 else float("-inf")
            if aic < best_aic:
                best_p, best_aic = p, aic
        g = transform_gram(sg.rows(best_p + 1), t)
        n = float(g[0, 0])
        beta, ssr, inv = ols_from_gram(g, list(range(best_p + 2)), y)
        sigma2 = float(ssr[0, 0]) / (n - (best_p + 2))
        se = math.sqrt(max(sigma2 * inv[1, 1], 0.0))
        if not (se > 0) or not math.isfinite(se):
            return _frame([(*kv, None, None, best_p, int(n), "degenerate")], cols_out)
        stat = float(beta[1, 0]) / se
        return _frame([(*kv, stat, mackinnon_pvalue(stat), best_p, int(n), "ok")], cols_out)

    schema = (f"{_key_schema(df, keys)}, adf_stat double, p_value double, used_lag int, "
              "n_obs int, status string")
    return _apply(lagged_gram(df, keys, time, [col], width), keys, fn, schema)


def johansen_eigenvalues(df: DataFrame, keys: Sequence[str], time: str, cols: Sequence[str],
                         min_rows: int = 6) -> DataFrame:
    """Johansen eigenvalues with a constant and one lagged difference, per series.

    Rows t = 3..N: dy[t] and y[t-1] are demeaned and regressed on dy[t-1]; the
    eigenvalues of inv(S11) S10 inv(S00) S01 are returned largest first.
    Singular moments or fewer than ``min_rows`` rows give status 'degenerate'.
    """
    k = len(cols)
    cols_out = [*keys, "rank", "eigenvalue", "status"]

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        sg = SeriesGram(pdf, k, 2)
        kv = _key_values(pdf, keys)
        bad = _frame([(*kv, 0, None, "degenerate")], cols_out)
        if sg.n_series < min_rows:
            return bad
        d = sg.blocks.shape[1]
        t = np.zeros((1 + 3 * k, d))
        t[0, 0] = 1.0
        for v in range(k):
            t[1 + v, sg.idx(v, 0)], t[1 + v, sg.idx(v, 1)] = 1.0, -1.0
            t[1 + k + v, sg.idx(v, 1)] = 1.0
            t[1 + 2 * k + v, sg.idx(v, 1)], t[1 + 2 * k + v, sg.idx(v, 2)] = 1.0, -1.0
        g = transform_gram(sg.rows(2), t)
        n = float(g[0, 0])
        c = g[1:, 1:] - np.outer(g[0, 1:], g[0, 1:]) / n
        i0, i1, i2 = range(0, k), range(k, 2 * k), range(2 * k, 3 * k)

        def blk(a, b):
            return c[np.ix_(list(a), list(b))]

        def singular(m):
            vals = np.linalg.eigvalsh((m + m.T) / 2)
            return vals.max(initial=0.0) <= 0 or vals.min() <= 1e-10 * vals.max()

        c22 = blk(i2, i2)
        if singular(c22):
            return bad
        inv22 = np.linalg.inv(c22)
        s00 = (blk(i0, i0) - blk(i0, i2) @ inv22 @ blk(i2, i0)) / n
        s11 = (blk(i1, i1) - blk(i1, i2) @ inv22 @ blk(i2, i1)) / n
        s01 = (blk(i0, i1) - blk(i0, i2) @ inv22 @ blk(i2, i1)) / n
        if singular(s00) or singular(s11):
            return bad
        m = np.linalg.solve(s11, s01.T) @ np.linalg.solve(s00, s01)
        vals = np.sort(np.real(np.linalg.eigvals(m)))[::-1]
        return _frame([(*kv, r + 1, float(v), "ok") for r, v in enumerate(vals)], cols_out)

    schema = f"{_key_schema(df, keys)}, rank int, eigenvalue double, status string"
    return _apply(lagged_gram(df, keys, time, cols, 2), keys, fn, schema)


def johansen_without_constant(df: DataFrame, keys: Sequence[str], time: str, cols: Sequence[str],
                              min_rows: int = 14) -> DataFrame:
    """Johansen eigenvalues with one lagged difference and no deterministic term, per series.

    Rows t = 3..N: dy[t] and y[t-1] are regressed, as they are, on dy[t-1]. The
    eigenvalues of inv(S11) S10 inv(S00) S01 are the squared cosines between the
    spaces that the two residuals span, which keeps them within 0 and 1 however
    different the measures' sizes are. Fewer than ``min_rows`` rows give one row
    of rank 0 with status 'short'. ``cols`` must have no nulls. A series is
    solved in one task, so it should be of bounded length, such as days.
    """
    out = [*keys, "rank", "eigenvalue", "status"]

    def basis(x: np.ndarray) -> np.ndarray:
        size = np.linalg.norm(x, axis=0)
        return np.linalg.qr(x / np.where(size > 0, size, 1))[0]

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        kv = _key_values(pdf, keys)
        if len(pdf) < min_rows:
            return _frame([(*kv, 0, None, "short")], out)
        y = pdf.sort_values(time)[list(cols)].to_numpy(float)
        change = np.diff(y, axis=0)
        past = basis(change[:-1])
        rest = [x - past @ (past.T @ x) for x in (change[1:], y[1:-1])]
        cosines = np.linalg.svd(basis(rest[0]).T @ basis(rest[1]), compute_uv=False)
        return _frame([(*kv, r, float(min(c, 1.0) ** 2), "ok") for r, c in enumerate(cosines, 1)], out)

    schema = f"{_key_schema(df, keys)}, rank int, eigenvalue double, status string"
    return df.select(*keys, time, *cols).groupBy(*keys).applyInPandas(fn, schema)


def first_difference(df: DataFrame, keys: Sequence[str], time: str, cols: Sequence[str]
                     ) -> DataFrame:
    """The differenced series (first row of each series dropped)."""
    w = series_window(keys, time)
    out = df.select(*keys, time, *[(F.col(c) - F.lag(c, 1).over(w)).alias(c) for c in cols],
                    F.lag(time, 1).over(w).alias("_prev"))
    return out.where(F.col("_prev").isNotNull()).drop("_prev")
