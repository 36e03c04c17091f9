"""Per-series regressions checked against NumPy least squares on the raw design."""

import datetime as dt
import math

import numpy as np
import pytest

from tessera.operators.timeseries import (adf_maxlag, adf_test, granger_test,
                                          johansen_eigenvalues, var_fit, var_forecast,
                                          var_fit_stationary, var_select_order, var_summary)


def _simulate(seed, n, coef=((0.5, 0.1), (0.2, 0.3)), c=(1.0, 2.0)):
    rng = np.random.default_rng(seed)
    y = np.zeros((n, 2))
    a = np.array(coef)
    for t in range(1, n):
        y[t] = np.array(c) + a @ y[t - 1] + rng.normal(size=2)
    return y


@pytest.fixture(scope="module")
def panel(spark):
    series = {"s1": _simulate(1, 120), "s2": _simulate(2, 60), "s3": _simulate(3, 200)}
    rows = []
    for key, y in series.items():
        for t, (a, b) in enumerate(y):
            rows.append((key, dt.date(2021, 1, 1) + dt.timedelta(days=t), float(a), float(b)))
    return series, spark.createDataFrame(rows, "key string, date date, a double, b double")


def _lagmat(y, p):
    n = len(y)
    x = [np.ones(n - p)] + [y[p - lag:n - lag, v] for lag in range(1, p + 1)
                            for v in range(y.shape[1])]
    return np.column_stack(x), y[p:]


def test_var_fit_matches_lstsq(panel):
    series, df = panel
    for p in (1, 3):
        got = {(r["key"], r["equation"], r["regressor"], r["lag"]): r["coef"]
               for r in var_fit(df, ["key"], "date", ["a", "b"], p).collect()}
        for key, y in series.items():
            x, target = _lagmat(y, p)
            beta = np.linalg.lstsq(x, target, rcond=None)[0]
            for e, name in enumerate("ab"):
                assert got[(key, name, "const", 0)] == pytest.approx(beta[0, e], abs=1e-7)
                for lag in range(1, p + 1):
                    for v, reg in enumerate("ab"):
                        assert got[(key, name, reg, lag)] == pytest.approx(
                            beta[1 + (lag - 1) * 2 + v, e], abs=1e-7)


def test_var_forecast_recursion(panel):
    series, df = panel
    got = {(r["key"], r["step"], r["variable"]): r["forecast"]
           for r in var_forecast(df, ["key"], "date", ["a", "b"], 1, 5).collect()}
    for key, y in series.items():
        x, target = _lagmat(y, 1)
        beta = np.linalg.lstsq(x, target, rcond=None)[0]
        cur = y[-1]
        for h in range(1, 6):
            cur = beta[0] + beta[1:].T @ cur
            assert got[(key, h, "a")] == pytest.approx(cur[0], rel=1e-8)
            assert got[(key, h, "b")] == pytest.approx(cur[1], rel=1e-8)


def _rss(x, y):
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    r = y - x @ beta
    return float(r @ r)


def test_granger_matches_lstsq(panel):
    series, df = panel
    rows = granger_test(df, ["key"], "date", ["a", "b"], 4).collect()
    got = {(r["key"], r["cause"], r["effect"], r["lag"]): r for r in rows}
    for key, y in series.items():
        n_all = len(y)
        for cause, effect in ((0, 1), (1, 0)):
            for lag in range(1, 5):
                n = n_all - lag
                own = [y[lag - j:n_all - j, effect] for j in range(1, lag + 1)]
                other = [y[lag - j:n_all - j, cause] for j in range(1, lag + 1)]
                target = y[lag:, effect]
                xr = np.column_stack([np.ones(n)] + own)
                xu = np.column_stack([np.ones(n)] + own + other)
                rr, ru = _rss(xr, target), _rss(xu, target)
                f = ((rr - ru) / lag) / (ru / (n - 2 * lag - 1))
                r = got[(key, "ab"[cause], "ab"[effect], lag)]
                assert r["status"] == "ok"
                assert r["f_stat"] == pytest.approx(f, rel=1e-6)
                assert r["lr_stat"] == pytest.approx(n * math.log(rr / ru), rel=1e-6)
                assert 0.0 <= r["f_p"] <= 1.0 and 0.0 <= r["chi2_p"] <= 1.0


def _adf_direct(x):
    m = len(x)
    maxlag = adf_maxlag(m)
    dx = np.diff(x)

    def design(p, start):
        rows = range(start, len(dx))
        xs = np.array([[1.0, x[t]] + [dx[t - i] for i in range(1, p + 1)] for t in rows])
        return xs, np.array([dx[t] for t in rows])

    best, best_aic = 0, float("inf")
    for p in range(maxlag + 1):
        xs, ys = design(p, maxlag)
        ssr = _rss(xs, ys)
        aic = len(ys) * math.log(ssr / len(ys)) + 2 * (p + 2)
        if aic < best_aic:
            best, best_aic = p, aic
    xs, ys = design(best, best)
    beta = np.linalg.lstsq(xs, ys, rcond=None)[0]
    resid = ys - xs @ beta
    sigma2 = resid @ resid / (len(ys) - xs.shape[1])
    se = math.sqrt(sigma2 * np.linalg.inv(xs.T @ xs)[1, 1])
    return beta[1] / se, best, len(ys)


def test_adf_matches_direct_regression(spark):
    rng = np.random.default_rng(7)
    walk = np.cumsum(rng.normal(size=150))
    noise = rng.normal(size=150)
    rows = [(k, dt.date(2021, 1, 1) + dt.timedelta(days=t), float(v))
            for k, s in (("walk", walk), ("noise", noise)) for t, v in enumerate(s)]
    df = spark.createDataFrame(rows, "key string, date date, x double")
    got = {r["key"]: r for r in adf_test(df, ["key"], "date", "x").collect()}
    for key, s in (("walk", walk), ("noise", noise)):
        stat, lag, nobs = _adf_direct(s)
        assert got[key]["used_lag"] == lag and got[key]["n_obs"] == nobs
        assert got[key]["adf_stat"] == pytest.approx(stat, rel=1e-6)
    assert got["noise"]["p_value"] < 0.01 < got["walk"]["p_value"]


def test_johansen_matches_residual_moments(panel):
    series, df = panel
    got = {}
    for r in johansen_eigenvalues(df, ["key"], "date", ["a", "b"]).collect():
        got.setdefault(r["key"], []).append((r["rank"], r["eigenvalue"]))
    for key, y in series.items():
        dy = np.diff(y, axis=0)
        z0, z1, z2 = dy[1:], y[1:-1], dy[:-1]
        z0, z1, z2 = (z - z.mean(axis=0) for z in (z0, z1, z2))

        def resid(z):
            return z - z2 @ np.linalg.lstsq(z2, z, rcond=None)[0]

        r0, r1 = resid(z0), resid(z1)
        n = len(r0)
        s00, s11, s01 = r0.T @ r0 / n, r1.T @ r1 / n, r0.T @ r1 / n
        m = np.linalg.inv(s11) @ s01.T @ np.linalg.inv(s00) @ s01
        exp = sorted(np.real(np.linalg.eigvals(m)), reverse=True)
        vals = [v for _, v in sorted(got[key])]
        assert vals == pytest.approx(exp, abs=1e-8)


def test_select_order_picks_true_order(spark):
    rng = np.random.default_rng(11)
    n = 400
    y = np.zeros((n, 2))
    a1, a2 = np.array([[0.5, 0.0], [0.1, 0.4]]), np.array([[-0.3, 0.0], [0.0, -0.2]])
    for t in range(2, n):
        y[t] = a1 @ y[t - 1] + a2 @ y[t - 2] + rng.normal(size=2)
    rows = [("k", dt.date(2020, 1, 1) + dt.timedelta(days=t), float(a), float(b))
            for t, (a, b) in enumerate(y)]
    df = spark.createDataFrame(rows, "key string, date date, a double, b double")
    out = {r["p"]: r for r in var_select_order(df, ["key"], "date", ["a", "b"], 8).collect()}
    assert [p for p, r in out.items() if r["best_bic"]] == [2]
    x, target = _lagmat(y, 2)
    x, target = x[6:], target[6:]
    beta = np.linalg.lstsq(x, target, rcond=None)[0]
    resid = target - x @ beta
    ld = math.log(np.linalg.det(resid.T @ resid / len(target)))
    assert out[2]["aic"] == pytest.approx(ld + 2 * (2 * 4 + 2) / len(target), rel=1e-8)


def test_degenerate_series_do_not_fail(spark):
    rows = [("zero", dt.date(2021, 1, 1) + dt.timedelta(days=t), 0.0, float(t % 7))
            for t in range(40)]
    rows += [("dup", dt.date(2021, 1, 1) + dt.timedelta(days=t), float(t % 5), float(t % 5))
             for t in range(40)]
    rows += [("tiny", dt.date(2021, 1, 1) + dt.timedelta(days=t), 1.0, 2.0) for t in range(3)]
    rows += [("two", dt.date(2021, 1, 1) + dt.timedelta(days=t), 1.0, 2.0) for t in range(2)]
    df = spark.createDataFrame(rows, "key string, date date, a double, b double")
    g = {(r["key"], r["cause"], r["effect"], r["lag"]): r["status"]
         for r in granger_test(df, ["key"], "date", ["a", "b"], 4).collect()}
    assert g[("zero", "b", "a", 1)] == "degenerate" and g[("tiny", "a", "b", 1)] == "degenerate"
    j = {r["key"]: r["status"] for r in johansen_eigenvalues(df, ["key"], "date", ["a", "b"])
         .collect()}
    assert j["zero"] == "degenerate" and j["tiny"] == "degenerate"
    fits = var_fit(df, ["key"], "date", ["a", "b"], 1).collect()
    assert {r["key"] for r in fits} == {"zero", "dup", "tiny"}
    assert all(math.isfinite(r["coef"]) for r in fits)


def test_backtest_job_matches_direct_computation(spark, smallest):
    from tessera.plans import autoregression as A
    pair = A.pair_series(spark, smallest).toPandas().sort_values(["location_key", "date"])
    got = {(r["location_key"], r["variable"]): r for r in A.var_backtest(spark, smallest).collect()}
    for key, g in pair.groupby("location_key"):
        y = g[["a", "b"]].to_numpy(dtype=float)
        if len(y) < A.BACKTEST_MIN_ROWS:
            assert got[(key, "a")]["status"] == "short" and got[(key, "a")]["rmse"] is None
            continue
        train, held = y[:-10], y[-10:]
        x, target = _lagmat(train, 5)
        beta = np.linalg.lstsq(x, target, rcond=None)[0]
        hist = list(train[-5:])
        path = []
        for _ in range(10):
            z = np.concatenate([[1.0]] + [hist[-lag] for lag in range(1, 6)])
            nxt = z @ beta
            path.append(nxt)
            hist.append(nxt)
        path = np.array(path)
        for v, name in enumerate("ab"):
            rmse = math.sqrt(np.mean((path[:, v] - held[:, v]) ** 2))
            row = got[(key, name)]
            assert row["status"] == "ok"
            assert row["rmse"] == pytest.approx(rmse, rel=1e-6, abs=1e-6)
            assert row["actual_mean"] == pytest.approx(held[:, v].mean(), rel=1e-9)


def test_stationary_fit_is_stable_for_every_series(spark, panel):
    """Invented series: well behaved ones, an explosive one, a random walk, and constant measures."""
    series, df = panel
    rng = np.random.default_rng(4)
    odd = {"explosive": np.outer(1.1 ** np.arange(90), [1.0, 2.0]), "walk": rng.normal(size=(90, 2)).cumsum(axis=0),
           "flat": np.full((30, 2), 3.0), "half": np.column_stack([np.full(30, 3.0), rng.normal(size=30)])}
    more = [(key, dt.date(2021, 1, 1) + dt.timedelta(days=t), *map(float, y)) for key, part in odd.items()
            for t, y in enumerate(part)]
    rows = var_fit_stationary(df.union(spark.createDataFrame(more, df.schema)), ["key"], "date", ["a", "b"], 2).collect()
    assert {r["key"] for r in rows} == {*series, *odd}
    for key in (*series, *odd):
        a = np.zeros((2, 2, 2))
        for r in rows:
            if r["key"] == key and r["lag"]:
                a[r["lag"] - 1, "ab".index(r["equation"]), "ab".index(r["regressor"])] = r["coef"]
        companion = np.block([[a[0], a[1]], [np.eye(2), np.zeros((2, 2))]])
        assert np.abs(np.linalg.eigvals(companion)).max() < 1
    # Close to the process that made the longest series: 0.5, 0.1 / 0.2, 0.3 at the first lag.
    first = {(r["equation"], r["regressor"]): r["coef"] for r in rows if r["key"] == "s3" and r["lag"] == 1}
    assert [first["a", "a"], first["b", "b"]] == pytest.approx([0.5, 0.3], abs=0.25)


def test_summary_has_the_textbook_standard_errors(panel):
    series, df = panel
    got = {(r["key"], r["equation"], r["regressor"]): r for r in var_summary(df, ["key"], "date", ["a", "b"], 1).collect()}
    for key, y in series.items():
        x, target = _lagmat(y, 1)
        beta, resid, *_ = np.linalg.lstsq(x, target, rcond=None)
        inverse = np.linalg.inv(x.T @ x)
        for e, name in enumerate("ab"):
            for row, regressor in enumerate(("const", "a", "b")):
                error = math.sqrt(resid[e] / (len(x) - 3) * inverse[row, row])
                assert got[key, name, regressor]["stderr"] == pytest.approx(error, rel=1e-6)
