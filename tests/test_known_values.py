"""Running-total breaks, minimum-norm regressions and sketches on small known cases."""

from datetime import date, timedelta

import numpy as np
import pytest

from tessera.operators.profile import approx_quantiles
from tessera.operators.timeseries import var_fit


def test_constant_series_gets_the_least_norm_solution(spark):
    a = np.random.default_rng(0).normal(20, 5, 40)
    y = np.column_stack([a, np.full(40, 7.0)])
    days = [date(2021, 1, 1) + timedelta(k) for k in range(40)]
    series = spark.createDataFrame([("s", d, float(p), float(q)) for d, (p, q) in zip(days, y)],
                                   "k string, date date, a double, b double")
    expected = np.linalg.lstsq(np.column_stack([np.ones(39), y[:-1]]), y[1:], rcond=None)[0]
    got = {(r.equation, r.regressor): r.coef for r in var_fit(series, ["k"], "date", ["a", "b"]).collect()}
    for e, equation in enumerate("ab"):
        for r, regressor in enumerate(("const", "a", "b")):
            assert got[equation, regressor] == pytest.approx(expected[r, e], abs=1e-6)


def test_group_without_values_keeps_its_row(spark):
    rows = spark.createDataFrame([(1, 2.0), (2, None)], "store int, sales double")
    got = {r.store: r.p50 for r in approx_quantiles(rows, ["store"], "sales", [0.5]).collect()}
    assert got == {1: 2.0, 2: None}
