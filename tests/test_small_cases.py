"""Known answers on one hand-written series and a few single values."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tessera.functions.dates import calendar_features, month_year_to_date, parse_date
from tessera.operators.calendar import fill_calendar
from tessera.operators.linalg import mackinnon_pvalue
from tessera.operators.profile import boxplot_stats, describe
from tessera.operators.splits import split_fraction
from tessera.operators.windows import (difference, ewm_features, forward_fill,
                                       rolling_mean_features)

SERIES = [10.0, 20.0, None, 40.0, 50.0, None, None]


@pytest.fixture(scope="module")
def series(spark):
    rows = [("k", dt.date(2021, 1, 1) + dt.timedelta(days=i), v) for i, v in enumerate(SERIES)]
    return spark.createDataFrame(rows, "key string, date date, y double")


def _col(df, name):
    return [r[name] for r in df.orderBy("date").collect()]


def _close(got, exp):
    assert len(got) == len(exp)
    for g, e in zip(got, exp):
        if e is None:
            assert g is None
        else:
            assert g == pytest.approx(e, abs=1e-6)


def test_forward_fill(series):
    _close(_col(forward_fill(series, ["key"], "date", ["y"]), "y"),
           [10, 20, 20, 40, 50, 50, 50])


def test_difference(series):
    _close(_col(difference(series, ["key"], "date", ["y"]), "y_diff"),
           [10, None, None, 10, None, None])


@pytest.mark.parametrize("window,expected", [
    (3, [None, None, 13.333333, 16.666667, 30, 43.333333, 46.666667]),
    (4, [None, None, 12.5, 15, 22, 38, 45]),
])
def test_triangular_rolling_mean(series, window, expected):
    out = rolling_mean_features(series, ["key"], "date", "y", [window], shift=1, min_periods=2)
    _close(_col(out, f"y_roll_mean_{window}"), expected)


def test_ewm(series):
    out = ewm_features(series, ["key"], "date", "y", [0.5], [1])
    _close(_col(out, "y_ewm_alpha_05_lag_1"),
           [None, 10, 16.666667, 16.666667, 33.636364, 43.333333, 43.333333])


def test_quartiles_and_deviation(series):
    long = series.select(F.lit("y").alias("variable"), F.col("y").alias("value"))
    box = boxplot_stats(long).first()
    assert (box["q1"], box["median"], box["q3"]) == (17.5, 30.0, 42.5)
    assert box["n_outliers"] == 0 and box["lower_whisker"] == 10 and box["upper_whisker"] == 50
    d = describe(series, ["y"]).first()
    assert d["n"] == 4 and d["stddev"] == pytest.approx(18.257419, abs=1e-6)


def test_calendar(spark):
    days = spark.createDataFrame([(dt.date(2020, 2, 29),), (dt.date(2021, 1, 1),),
                                  (dt.date(2021, 1, 4),)], "date date")
    got = {r["date"]: (r["day_of_year"], r["week_of_year"], r["day_of_week"], r["is_wknd"],
                       r["is_month_start"], r["is_month_end"])
           for r in calendar_features(days).collect()}
    assert got[dt.date(2020, 2, 29)] == (60, 9, 5, 1, 0, 1)
    assert got[dt.date(2021, 1, 1)] == (1, 53, 4, 1, 1, 0)
    assert got[dt.date(2021, 1, 4)] == (4, 1, 0, 0, 0, 0)


def test_split_fraction(spark):
    rows = [("k", dt.date(2021, 1, 1) + dt.timedelta(days=i)) for i in range(365)]
    df = split_fraction(spark.createDataFrame(rows, "key string, date date"), ["key"], "date")
    counts = {r["split"]: r["count"] for r in df.groupBy("split").count().collect()}
    assert counts == {"train": 292, "test": 73}


def test_adf_pvalues():
    assert mackinnon_pvalue(-3.43) == pytest.approx(0.01, abs=0.002)
    assert mackinnon_pvalue(-2.86) == pytest.approx(0.05, abs=0.003)
    assert mackinnon_pvalue(-2.57) == pytest.approx(0.10, abs=0.005)


def test_parse_date(spark):
    df = spark.createDataFrame([("27-06-2021",), ("2021-06-27",), ("x",), ("31-02-2021",),
                                ("7-6-2021",), ("",)], "t string")
    got = [r[0] for r in df.select(parse_date("t", ["dd-MM-yyyy", "yyyy-MM-dd"])).collect()]
    assert got == [dt.date(2021, 6, 27), dt.date(2021, 6, 27), None, None, None, None]
    with pytest.raises(ValueError):
        parse_date("t", "dd-mm-yyyy")


def test_month_year_to_date(spark):
    df = spark.createDataFrame([(1, 2003), (12, 2020), (13, 2020), (None, 2020), (5, None)],
                               "m int, y int")
    got = [r[0] for r in df.select(month_year_to_date("m", "y")).collect()]
    assert got == [dt.date(2003, 1, 1), dt.date(2020, 12, 1), None, None, None]


def test_fill_calendar_repeats_and_gaps(spark):
    rows = [(dt.date(2021, 1, 1), 1, 1, 5.0), (dt.date(2021, 1, 1), 1, 1, 5.0),
            (dt.date(2021, 1, 1), 1, 1, 7.0), (dt.date(2021, 1, 4), 1, 1, None),
            (dt.date(2021, 1, 2), 2, 1, 3.0)]
    df = spark.createDataFrame(rows, "date date, store long, item long, sales double")
    got = sorted(tuple(r) for r in fill_calendar(df, ["store", "item"], "date", "sales").collect())
    assert got == sorted([
        (dt.date(2021, 1, 1), 1, 1, 7.0, False), (dt.date(2021, 1, 2), 1, 1, 0.0, True),
        (dt.date(2021, 1, 3), 1, 1, 0.0, True), (dt.date(2021, 1, 4), 1, 1, None, False),
        (dt.date(2021, 1, 2), 2, 1, 3.0, False)])


def test_calendar_deals_rows_out_by_series_once(spark, capsys):
    df = spark.createDataFrame([(dt.date(2021, 1, 1), 1, 1, 5.0)], "date date, store long, item long, sales double")
    fill_calendar(df, ["store", "item"], "date", "sales").explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    fill_calendar(df, ["store", "item"], "date", "sales", extra=df.select("store", "item", "date")).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 2 and plan.index("Union") < plan.index("Exchange")


def test_ewm_small_alpha_matches_adjusted_definition(spark):
    import numpy as np
    import pandas as pd
    rng = np.random.default_rng(5)
    values = rng.normal(50, 10, size=2500)
    values[rng.random(2500) < 0.1] = np.nan
    values[1000:1900] = np.nan  # a gap longer than one block
    rows = [("k", dt.date(2015, 1, 1) + dt.timedelta(days=i),
             None if np.isnan(v) else float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "key string, date date, y double")
    alphas, lags = [0.05, 0.2, 0.99], [0, 3]
    out = ewm_features(df, ["key"], "date", "y", alphas, lags).orderBy("date").toPandas()
    for a in alphas:
        for lag in lags:
            exp = pd.Series(values).shift(lag).ewm(alpha=a, adjust=True, ignore_na=False).mean()
            got = out[f"y_ewm_alpha_{str(a).replace('.', '')}_lag_{lag}"].astype(float)
            assert np.array_equal(np.isnan(exp.to_numpy()), np.isnan(got.to_numpy()))
            assert np.nanmax(np.abs(exp.to_numpy() - got.to_numpy())) < 1e-9


def test_clean_feed_and_build_panel(spark):
    from tessera.operators.feeds import build_panel, clean_feed
    # Made-up feed rows: an empty row, a bad day, a running total with gaps.
    feed = spark.createDataFrame([
        ("2021-01-01", "A", 1, 10), ("2021-01-02", "A", None, None), ("2021-01-03", "A", 2, None),
        ("bad", "A", 5, 99), ("2021-01-04", "A", None, 30), ("2021-01-02", "B", 7, None)],
        "date string, loc string, new int, total int")
    cleaned = clean_feed(feed, ["loc"], "date", "yyyy-MM-dd", ["new", "total"], totals=["total"])
    got = sorted((tuple(r) for r in cleaned.collect()), key=str)
    assert got == sorted([(dt.date(2021, 1, 1), "A", 1, 10), (dt.date(2021, 1, 3), "A", 2, 10),
                          (None, "A", 5, 99), (dt.date(2021, 1, 4), "A", 0, 30),
                          (dt.date(2021, 1, 2), "B", 7, 0)], key=str)
    other = spark.createDataFrame([(dt.date(2021, 1, 3), "A", 1.5), (dt.date(2021, 1, 2), "B", 2.5)],
                                  "date date, loc string, x double")
    panel = build_panel([cleaned, other], ["loc"], "date", "2021-01-03", "2021-01-31")
    assert [tuple(r) for r in panel.collect()] == [(dt.date(2021, 1, 3), "A", 2, 10, 1.5)]


def test_ewm_sorts_each_series_once(spark, capsys):
    df = spark.createDataFrame([("A", 1, 2.0)], "key string, t int, y double")
    ewm_features(df, ["key"], "t", "y").explain()
    assert capsys.readouterr().out.count("Sort [") == 1
