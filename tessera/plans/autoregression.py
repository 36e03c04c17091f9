"""Autoregression and time-series test jobs over the daily hospital and vaccination feeds.

The input of every job is one series per location: each day of the year that
appears in both cleaned feeds, with ``a`` = new hospital patients and ``b`` =
new persons vaccinated (the largest value when a day repeats). The tests run
for every location at once; see ``tessera.operators.timeseries``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.noise import uniform_jitter
from tessera.operators.columns import fill_nulls, filter_date_range
from tessera.operators.timeseries import (adf_test as adf, first_difference,
                                          granger_test as granger,
                                          johansen_eigenvalues as johansen,
                                          johansen_without_constant,
                                          var_fit as fit_var, var_fit_stationary as fit_stable,
                                          var_forecast as forecast_var,
                                          var_select_order as select_order,
                                          var_summary as summarize_var)
from tessera.operators.windows import forward_fill, series_window
from tessera.plans import health as H
from tessera.session import fresh_path, materialize
from tessera.sources.csv import scan_csv_typed, write_csv

KEY = H.KEY
YEAR = 2021
PAIR = ["a", "b"]
# Held-out rows of the backtest, its order, and the shortest series it scores.
BACKTEST_HOLDOUT = 10
BACKTEST_ORDER = 5
BACKTEST_MIN_ROWS = 17
EXPORT_TRAIN_FRACTION = 0.8


def _in_year(df: DataFrame, year: int) -> DataFrame:
    return df.where(F.col("date").between(F.lit(f"{year}-01-01").cast("date"),
                                          F.lit(f"{year}-12-31").cast("date")))


def pair_series(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """(location_key, date, a, b): days of the year present in both cleaned feeds."""
    hosp = (_in_year(H.clean_hospitalizations(spark, data_dir), year).groupBy(KEY, "date")
            .agg(F.max("new_hospitalized_patients").cast("double").alias("a")))
    vacc = (_in_year(H.clean_vaccinations(spark, data_dir), year).groupBy(KEY, "date")
            .agg(F.max("new_persons_vaccinated").cast("double").alias("b")))
    return hosp.join(vacc, [KEY, "date"], "inner")


def panel_series(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """All 21 measures per location and day of the year, largest value where a day repeats."""
    panel = H.location_panel(spark, data_dir, None, year)
    return panel.groupBy(KEY, "date").agg(
        *[F.max(c).cast("double").alias(c) for c in H.YEAR_PANEL_MEASURES])


def without_nulls(series: DataFrame) -> DataFrame:
    """Running totals carry their last earlier value forward; every null that is left becomes 0."""
    upto = series_window([KEY], "date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return series.select(KEY, "date", *[
        F.coalesce(F.last(c, ignorenulls=True).over(upto) if c.startswith("cumulative_") else F.col(c),
                   F.lit(0.0)).alias(c) for c in H.YEAR_PANEL_MEASURES])


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """ADF unit-root test on the first differences of both series of every location."""
    pair = pair_series(spark, data_dir)
    long = pair.unpivot([KEY, "date"], PAIR, "variable", "value")
    diffs = first_difference(long, [KEY, "variable"], "date", ["value"])
    return adf(diffs, [KEY, "variable"], "date", "value", longest=366)  # a year of days


def granger_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Granger causality both ways between the pair, lags 1 to 4, per location."""
    return granger(pair_series(spark, data_dir), [KEY], "date", PAIR, 4)


def johansen_eigenvalues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Johansen eigenvalues per location (constant, one lagged difference)."""
    return johansen(pair_series(spark, data_dir), [KEY], "date", PAIR)


def hospital_cointegration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Johansen eigenvalues of six hospital measures per location in 2021, without a deterministic term.

    A tiny repeatable jitter gives constant measures an answer too.
    """
    measures = [c for c in H.HOSPITAL_MEASURES if c != "current_hospitalized_patients"]
    days = filter_date_range(H.clean_hospitalizations(spark, data_dir), "date", f"{YEAR}-01-01", f"{YEAR}-12-31")
    series = days.groupBy(KEY, "date").agg(*[F.max(c).cast("double").alias(c) for c in measures])
    series = forward_fill(series, [KEY], "date", [c for c in measures if c.startswith("cumulative")])
    series = uniform_jitter(fill_nulls(series, 0, measures), [KEY, "date"], measures, 1e-5)
    return johansen_without_constant(series, [KEY], "date", measures)


def var_select_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Information criteria of VAR orders 0 to 20 on the differenced pair, per location."""
    diffs = first_difference(pair_series(spark, data_dir), [KEY], "date", PAIR)
    return select_order(diffs, [KEY], "date", PAIR, 20)


def var_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-1 VAR coefficients with intercept per location."""
    return fit_var(pair_series(spark, data_dir), [KEY], "date", PAIR, 1)


def var_fit_stationary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-5 VAR per location, stationary by construction."""
    return fit_stable(pair_series(spark, data_dir), [KEY], "date", PAIR, 5)


def var_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard errors, statistics, residual covariance, likelihood and criteria of the VAR(1)."""
    return summarize_var(pair_series(spark, data_dir), [KEY], "date", PAIR, 1)


def var_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-day recursive forecast of the pair from the VAR(1) fitted on the whole series."""
    return forecast_var(pair_series(spark, data_dir), [KEY], "date", PAIR, 1, 10)


def _positions(df: DataFrame) -> DataFrame:
    return df.withColumns({"_pos": F.row_number().over(series_window([KEY], "date")),
                           "_n": F.count(F.lit(1)).over(Window.partitionBy(KEY))})


def _backtest_parts(spark: SparkSession, data_dir: str):
    pos = materialize(_positions(pair_series(spark, data_dir)), "pair_series")
    ok = pos.where(F.col("_n") >= BACKTEST_MIN_ROWS)
    train = ok.where(F.col("_pos") <= F.col("_n") - BACKTEST_HOLDOUT).drop("_pos", "_n")
    held = (ok.where(F.col("_pos") > F.col("_n") - BACKTEST_HOLDOUT)
            .withColumn("step", (F.col("_pos") - F.col("_n") + BACKTEST_HOLDOUT).cast("int"))
            .unpivot([KEY, "date", "step"], PAIR, "variable", "actual"))
    fc = forecast_var(train, [KEY], "date", PAIR, BACKTEST_ORDER, BACKTEST_HOLDOUT).drop("date")
    dated = fc.join(held.select(KEY, "step", "date").distinct(), [KEY, "step"], "inner")
    short = pos.where(F.col("_n") < BACKTEST_MIN_ROWS).select(KEY).distinct()
    return held, dated, short


def var_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location and variable: RMSE of a 10-day VAR(5) forecast on held-out days."""
    held, dated, short = _backtest_parts(spark, data_dir)
    scored = (held.join(dated, [KEY, "date", "step", "variable"], "inner")
              .groupBy(KEY, "variable")
              .agg(F.sqrt(F.avg(F.pow(F.col("forecast") - F.col("actual"), 2))).alias("rmse"),
                   F.avg("actual").alias("actual_mean"))
              .withColumn("status", F.lit("ok")))
    shorts = short.select(KEY, F.explode(F.array(*[F.lit(v) for v in PAIR])).alias("variable"))
    shorts = shorts.select(KEY, "variable", F.lit(None).cast("double").alias("rmse"),
                           F.lit(None).cast("double").alias("actual_mean"),
                           F.lit("short").alias("status"))
    return scored.unionByName(shorts)


def backtest_actual_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out actuals beside the backtest forecasts per location, day and variable."""
    held, dated, _ = _backtest_parts(spark, data_dir)
    return (held.select(KEY, "date", "variable", "actual")
            .join(dated.select(KEY, "date", "variable", "forecast"), [KEY, "date", "variable"],
                  "full")
            .select(KEY, "date", "variable", "actual", "forecast"))


def forecast_panel_holdout(series: DataFrame) -> DataFrame:
    """Per location: VAR(1) on the first 80% of the 21-measure panel, forecast over the rest."""
    pos = _positions(without_nulls(series)).withColumn(
        "_train", F.floor(F.col("_n") * F.lit(EXPORT_TRAIN_FRACTION)).cast("int"))
    train = (pos.where(F.col("_pos") <= F.col("_train"))
             .withColumn("_steps", F.col("_n") - F.col("_train")))
    held = (pos.where(F.col("_pos") > F.col("_train"))
            .select(KEY, (F.col("_pos") - F.col("_train")).cast("int").alias("step"), "date"))
    fc = forecast_var(train.drop("_pos", "_n", "_train"), [KEY], "date", H.YEAR_PANEL_MEASURES,
                      1, "_steps", min_rows=1).drop("date")
    return fc.join(held, [KEY, "step"], "inner").select(KEY, "step", "date", "variable",
                                                       "forecast")


def var_forecast_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel holdout forecast written as headed CSV (long rows) and read back."""
    fc = forecast_panel_holdout(materialize(panel_series(spark, data_dir), "panel_series"))
    uri = fresh_path(spark, "var_forecast_csv")
    write_csv(fc, uri)
    return scan_csv_typed(spark, uri, fc.schema)


def var_forecast_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the panel holdout forecast per location and measure, beside the mean actual.

    Only days on which the feeds report the measure are scored.
    """
    series = materialize(panel_series(spark, data_dir), "panel_series")
    actual = series.unpivot([KEY, "date"], H.YEAR_PANEL_MEASURES, "variable", "actual")
    scored = F.col("actual").isNotNull()
    return (forecast_panel_holdout(series).join(actual, [KEY, "date", "variable"], "left")
            .groupBy(KEY, "variable").agg(
                F.count("actual").alias("n"),
                F.sqrt(F.avg(F.when(scored, F.pow(F.col("forecast") - F.col("actual"), 2)))).alias("rmse"),
                F.avg("actual").alias("actual_mean")))
