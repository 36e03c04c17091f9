"""Store-item demand jobs: profiles, deduplication, calendars, features, splits, baselines.

A series is one (store, item). Modelling features are positional (lags count
rows), so they run on the gap-free panel: ``fill_calendar`` over the history
plus the future rows to forecast. The panel deals both tables out by series
once; every feature window then reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import calendar_features as add_calendar
from tessera.functions.noise import gaussian_noise
from tessera.operators.calendar import fill_calendar
from tessera.operators.encoding import one_hot
from tessera.operators.metrics import forecast_scores
from tessera.operators.profile import (approx_quantiles, describe_percentiles, group_distinct_counts,
                                       group_stats, monthly_stats, quantile_table)
from tessera.operators.ranks import running_total_before
from tessera.operators.sets import union_by_name
from tessera.operators.splits import (series_tail as tail_rows, sort_panel,
                                      split_by_date as date_split, split_by_label as label_split,
                                      split_fraction as frac_split, split_last_n as last_n_split)
from tessera.operators.windows import (EWM_ALPHAS, EWM_LAGS, ROLLING_WINDOWS, SALES_LAGS,
                                       alpha_label, difference, ewm_features, lag_features,
                                       rolling_mean_features, series_window)
from tessera.session import fresh_path, materialize, work_root
from tessera.sources.csv import scan_csv_typed, write_csv
from tessera.sources.publish import publish, read_published
from tessera.sources.tables import read_table

KEYS = ["store", "item"]
TIME = "date"
TARGET = "sales"
# Training ends and validation starts here; validation runs to VALID_END (exclusive).
VALID_START = "2023-01-01"
VALID_END = "2023-04-01"
# Offset of the seasonal-naive baseline: the same weekday one year back.
NAIVE_LAG = 364


#: Session setting: the folder whose deduplicated history replaces the raw one for later jobs.
PUBLISHED = "spark.tessera.publishedRoot"
DEDUPED = "demand_history_dedup"


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The demand history: the published one if the session names its folder, else the raw table."""
    root = spark.conf.get(PUBLISHED, None)
    if root:
        return read_published(spark, f"{root.rstrip('/')}/{DEDUPED}")
    return read_table(spark, data_dir, "demand_history")


def future(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "demand_future")


def calendar_panel(hist: DataFrame) -> DataFrame:
    """Gap-free history: one row per series-day, missing days zero-filled and flagged."""
    return fill_calendar(hist, KEYS, TIME, TARGET)


def model_panel(hist: DataFrame, fut: DataFrame, keep_id: bool = False) -> DataFrame:
    """Gap-free history plus the future rows (target null), in one series partitioning.

    With ``keep_id`` the future rows' ``id`` is kept (null on history rows).
    """
    extra = fut.select("id", TIME, *KEYS) if keep_id else fut.select(TIME, *KEYS)
    return fill_calendar(hist, KEYS, TIME, TARGET, extra=extra).drop("filled")


def ordered_demand_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """History and future rows in one global order of store, item and day, numbered from 1, as CSV files.

    The files, read in name order, follow ``position``. Where a day is in both
    tables, history comes first, then the smaller id.
    """
    panel = model_panel(history(spark, data_dir), future(spark, data_dir), keep_id=True)
    # Numbered in the series' own partitioning, so that the rows are dealt out once more only, for the files.
    within = Window.partitionBy(*KEYS).orderBy(TIME, F.col("id").isNotNull(), "id")
    numbered = materialize(panel.select(F.row_number().over(within).alias("_within"), "id", *KEYS, TIME, TARGET),
                           "demand-numbered")
    sizes = numbered.groupBy(*KEYS).agg(F.count("*").alias("n_rows"))
    # Written, so that the join knows its size: a short list of series goes to the rows, not the rows to it.
    starts = materialize(running_total_before(sizes, KEYS, F.col("n_rows"), "start").select(
        *[F.col(k).alias(f"_{k}") for k in KEYS], "start"), "series-starts")
    same_series = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in KEYS]
    ranked = numbered.join(starts, same_series).select(
        (F.col("start") + F.col("_within")).alias("position"), "id", *KEYS, TIME, TARGET)
    uri = fresh_path(spark, "ordered_demand_csv")
    write_csv(sort_panel(ranked, [], "position"), uri)
    return scan_csv_typed(spark, uri, ranked.schema)


# ---------------------------------------------------------------- profiles

def sales_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and eight exact percentiles of units sold."""
    return describe_percentiles(history(spark, data_dir), TARGET)


def demand_quantile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles 0 to 100% of every numeric demand column, one row per column."""
    return quantile_table(history(spark, data_dir), ["store", "item", "sales"])


def demand_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct stores, items, store-item series and days of the history."""
    return history(spark, data_dir).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("store").alias("n_stores"),
        F.count_distinct("item").alias("n_items"),
        F.count_distinct("store", "item").alias("n_series"),
        F.count_distinct(TIME).alias("n_days"))


def items_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct items each store has rows for."""
    return group_distinct_counts(history(spark, data_dir), ["store"], "item", "n_items")


def store_item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, mean, median and sample deviation of units sold per series."""
    return group_stats(history(spark, data_dir), KEYS, TARGET)


def store_item_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and month of the year (years pooled): sum, mean, median, deviation."""
    return monthly_stats(history(spark, data_dir), KEYS, TIME, TARGET).select(
        *KEYS, F.col("month").cast("int"), "sales_sum", "sales_mean", "sales_median", "sales_std")


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, sketch-based median, 90th and 99th percentile (rank error <= 0.01%)."""
    return approx_quantiles(history(spark, data_dir), ["store"], TARGET, [0.5, 0.9, 0.99])


def approx_items_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, a HyperLogLog++ estimate of distinct items (1% standard error)."""
    return group_distinct_counts(history(spark, data_dir), ["store"], "item", "approx_items",
                                 approx=True, rsd=0.01)


# ---------------------------------------------------------------- cleaning and calendars

def demand_dedupe(spark: SparkSession, data_dir: str, publish_root: str | None = None
                  ) -> DataFrame:
    """Publishes the history with exact repeats removed, as the table later jobs read.

    They do so once the session's ``PUBLISHED`` setting names ``publish_root``.

    Null sales compare equal. Partial aggregation removes copies before the
    shuffle, so a hot group of copies never reaches one task whole.
    """
    root = (publish_root or f"{work_root(spark)}/tessera/published").rstrip("/")
    raw = read_table(spark, data_dir, "demand_history")
    return spark.read.parquet(publish(raw.dropDuplicates(), f"{root}/{DEDUPED}"))


def demand_calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series on a gap-free daily calendar; missing days are 0 and flagged."""
    return calendar_panel(history(spark, data_dir))


def _distinct_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return (history(spark, data_dir).select(TIME)
            .unionByName(future(spark, data_dir).select(TIME)).distinct())


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar attributes of every day in the history or the future rows."""
    return add_calendar(_distinct_days(spark, data_dir), TIME)


def calendar_indicators(df: DataFrame, time: str = TIME) -> DataFrame:
    """Adds the 19 indicators of the demand model: weekday 0-6 and month 1-12."""
    return one_hot(df.withColumns({"day_of_week": F.weekday(time), "month": F.month(time)}),
                   ["day_of_week", "month"],
                   levels={"day_of_week": range(7), "month": range(1, 13)})


def calendar_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday and month indicator columns of every demand day."""
    return calendar_indicators(_distinct_days(spark, data_dir))


# ---------------------------------------------------------------- features

def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_panel(history(spark, data_dir), future(spark, data_dir))


def sales_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold 91 to 728 rows back in the same series, ten seasonal lags."""
    out = lag_features(_panel(spark, data_dir), KEYS, TIME, TARGET, SALES_LAGS)
    return out.select(*KEYS, TIME, TARGET, *[f"{TARGET}_lag_{L}" for L in SALES_LAGS])


def sales_rolling_mean_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangular-weighted trailing means over 365, 546 and 730 rows, shifted one row."""
    out = rolling_mean_features(_panel(spark, data_dir), KEYS, TIME, TARGET, ROLLING_WINDOWS,
                                shift=1, min_periods=10)
    return out.select(*KEYS, TIME, *[f"{TARGET}_roll_mean_{M}" for M in ROLLING_WINDOWS])


def ewm_feature_names(target: str = TARGET) -> list[str]:
    return [f"{target}_ewm_alpha_{alpha_label(a)}_lag_{L}" for a in EWM_ALPHAS for L in EWM_LAGS]


def sales_ewm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially weighted means of lagged units sold: six alphas by nine lags."""
    out = ewm_features(_panel(spark, data_dir), KEYS, TIME, TARGET, EWM_ALPHAS, EWM_LAGS)
    return out.select(*KEYS, TIME, *ewm_feature_names())


def sales_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-to-day change of units sold on the gap-free calendar, first day dropped."""
    out = difference(demand_calendar_fill(spark, data_dir), KEYS, TIME, [TARGET])
    return out.select(*KEYS, TIME, F.col(f"{TARGET}_diff").alias("sales_diff"))


def feature_noise(spark: SparkSession, data_dir: str, scale: float = 1.6, seed: int = 42
                  ) -> DataFrame:
    """Lag and rolling-mean features with independent seeded normal noise per cell.

    The noise is a pure function of (seed, feature, series, day), so retries
    and repartitions reproduce it exactly.
    """
    panel = _panel(spark, data_dir)
    feats = rolling_mean_features(lag_features(panel, KEYS, TIME, TARGET, SALES_LAGS),
                                  KEYS, TIME, TARGET, ROLLING_WINDOWS)
    cols = [f"{TARGET}_lag_{L}" for L in SALES_LAGS] + [f"{TARGET}_roll_mean_{M}"
                                                       for M in ROLLING_WINDOWS]
    return gaussian_noise(feats, [*KEYS, TIME], cols, scale, seed).select(*KEYS, TIME, *cols)


# ---------------------------------------------------------------- splits

def split_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free rows before 2023 train; the first quarter of 2023 validates."""
    return date_split(demand_calendar_fill(spark, data_dir), TIME, VALID_START, VALID_END).select(
        *KEYS, TIME, TARGET, "split")


def split_last_n(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The last ``n`` rows of every series test; the rest train."""
    return last_n_split(demand_calendar_fill(spark, data_dir), KEYS, TIME, n).select(
        *KEYS, TIME, TARGET, "split")


def split_fraction(spark: SparkSession, data_dir: str, frac: float = 0.8) -> DataFrame:
    """The first ``floor(frac * n)`` rows of every series train; the rest test."""
    return frac_split(demand_calendar_fill(spark, data_dir), KEYS, TIME, frac).select(
        *KEYS, TIME, TARGET, "split")


def union_history_future(spark: SparkSession, data_dir: str) -> DataFrame:
    """History (id null) and future rows (sales null) stacked by column name."""
    return union_by_name([history(spark, data_dir), future(spark, data_dir)]).select(
        "id", *KEYS, TIME, TARGET)


def split_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a target train; rows without one are forecast."""
    return label_split(union_history_future(spark, data_dir), TARGET)


def series_tail(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Each series' five latest days, ranked 1 for the latest."""
    return tail_rows(demand_calendar_fill(spark, data_dir), KEYS, TIME, n).select(
        *KEYS, TIME, TARGET, "rank")


# ---------------------------------------------------------------- seasonal-naive baseline

def _naive_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = _panel(spark, data_dir)
    w = series_window(KEYS, TIME)
    lagged = panel.withColumn("pred", F.lag(TARGET, NAIVE_LAG).over(w))
    valid = (F.col(TIME) >= F.lit(VALID_START).cast("date")) & (
        F.col(TIME) < F.lit(VALID_END).cast("date"))
    return lagged.where(valid).select(*KEYS, TIME, F.col(TARGET).alias("actual"), "pred")


def naive_forecast_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE and SMAPE per series of the same-weekday-last-year forecast."""
    return forecast_scores(_naive_rows(spark, data_dir), "actual", "pred", KEYS)


def naive_forecast_score_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seasonal-naive scores over all series pooled, with the mean actual."""
    return forecast_scores(_naive_rows(spark, data_dir), "actual", "pred",
                           with_actual_mean=True)


# ---------------------------------------------------------------- the same results in SQL

_PCT = [0.10, 0.30, 0.50, 0.70, 0.80, 0.90, 0.95, 0.99]
SALES_PERCENTILES_SQL = f"""
SELECT count(sales) AS n, avg(sales) AS mean, stddev_samp(sales) AS stddev,
  min(sales) AS min_value,
  {', '.join(f'quantile_cont(sales, {p}) AS p{round(p * 100):02d}' for p in _PCT)},
  max(sales) AS max_value
FROM demand_history
"""

_Q = [0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99, 1.0]
DEMAND_QUANTILE_TABLE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, " + ", ".join(
        f"quantile_cont({c}::DOUBLE, {p}) AS q{('100' if p == 1 else f'{round(p * 100):02d}')}"
        for p in _Q) + " FROM demand_history" for c in ("store", "item", "sales"))

DEMAND_DISTINCT_COUNTS_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT store) AS n_stores, count(DISTINCT item) AS n_items,
  (SELECT count(*) FROM (SELECT DISTINCT store, item FROM demand_history
                          WHERE store IS NOT NULL AND item IS NOT NULL)) AS n_series,
  count(DISTINCT date) AS n_days
FROM demand_history
"""

ITEMS_PER_STORE_SQL = """
SELECT store, count(DISTINCT item) AS n_items FROM demand_history GROUP BY store
"""

STORE_ITEM_STATS_SQL = """
SELECT store, item, sum(sales) AS sales_sum, avg(sales) AS sales_mean,
  quantile_cont(sales, 0.5) AS sales_median, stddev_samp(sales) AS sales_std
FROM demand_history GROUP BY store, item
"""

STORE_ITEM_MONTHLY_STATS_SQL = """
SELECT store, item, CAST(month(date) AS INTEGER) AS month, sum(sales) AS sales_sum,
  avg(sales) AS sales_mean, quantile_cont(sales, 0.5) AS sales_median,
  stddev_samp(sales) AS sales_std
FROM demand_history GROUP BY store, item, month(date)
"""

DEMAND_DEDUPE_SQL = "SELECT DISTINCT date, store, item, sales FROM demand_history"

DEMAND_CALENDAR_FILL_SQL = """
WITH d AS (SELECT store, item, date, max(sales) AS sales FROM demand_history GROUP BY ALL),
s AS (SELECT store, item, min(date) AS lo, max(date) AS hi FROM d GROUP BY ALL),
c AS (SELECT store, item, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date
      FROM s)
SELECT c.date, c.store, c.item,
  CASE WHEN d.date IS NULL THEN 0.0 ELSE d.sales END AS sales, d.date IS NULL AS filled
FROM c LEFT JOIN d ON c.store = d.store AND c.item = d.item AND c.date = d.date
"""

_DAYS_SQL = "(SELECT date FROM demand_history UNION SELECT date FROM demand_future)"

CALENDAR_FEATURES_SQL = f"""
SELECT date, CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day_of_month,
  CAST(dayofyear(date) AS INTEGER) AS day_of_year, CAST(weekofyear(date) AS INTEGER)
    AS week_of_year,
  CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, CAST(year(date) AS INTEGER) AS year,
  CAST(isodow(date) >= 5 AS INTEGER) AS is_wknd, CAST(day(date) = 1 AS INTEGER) AS is_month_start,
  CAST(date = last_day(date) AS INTEGER) AS is_month_end
FROM {_DAYS_SQL}
"""

CALENDAR_ONE_HOT_SQL = f"""
SELECT date, {', '.join(f'CAST(isodow(date) - 1 = {d} AS INTEGER) AS day_of_week_{d}'
                        for d in range(7))},
  {', '.join(f'CAST(month(date) = {m} AS INTEGER) AS month_{m}' for m in range(1, 13))}
FROM {_DAYS_SQL}
"""

_PANEL_SQL = f"""
(SELECT date, store, item, sales FROM ({DEMAND_CALENDAR_FILL_SQL})
 UNION ALL SELECT date, store, item, NULL::DOUBLE AS sales FROM demand_future)
"""

SALES_LAG_FEATURES_SQL = f"""
SELECT store, item, date, sales,
  {', '.join(f'lag(sales, {L}) OVER w AS sales_lag_{L}' for L in SALES_LAGS)}
FROM {_PANEL_SQL}
WINDOW w AS (PARTITION BY store, item ORDER BY date)
"""

ORDERED_DEMAND_EXPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY store, item, date, id NULLS FIRST) AS position, id, store, item, date, sales FROM (
  SELECT NULL::BIGINT AS id, store, item, date, sales FROM ({DEMAND_CALENDAR_FILL_SQL})
  UNION ALL SELECT id, store, item, date, NULL FROM demand_future)
"""

SALES_DIFFERENCE_SQL = f"""
SELECT store, item, date, sales_diff FROM (
  SELECT store, item, date, sales - lag(sales) OVER w AS sales_diff,
    row_number() OVER w AS rn
  FROM ({DEMAND_CALENDAR_FILL_SQL}) WINDOW w AS (PARTITION BY store, item ORDER BY date))
WHERE rn > 1
"""

_SPLIT_BASE = f"""
SELECT store, item, date, sales, row_number() OVER w AS pos,
  count(*) OVER (PARTITION BY store, item) AS len
FROM ({DEMAND_CALENDAR_FILL_SQL}) WINDOW w AS (PARTITION BY store, item ORDER BY date)
"""

SPLIT_BY_DATE_SQL = f"""
SELECT store, item, date, sales,
  CASE WHEN date < DATE '{VALID_START}' THEN 'train' ELSE 'valid' END AS split
FROM ({DEMAND_CALENDAR_FILL_SQL}) WHERE date < DATE '{VALID_END}'
"""

SPLIT_LAST_N_SQL = f"""
SELECT store, item, date, sales, CASE WHEN pos > len - 10 THEN 'test' ELSE 'train' END AS split
FROM ({_SPLIT_BASE})
"""

SPLIT_FRACTION_SQL = f"""
SELECT store, item, date, sales,
  CASE WHEN pos <= floor(0.8 * len) THEN 'train' ELSE 'test' END AS split
FROM ({_SPLIT_BASE})
"""

SERIES_TAIL_SQL = f"""
SELECT store, item, date, sales, CAST(len - pos + 1 AS INTEGER) AS rank
FROM ({_SPLIT_BASE}) WHERE len - pos + 1 <= 5
"""

UNION_HISTORY_FUTURE_SQL = """
SELECT NULL::BIGINT AS id, store, item, date, sales FROM demand_history
UNION ALL SELECT id, store, item, date, NULL::DOUBLE AS sales FROM demand_future
"""

SPLIT_BY_LABEL_SQL = f"""
SELECT *, CASE WHEN sales IS NOT NULL THEN 'train' ELSE 'forecast' END AS split
FROM ({UNION_HISTORY_FUTURE_SQL})
"""

_NAIVE_ROWS = f"""
SELECT store, item, date, sales AS actual, pred FROM (
  SELECT store, item, date, sales, lag(sales, {NAIVE_LAG}) OVER w AS pred FROM {_PANEL_SQL}
  WINDOW w AS (PARTITION BY store, item ORDER BY date))
WHERE date >= DATE '{VALID_START}' AND date < DATE '{VALID_END}'
  AND actual IS NOT NULL AND pred IS NOT NULL
"""

_SCORES = """count(*) AS n, avg(abs(pred - actual)) AS mae,
  sqrt(avg((pred - actual) ^ 2)) AS rmse,
  200.0 * avg(CASE WHEN abs(pred) + abs(actual) = 0 THEN 0.0
                   ELSE abs(pred - actual) / (abs(pred) + abs(actual)) END) AS smape"""

NAIVE_FORECAST_SCORES_SQL = f"""
SELECT store, item, {_SCORES} FROM ({_NAIVE_ROWS}) GROUP BY store, item
"""

NAIVE_FORECAST_SCORE_TOTAL_SQL = f"""
SELECT {_SCORES}, avg(actual) AS actual_mean FROM ({_NAIVE_ROWS})
"""
