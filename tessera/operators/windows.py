"""Per-series window operators.

Offsets count rows, not days: give modelling inputs a gap-free calendar
first (``tessera.operators.calendar.fill_calendar``). Every operator here
uses the same window, partitioned by the series keys and ordered by time, so
chained operators share one shuffle and one sort.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

SALES_LAGS = (91, 98, 105, 112, 119, 126, 182, 364, 546, 728)
ROLLING_WINDOWS = (365, 546, 730)
EWM_ALPHAS = (0.99, 0.95, 0.9, 0.8, 0.7, 0.5)
EWM_LAGS = (91, 98, 105, 112, 180, 270, 365, 546, 728)


def series_window(keys: Sequence[str], time: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(time)


def _running(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def forward_fill(df: DataFrame, keys: Sequence[str], time: str, cols: Sequence[str]) -> DataFrame:
    """Carries the last non-null value of each column forward within a series, by row."""
    w = _running(series_window(keys, time))
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})


def forward_fill_by_day(df: DataFrame, keys: Sequence[str], time: str, cols: Sequence[str]
                        ) -> DataFrame:
    """Fills nulls from the latest day, at or before the row's day, that has a value.

    A day's value is the largest non-null value among its rows, so repeated
    or conflicting rows are resolved without depending on row order. Rows
    with a null day neither give nor receive values; non-null values are kept.

    The carry runs on a day-level table (one row per series and day, made by
    a partially aggregated ``groupBy``), so a series with many repeated rows
    never lands whole in one window task; the result is joined back on
    (keys, day), where adaptive execution splits any skewed partition.
    """
    day = (df.where(F.col(time).isNotNull()).groupBy(*keys, time)
           .agg(*[F.max(c).alias(f"_day_{c}") for c in cols]))
    w = _running(series_window(keys, time))
    carried = day.select(*keys, time,
                         *[F.last(f"_day_{c}", ignorenulls=True).over(w).alias(f"_carry_{c}")
                           for c in cols])
    joined = df.join(carried, [*keys, time], "left")
    return joined.withColumns({c: F.coalesce(F.col(c), F.col(f"_carry_{c}")) for c in cols}
                              ).drop(*[f"_carry_{c}" for c in cols]).select(*df.columns)


def difference(df: DataFrame, keys: Sequence[str], time: str, cols: Sequence[str],
               suffix: str = "_diff", drop_first: bool = True) -> DataFrame:
    """First difference of each column within a series; the first row is dropped.

    A difference is null when either value is null.
    """
    w = series_window(keys, time)
    out = df.withColumns({f"{c}{suffix}": F.col(c) - F.lag(c, 1).over(w) for c in cols})
    if drop_first:
        out = out.withColumn("_prev_time", F.lag(time, 1).over(w)).where(
            F.col("_prev_time").isNotNull()).drop("_prev_time")
    return out


def lag_features(df: DataFrame, keys: Sequence[str], time: str, target: str,
                 lags: Sequence[int] = SALES_LAGS) -> DataFrame:
    """Adds ``<target>_lag_<L>``: the target L rows earlier in the same series."""
    w = series_window(keys, time)
    return df.withColumns({f"{target}_lag_{L}": F.lag(target, L).over(w) for L in lags})


def rolling_mean_features(df: DataFrame, keys: Sequence[str], time: str, target: str,
                          windows: Sequence[int] = ROLLING_WINDOWS, shift: int = 1,
                          min_periods: int = 10) -> DataFrame:
    """Adds ``<target>_roll_mean_<M>``: a triangular-weighted trailing mean.

    Slot j = 0..M-1 holds the target ``shift + j`` rows back, weighted
    ``k = min(j+1, M-j)`` for odd M and ``2k-1`` for even M; the mean is over
    non-null slots and is null below ``min_periods`` of them. Slots before
    the series start are missing; the triangle does not shrink.

    A triangle is a box filter applied twice (plus a 2-row box for even M),
    and each box is a difference of running sums. Running sums and fixed
    offsets are linear-time window frames, so the cost does not grow with M,
    unlike a sliding frame that re-aggregates M rows for every row.
    """
    w = series_window(keys, time)
    run = _running(w)
    x = F.lag(target, shift).over(w)
    base = df.withColumns({"_rv": F.coalesce(x, F.lit(0.0)).cast("double"),
                           "_rc": x.isNotNull().cast("double")})
    base = base.withColumns({"_rv_c1": F.sum("_rv").over(run), "_rc_c1": F.sum("_rc").over(run)})
    halves = sorted({(M + 1) // 2 for M in windows})
    stage = {}
    for m in halves:
        for s in ("v", "c"):
            stage[f"_r{s}_b1_{m}"] = F.col(f"_r{s}_c1") - F.coalesce(
                F.lag(f"_r{s}_c1", m).over(w), F.lit(0.0))
    for M in windows:
        stage[f"_rk_{M}"] = F.col("_rc_c1") - F.coalesce(F.lag("_rc_c1", M).over(w), F.lit(0.0))
    base = base.withColumns(stage)
    base = base.withColumns({f"_r{s}_c2_{m}": F.sum(f"_r{s}_b1_{m}").over(run)
                             for m in halves for s in ("v", "c")})
    base = base.withColumns({f"_r{s}_b2_{m}": F.col(f"_r{s}_c2_{m}") - F.coalesce(
        F.lag(f"_r{s}_c2_{m}", m).over(w), F.lit(0.0)) for m in halves for s in ("v", "c")})
    final = {}
    for M in windows:
        m = (M + 1) // 2
        if M % 2:
            num, den = F.col(f"_rv_b2_{m}"), F.col(f"_rc_b2_{m}")
        else:
            num = F.col(f"_rv_b2_{m}") + F.coalesce(F.lag(f"_rv_b2_{m}", 1).over(w), F.lit(0.0))
            den = F.col(f"_rc_b2_{m}") + F.coalesce(F.lag(f"_rc_b2_{m}", 1).over(w), F.lit(0.0))
        final[f"{target}_roll_mean_{M}"] = F.when(F.col(f"_rk_{M}") >= min_periods,
                                                  F.try_divide(num, den))
    out = base.withColumns(final)
    return out.select(*df.columns, *final.keys())


def _ewm_span(alpha: float, tol: float = 1e-17) -> int:
    """Rows after which a weight (1-alpha)^i drops below ``tol``."""
    decay = 1.0 - alpha
    if decay <= 0.0:
        return 1
    return int(math.ceil(math.log(tol) / math.log(decay))) + 1


def alpha_label(alpha: float) -> str:
    """``0.99`` -> ``099``, ``0.9`` -> ``09``, ``0.5`` -> ``05``."""
    return f"{alpha:g}".replace(".", "")


def ewm_features(df: DataFrame, keys: Sequence[str], time: str, target: str,
                 alphas: Sequence[float] = EWM_ALPHAS, lags: Sequence[int] = EWM_LAGS
                 ) -> DataFrame:
    """Adds ``<target>_ewm_alpha_<a>_lag_<L>``: exponentially weighted means of the lagged target.

    At row t the value is ``sum((1-a)^i x[t-i]) / sum((1-a)^i)`` over non-null
    ``x[t-i]`` with x the target L rows back and i counting rows, nulls
    included (adjusted weights, positions kept). It equals the same mean of
    the unlagged target taken L rows earlier, so one mean per alpha is
    computed and then lagged; the mean is held through nulls by a running
    last-non-null.

    The weighted sums over a row and its predecessors are put together from shorter
    ones: four sums over m rows each, taken 0, m, 2m and 3m rows back and decayed by
    that distance, give the sum over 4m rows. This goes on until weights fall below
    1e-17. All terms have the weights' own size, so nothing overflows or cancels, and
    every step keeps the series' order, so rows are never sorted again.
    """
    w = series_window(keys, time)
    x = F.col(target).cast("double")
    base = df.withColumns({f"_e_{part}_{alpha_label(a)}": start for a in alphas
                           for part, start in (("n", F.coalesce(x, F.lit(0.0))), ("d", x.isNotNull().cast("double")))})
    spans = {a: _ewm_span(a) for a in alphas}
    rows = 1
    while rows < max(spans.values()):
        longer = {}
        for a in (a for a in alphas if spans[a] > rows):
            for name in (f"_e_n_{alpha_label(a)}", f"_e_d_{alpha_label(a)}"):
                longer[name] = F.col(name)
                for back in (rows, 2 * rows, 3 * rows):
                    longer[name] += F.lit((1.0 - a) ** back) * F.lag(name, back, 0.0).over(w)
        base = base.withColumns(longer)
        rows *= 4
    means = {alpha_label(a): F.when(x.isNotNull(), F.col(f"_e_n_{alpha_label(a)}") / F.col(f"_e_d_{alpha_label(a)}"))
             for a in alphas}
    base = base.select(*df.columns, *[F.last(mean, ignorenulls=True).over(_running(w)).alias(f"_e_h_{label}")
                                      for label, mean in means.items()])
    feats = {f"{target}_ewm_alpha_{alpha_label(a)}_lag_{L}":
             F.lag(f"_e_h_{alpha_label(a)}", L).over(w) for a in alphas for L in lags}
    return base.withColumns(feats).select(*df.columns, *feats.keys())


def previous_null_flag(df: DataFrame, keys: Sequence[str], time: str, col: str,
                       name: str = "prev_null") -> DataFrame:
    """One row per (keys, day): true when the series' latest earlier day lacks ``col``.

    True also for a series' first day. A day counts as having a value when
    any of its rows does; the check runs on the day-level table.
    """
    day = (df.where(F.col(time).isNotNull()).groupBy(*keys, time)
           .agg(F.max(col).alias("_day_value")))
    w = series_window(keys, time)
    return day.select(*keys, time, F.lag("_day_value", 1).over(w).isNull().alias(name))


def shift_column(col: str, n: int, keys: Sequence[str], time: str) -> Column:
    """The column ``n`` rows back in the same series (helper for custom features)."""
    return F.lag(col, n).over(series_window(keys, time))
