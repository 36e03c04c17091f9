"""Per-series lagged cross-product (Gram) matrices, built with Spark.

Every regression in the time-series tests (unit-root, causality,
cointegration, autoregression) needs only sums of products of a series'
values and their lags. Spark computes them with windows and a grouped sum;
only the small D x D matrices, whose size does not depend on series length,
reach NumPy. One series is never collected whole.

Design row for series row t with K variables and at most P lags::

    v = [1, y_t (K values), y_{t-1} (K), ..., y_{t-P} (K)]      D = 1 + K (P + 1)

``avail`` = min(rows before t, P) says how many lags the row really has
(missing lags are 0 in ``v``). Sums are grouped by ``avail``; the rows
usable by a regression with L lags are those with ``avail >= L``, so any
regression's Gram is a suffix sum over ``avail`` of the grouped blocks.

Values are shifted and scaled per series and variable (mean and standard
deviation over the series) before the products, which keeps the sums well
conditioned; ``SeriesGram.mu`` and ``SeriesGram.scale`` convert results back.
A null value becomes 0 after the shift, that is, the series mean.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.windows import series_window


def design_width(k: int, p: int) -> int:
    return 1 + k * (p + 1)


def design_index(var: int, lag: int, k: int) -> int:
    """Position of variable ``var`` at ``lag`` rows back in the design row."""
    return 1 + lag * k + var


def lagged_gram(df: DataFrame, keys: Sequence[str], time: str, cols: Sequence[str],
                max_lag: int, tail: int = 0, carry: Sequence[str] = ()) -> DataFrame:
    """Grouped Gram blocks per series.

    Output columns: keys, ``avail``, ``i`` (row of the block), ``g`` (array of
    D sums: row i of the block), ``n_series`` (series length), ``mu`` and
    ``sd`` (arrays of K: the shift and scale applied to each variable),
    ``last_time``, ``tail_y`` (the raw values of the last ``tail`` rows,
    oldest first; at most ``tail`` small arrays) and the ``carry`` columns
    (constant per series).
    """
    k, p = len(cols), max_lag
    d = design_width(k, p)
    part = Window.partitionBy(*keys)
    w = series_window(keys, time)
    stats = {}
    for j, c in enumerate(cols):
        stats[f"_mu{j}"] = F.avg(F.col(c).cast("double")).over(part)
        stats[f"_sd{j}"] = F.stddev_pop(F.col(c).cast("double")).over(part)
    base = df.withColumns(stats).withColumns({
        "_pos": F.row_number().over(w), "_n": F.count(F.lit(1)).over(part)})
    scaled = {}
    for j, c in enumerate(cols):
        sd = F.when(F.col(f"_sd{j}") > 0, F.col(f"_sd{j}")).otherwise(F.lit(1.0))
        scaled[f"_z{j}"] = (F.col(c).cast("double") - F.col(f"_mu{j}")) / sd
    base = base.withColumns(scaled)
    entries = [F.lit(1.0)]
    for lag in range(p + 1):
        for j in range(k):
            z = F.col(f"_z{j}") if lag == 0 else F.lag(f"_z{j}", lag).over(w)
            entries.append(F.coalesce(z, F.lit(0.0)))
    rows = base.select(
        *keys, F.least(F.col("_pos") - 1, F.lit(p)).cast("int").alias("avail"),
        F.array(*entries).alias("v"))
    exploded = rows.select(*keys, "avail", "v", F.posexplode("v").alias("i", "vi"))
    sums = [F.sum(F.col("vi") * F.col("v")[j]).alias(f"s{j}") for j in range(d)]
    grouped = exploded.groupBy(*keys, "avail", "i").agg(*sums).select(
        *keys, "avail", "i", F.array(*[f"s{j}" for j in range(d)]).alias("g"))
    raw = F.array(*[F.col(c).cast("double") for c in cols])
    info = base.groupBy(*keys).agg(
        F.first("_n").alias("n_series"),
        F.first(F.array(*[F.col(f"_mu{j}") for j in range(k)])).alias("mu"),
        F.first(F.array(*[F.coalesce(F.col(f"_sd{j}"), F.lit(0.0)) for j in range(k)])).alias("sd"),
        F.max(time).alias("last_time"),
        F.sort_array(F.collect_list(F.when(F.col("_pos") > F.col("_n") - tail,
                                           F.struct(F.col("_pos"), raw.alias("y"))))
                     ).alias("_tail"),
        *[F.first(c).alias(c) for c in carry])
    info = info.withColumn("tail_y", F.transform("_tail", lambda r: r["y"])).drop("_tail")
    return grouped.join(info, list(keys), "inner")


class SeriesGram:
    """The grouped Gram blocks of one series, assembled in NumPy."""

    def __init__(self, pdf: pd.DataFrame, k: int, p: int):
        self.k, self.p = k, p
        d = design_width(k, p)
        self.blocks = np.zeros((p + 1, d, d))
        for avail, i, g in zip(pdf["avail"], pdf["i"], pdf["g"]):
            self.blocks[int(avail), int(i), :] = np.asarray(g, dtype=float)
        # Suffix sums: usable[L] is the Gram over rows with at least L lags.
        self.usable = np.cumsum(self.blocks[::-1], axis=0)[::-1]
        first = pdf.iloc[0]
        self.first = first
        self.n_series = int(first["n_series"])
        self.mu = np.asarray(first["mu"], dtype=float)
        self.sd = np.asarray(first["sd"], dtype=float)
        self.scale = np.where(self.sd > 0, self.sd, 1.0)
        tail = first["tail_y"] if "tail_y" in pdf.columns else None
        self.tail = (np.array([np.asarray(r if r is not None else [np.nan] * k, dtype=float)
                               for r in tail])
                     if tail is not None and len(tail) else np.zeros((0, k)))
        # A missing value enters the sums as the series mean (z = 0); the
        # forecast start rows are imputed the same way.
        if self.tail.size:
            self.tail = np.where(np.isnan(self.tail), self.mu[np.newaxis, :], self.tail)
        self.last_time = first["last_time"] if "last_time" in pdf.columns else None

    def rows(self, min_lags: int) -> np.ndarray:
        return self.usable[min_lags]

    def idx(self, var: int, lag: int) -> int:
        return design_index(var, lag, self.k)


def transform_gram(g: np.ndarray, t: np.ndarray) -> np.ndarray:
    """Gram of linearly transformed design rows ``T v``."""
    return t @ g @ t.T
