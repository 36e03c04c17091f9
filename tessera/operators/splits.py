"""Sorts, limits and train/validation/test splits.

Per-series splits use an ascending row number and a per-series count over
the shared series window, so they add no sort beyond the one the features
already need.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.windows import series_window


def sort_panel(df: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Ascending by keys then day, nulls last (a global sort; use for output only)."""
    return df.orderBy(*[F.asc_nulls_last(c) for c in [*keys, time]])


def head(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` (a top-k: each task keeps only n)."""
    return df.orderBy(*[F.asc_nulls_last(c) for c in order]).limit(n)


def tail(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """The last ``n`` rows by ``order``, returned in ascending order."""
    last = df.orderBy(*[F.desc_nulls_first(c) for c in order]).limit(n)
    return last.orderBy(*[F.asc_nulls_last(c) for c in order])


def _position(df: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    w = series_window(keys, time)
    return df.withColumns({"_pos": F.row_number().over(w),
                           "_len": F.count(F.lit(1)).over(Window.partitionBy(*keys))})


def split_last_n(df: DataFrame, keys: Sequence[str], time: str, n: int = 10,
                 label: str = "split") -> DataFrame:
    """``test`` for each series' ``n`` latest rows, ``train`` before them."""
    p = _position(df, keys, time)
    return p.withColumn(label, F.when(F.col("_pos") > F.col("_len") - n, "test")
                        .otherwise("train")).drop("_pos", "_len")


def split_fraction(df: DataFrame, keys: Sequence[str], time: str, frac: float = 0.8,
                   label: str = "split") -> DataFrame:
    """The first ``floor(frac * n)`` rows of each series train; the rest test."""
    p = _position(df, keys, time)
    return p.withColumn(label, F.when(F.col("_pos") <= F.floor(F.col("_len") * F.lit(frac)),
                                      "train").otherwise("test")).drop("_pos", "_len")


def split_by_date(df: DataFrame, time: str, cutoff: date | str, end: date | str,
                  label: str = "split") -> DataFrame:
    """``train`` before ``cutoff``, ``valid`` on ``[cutoff, end)``; later rows are dropped."""
    t = F.col(time)
    c, e = F.lit(cutoff).cast("date"), F.lit(end).cast("date")
    return df.where(t < e).withColumn(label, F.when(t < c, "train").otherwise("valid"))


def split_by_label(df: DataFrame, target: str, label: str = "split") -> DataFrame:
    """``train`` where the target is present, ``forecast`` where it is null."""
    return df.withColumn(label, F.when(F.col(target).isNotNull(), "train")
                         .otherwise("forecast"))


def series_tail(df: DataFrame, keys: Sequence[str], time: str, n: int = 5,
                rank: str = "rank") -> DataFrame:
    """Each series' ``n`` latest rows, ranked 1 for the latest."""
    p = _position(df, keys, time)
    return (p.withColumn(rank, (F.col("_len") - F.col("_pos") + 1).cast("int"))
            .where(F.col(rank) <= n).drop("_pos", "_len"))
