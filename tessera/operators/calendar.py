"""Gap-free daily calendars per series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.windows import series_window


def fill_calendar(df: DataFrame, keys: Sequence[str], time: str, target: str,
                  fill_value: float = 0.0, flag: str = "filled",
                  extra: DataFrame | None = None) -> DataFrame:
    """One row per series and day, from the series' first to its last day.

    A day with rows takes the largest non-null target among them (exact
    repeats and conflicts resolve the same way; null when all are null) and
    ``flag`` false. A missing day gets ``fill_value`` and ``flag`` true. No
    day is added before a series starts or after it ends.

    ``extra`` rows (for example future days to forecast, with the keys, the
    time and any other columns) are appended to their series as they are:
    target null, never filled around, other columns passed through (null on
    history rows). Appending them here, before the series window, lets every
    later window reuse this one partitioning.

    Plan: rows are dealt out by series once, and all that follows keeps to this
    partitioning: a ``groupBy`` to one row per series-day, then one window that finds each day's successor and a ``sequence``
    generator that emits the missing days in between. No calendar table and
    no join.
    """
    day = (df.where(F.col(time).isNotNull()).select(*keys, time, target).repartition(*keys).groupBy(*keys, time)
           .agg(F.max(target).alias("_value")).withColumn("_extra", F.lit(False)))
    passthrough: list[str] = []
    if extra is not None:
        passthrough = [c for c in extra.columns if c not in (*keys, time, target)]
        day = day.unionByName(
            extra.select(*keys, time, *passthrough).repartition(*keys).select("*", F.lit(None).cast("double").alias("_value"),
                         F.lit(True).alias("_extra")), allowMissingColumns=True)
    w = series_window(keys, time)
    nxt, nxt_extra = F.lead(time, 1).over(w), F.lead("_extra", 1).over(w)
    until = F.when(~F.col("_extra") & nxt.isNotNull() & ~F.coalesce(nxt_extra, F.lit(False)),
                   F.date_sub(nxt, 1)).otherwise(F.col(time))
    spans = day.withColumn("_until", until)
    exploded = spans.select(*keys, *passthrough, F.col(time).alias("_from"), "_value", "_extra",
                            F.explode(F.sequence(F.col(time), F.col("_until"))).alias(time))
    is_real = F.col(time) == F.col("_from")
    return exploded.select(
        F.col(time), *keys,
        F.when(is_real, F.col("_value")).otherwise(F.lit(fill_value)).cast("double").alias(target),
        (~is_real).alias(flag), *passthrough)
