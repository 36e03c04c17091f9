"""Generic daily-feed cleaning and panel building.

A feed is keyed by (keys, day) with three kinds of measure: daily flows,
running totals and levels. Cleaning keeps the chosen measures, drops rows
where all of them are empty, parses the day strictly, carries running totals
forward from the latest earlier day that reports one, and zero-fills the rest.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.dates import parse_date
from tessera.operators.columns import drop_all_null, fill_nulls
from tessera.operators.windows import forward_fill_by_day


def clean_feed(df: DataFrame, keys: Sequence[str], time: str, time_formats: Sequence[str] | str,
               measures: Sequence[str], totals: Sequence[str] = (),
               zero_fill: Sequence[str] | None = None, drop_empty: bool = True) -> DataFrame:
    """Selects, drops empty rows, parses days, carries totals forward, zero-fills.

    ``measures`` are kept in order; ``totals`` (a subset) are carried forward
    per series by day; ``zero_fill`` (default: all measures) become 0 where
    still null. Rows whose day does not parse keep a null day.
    """
    out = df.select(time, *keys, *measures)
    if drop_empty:
        out = drop_all_null(out, measures)
    out = out.withColumn(time, parse_date(time, time_formats))
    if totals:
        out = forward_fill_by_day(out, keys, time, totals)
    out = fill_nulls(out, 0, list(measures if zero_fill is None else zero_fill))
    return out.select(time, *keys, *measures)


def build_panel(feeds: Sequence[DataFrame], keys: Sequence[str], time: str,
                start: date | str | None = None, end: date | str | None = None) -> DataFrame:
    """Cleaned feeds limited to ``[start, end]`` and inner-joined on (day, keys).

    The day range is applied after cleaning, so carried totals use each
    series' whole history; a key filter placed before the call is pushed
    down to the scans by the optimizer.
    """
    limited = []
    for f in feeds:
        if start is not None:
            f = f.where(F.col(time) >= F.lit(start).cast("date"))
        if end is not None:
            f = f.where(F.col(time) <= F.lit(end).cast("date"))
        limited.append(f)
    return reduce(lambda a, b: a.join(b, [time, *keys], "inner"), limited)
