"""Joins: lookups, composite-key joins and forecast alignment.

No side is marked for broadcast: the planner, with adaptive execution, goes by
measured sizes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_lookup(df: DataFrame, dim: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Left outer equi-join that adds dimension attributes; no fact row is lost.

    With unique dimension keys no row is multiplied either.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.join(dim, keys, "left")


def join_on_date(frames: Sequence[DataFrame], time: str, how: str = "inner") -> DataFrame:
    """Chained join of several feeds on their day; one day column remains."""
    return reduce(lambda a, b: a.join(b, [time], how), frames)


def join_on_key_date(df: DataFrame, other: DataFrame, keys: Sequence[str], time: str,
                     how: str = "inner") -> DataFrame:
    """Join on day and series keys; null keys match nothing."""
    return df.join(other, [time, *keys], how)


def join_on_condition(df: DataFrame, other: DataFrame, cond: Column, how: str = "inner"
                      ) -> DataFrame:
    """Join on an expression; both sides' key columns remain."""
    return df.join(other, cond, how)


def align_forecast(actual: DataFrame, forecast: DataFrame, keys: Sequence[str], time: str,
                   ) -> DataFrame:
    """Actuals beside forecasts: a full join, so a missing side gives nulls."""
    return actual.join(forecast, [*keys, time], "full")
