"""Projections, filters and null handling."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml.feature import Imputer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keeps the named columns, in that order; names may contain spaces."""
    return df.select(*[_q(c) for c in cols])


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Removes the named columns; unknown names are ignored."""
    return df.drop(*cols)


def drop_columns_matching(df: DataFrame, pattern: str) -> DataFrame:
    """Removes every column whose name matches ``pattern``, ignoring case."""
    rx = re.compile(pattern, re.IGNORECASE)
    return df.drop(*[c for c in df.columns if rx.search(c)])


def derive_columns(df: DataFrame, exprs: Mapping[str, Column | str]) -> DataFrame:
    """Adds or replaces columns; a string value is a SQL expression."""
    return df.withColumns({k: F.expr(v) if isinstance(v, str) else v for k, v in exprs.items()})


def rename_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Renames every column by position."""
    return df.toDF(*names)


def sanitize_column_names(df: DataFrame) -> DataFrame:
    """Strips characters outside ``A-Za-z0-9_`` from names; raises on a collision."""
    cleaned = [re.sub(r"[^A-Za-z0-9_]", "", c) for c in df.columns]
    if len(set(cleaned)) != len(cleaned):
        raise ValueError(f"sanitized names collide: {cleaned}")
    return df.toDF(*cleaned)


def cast_columns(df: DataFrame, types: Mapping[str, DataType | str], safe: bool = True
                 ) -> DataFrame:
    """Casts the named columns; with ``safe`` a value that does not fit becomes null."""
    return df.withColumns({c: (_q(c).try_cast(t) if safe else _q(c).cast(t))
                           for c, t in types.items()})


def filter_series(df: DataFrame, key_values: Mapping[str, object]) -> DataFrame:
    """Rows whose keys equal all the given values (pushed down to the scan)."""
    cond = F.lit(True)
    for k, v in key_values.items():
        cond = cond & (_q(k) == F.lit(v))
    return df.where(cond)


def filter_date_range(df: DataFrame, time: str, start: date | str | None = None,
                      end: date | str | None = None, closed: str = "both") -> DataFrame:
    """Rows with ``time`` in the range; ``closed`` is 'both' or 'left' (half-open)."""
    t = _q(time)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (t >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & ((t <= F.lit(end).cast("date")) if closed == "both"
                       else (t < F.lit(end).cast("date")))
    return df.where(cond)


def melt(df: DataFrame, ids: Sequence[str], cols: Sequence[str], variable: str = "variable",
         value: str = "value", value_type: str | None = None) -> DataFrame:
    """Wide to long rows of (ids, variable, value); nulls are kept."""
    src = df
    if value_type:
        src = df.withColumns({c: _q(c).cast(value_type) for c in cols})
    return src.unpivot([_q(i) for i in ids], [_q(c) for c in cols], variable, value)


def drop_all_null(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drops a row only when every listed column is null."""
    return df.na.drop(how="all", subset=list(subset))


def fill_nulls(df: DataFrame, value: float | int = 0, subset: Sequence[str] | None = None
               ) -> DataFrame:
    """Replaces null (and NaN) in numeric columns by ``value``; text is left alone.

    Integer columns keep their type.
    """
    cols = [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and (subset is None or f.name in subset)]
    return df.na.fill(value, subset=cols) if cols else df


def impute_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replaces nulls by the column mean over the whole table.

    Columns are widened to double first, so an integer column's mean is not
    truncated. The means are one small aggregate row; a column with no value
    at all stays null (where MLlib's ``Imputer`` would fail).
    """
    means = df.agg(*[F.avg(_q(c).cast("double")).alias(c) for c in cols]).first()
    return df.withColumns({c: F.coalesce(_q(c).cast("double"), F.lit(means[c]).cast("double"))
                           for c in cols})


def impute_mean_model(df: DataFrame, cols: Sequence[str]):
    """MLlib ``Imputer`` fitted on ``df`` (for reuse inside an ML pipeline)."""
    src = df.withColumns({c: _q(c).cast("double") for c in cols})
    return Imputer(strategy="mean", inputCols=list(cols), outputCols=list(cols)).fit(src)
