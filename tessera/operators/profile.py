"""Profiling: shapes, null audits, summaries and percentiles.

Every profile is one aggregation over the table however many columns it
covers (a job per column would rescan the data each time), and returns a
typed DataFrame, one row per column where that reads best.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tessera.operators.ranks import running_total_before

DESCRIBE_PERCENTILES = (0.10, 0.30, 0.50, 0.70, 0.80, 0.90, 0.95, 0.99)
QUANTILE_LEVELS = (0.0, 0.05, 0.25, 0.50, 0.75, 0.95, 0.99, 1.0)


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _long_rows(df: DataFrame, prefix_by_col: dict[str, str], fields: Sequence[str],
               name_col: str = "column_name") -> DataFrame:
    """Turns one wide row of ``<col>__<field>`` values into one row per column."""
    structs = [F.struct(F.lit(c).alias(name_col),
                        *[F.col(f"`{p}__{f}`").alias(f) for f in fields])
               for c, p in prefix_by_col.items()]
    return df.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def shape(df: DataFrame) -> DataFrame:
    """One row: ``n_rows`` (repeats included) and ``n_columns``."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn(
        "n_columns", F.lit(len(df.columns)).cast("int"))


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: ``null_count`` and the table's ``rows``."""
    aggs = [F.count_if(_q(c).isNull()).alias(f"c{i}__null_count") for i, c in enumerate(df.columns)]
    wide = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    long = _long_rows(wide.withColumns({f"c{i}__rows": F.col("rows")
                                        for i in range(len(df.columns))}),
                      {c: f"c{i}" for i, c in enumerate(df.columns)}, ["null_count", "rows"])
    return long


def column_info(df: DataFrame) -> DataFrame:
    """One row per column: 1-based ``position``, ``data_type`` name and ``non_null`` count."""
    aggs = [F.count(_q(c)).alias(f"c{i}__non_null") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    long = _long_rows(wide, {c: f"c{i}" for i, c in enumerate(df.columns)}, ["non_null"])
    meta = df.sparkSession.createDataFrame(
        [(f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        "column_name string, position int, data_type string")
    return meta.join(F.broadcast(long), "column_name").select(
        "column_name", "position", "data_type", "non_null")


def describe(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``n``, ``mean``, sample ``stddev``, ``min_value``, ``max_value``.

    Typed doubles (``DataFrame.describe`` returns text). ``stddev`` is null
    below two values; all statistics are null when there is no value.
    """
    cols = list(cols) if cols else numeric_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        x = _q(c).cast("double")
        aggs += [F.count(x).alias(f"c{i}__n"), F.avg(x).alias(f"c{i}__mean"),
                 F.stddev_samp(x).alias(f"c{i}__stddev"), F.min(x).alias(f"c{i}__min_value"),
                 F.max(x).alias(f"c{i}__max_value")]
    return _long_rows(df.agg(*aggs), {c: f"c{i}" for i, c in enumerate(cols)},
                      ["n", "mean", "stddev", "min_value", "max_value"])


def _pct_name(p: float, digits: int = 2) -> str:
    return f"{round(p * 100):0{digits}d}"


def describe_percentiles(df: DataFrame, col: str, ps: Sequence[float] = DESCRIBE_PERCENTILES
                         ) -> DataFrame:
    """One row: ``n``, ``mean``, ``stddev``, ``min_value``, ``p..`` percentiles, ``max_value``.

    Percentiles are exact, interpolating linearly between closest ranks.
    """
    x = _q(col).cast("double")
    names = {f"p{_pct_name(p)}": p for p in ps}
    found = exact_quantiles(df, [col], names).first()
    return df.agg(F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("stddev"),
                  F.min(x).alias("min_value"), *[F.any_value(F.lit(found[name]).cast("double")).alias(name)
                                                 for name in names],
                  F.max(x).alias("max_value"))


def exact_quantiles(df: DataFrame, cols: Sequence[str], levels: Mapping[str, float]) -> DataFrame:
    """One row per column: ``column_name`` and its quantile at each of the named ``levels``.

    Interpolates linearly between closest ranks; null for a column without
    values. Values are counted first, and ranks come from running totals over
    ranges of values, so no task holds all values of a column.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), _q(c).cast("double").alias("value"))
                      for c in cols])
    wide = long_quantiles(df.select(F.explode(pairs).alias("v")).select("v.*"), levels)
    return df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string").join(
        wide, "column_name", "left")


def long_quantiles(long: DataFrame, levels: Mapping[str, float]) -> DataFrame:
    """``exact_quantiles`` of rows (``column_name``, ``value``), for the columns that have values."""
    counts = (long.where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    ranked = running_total_before(counts, ["column_name", "value"], F.col("n"), "before")
    asked = (ranked.groupBy("column_name").agg(F.min("before").alias("start"), F.sum("n").alias("total"))
             .withColumn("level", F.explode(F.array(*[
                 F.struct(F.lit(name).alias("name"), F.lit(float(p)).alias("share"))
                 for name, p in levels.items()])))
             .select("column_name", "start", F.col("level.name").alias("level"),
                     (F.col("level.share") * (F.col("total") - 1)).alias("at")))

    def value_at(rank: Column) -> Column:
        place = F.col("start") + rank
        return F.max(F.when((F.col("before") <= place) & (place < F.col("before") + F.col("n")),
                            F.col("value")))

    lower, upper = F.floor("at"), F.ceil("at")
    between = (ranked.join(F.broadcast(asked), "column_name")  # one row per column and level
               .groupBy("column_name", "level", "at")
               .agg(value_at(lower).alias("low"), value_at(upper).alias("high"))
               .withColumn("quantile", F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(
                   (upper - F.col("at")) * F.col("low") + (F.col("at") - lower) * F.col("high"))))
    return between.groupBy("column_name").agg(*[
        F.max(F.when(F.col("level") == name, F.col("quantile"))).alias(name) for name in levels])


def quantile_table(df: DataFrame, cols: Sequence[str] | None = None,
                   ps: Sequence[float] = QUANTILE_LEVELS, approx: bool = False,
                   accuracy: int = 10_000) -> DataFrame:
    """One row per numeric column with its quantiles ``q00 .. q100``.

    Exact by default; ``approx=True`` makes one pass with bounded-memory sketches.
    """
    cols = list(cols) if cols else numeric_columns(df)
    names = {f"q{_pct_name(p)}": p for p in ps}
    if not approx:
        return exact_quantiles(df, cols, names)
    levels = F.array(*[F.lit(p) for p in ps])
    wide = df.agg(*[F.percentile_approx(_q(c).cast("double"), levels, accuracy).alias(f"c{i}")
                    for i, c in enumerate(cols)])
    wide = wide.select(*[F.col(f"c{i}")[j].alias(f"c{i}__{name}")
                         for i in range(len(cols)) for j, name in enumerate(names)])
    return _long_rows(wide, {c: f"c{i}" for i, c in enumerate(cols)}, list(names))


def value_range(df: DataFrame, col: str) -> DataFrame:
    """One row: ``min_value`` and ``max_value`` of a date or measure."""
    return df.agg(F.min(_q(col)).alias("min_value"), F.max(_q(col)).alias("max_value"))


def distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: exact distinct non-null values of each column, named ``n_<col>``."""
    return df.agg(*[F.count_distinct(_q(c)).alias(f"n_{c}") for c in cols])


def group_distinct_counts(df: DataFrame, keys: Sequence[str], col: str, name: str | None = None,
                          approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct ``col`` values per group; ``approx`` uses HyperLogLog++ with error ``rsd``."""
    agg = F.approx_count_distinct(_q(col), rsd) if approx else F.count_distinct(_q(col))
    return df.groupBy(*keys).agg(agg.alias(name or f"n_{col}"))


def group_sum(df: DataFrame, keys: Sequence[str], cols: Sequence[str] | None = None,
              cast: str | None = None) -> DataFrame:
    """Per group, the sum of every numeric column under its own name."""
    cols = list(cols) if cols else [c for c in numeric_columns(df) if c not in keys]
    return df.groupBy(*keys).agg(*[F.sum(_q(c).cast(cast) if cast else _q(c)).alias(c)
                                   for c in cols])


def group_stats(df: DataFrame, keys: Sequence[str], col: str, prefix: str | None = None
                ) -> DataFrame:
    """Per group: ``<col>_sum``, ``_mean``, ``_median`` (exact) and sample ``_std``."""
    p = prefix or col
    x = _q(col).cast("double")
    return df.groupBy(*keys).agg(F.sum(x).alias(f"{p}_sum"), F.avg(x).alias(f"{p}_mean"),
                                 F.median(x).alias(f"{p}_median"),
                                 F.stddev_samp(x).alias(f"{p}_std"))


def monthly_stats(df: DataFrame, keys: Sequence[str], time: str, col: str) -> DataFrame:
    """``group_stats`` per group and month of the year, pooling years."""
    return group_stats(df.withColumn("month", F.month(_q(time))), [*keys, "month"], col)


def approx_quantiles(df: DataFrame, keys: Sequence[str], col: str, ps: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Per group, bounded-memory quantile sketches; each result is an observed value.

    A group whose values are all null keeps its row, with nulls. The rank error is at most ``1/accuracy`` of the group's count.
    """
    arr = F.percentile_approx(_q(col).cast("double"), F.array(*[F.lit(p) for p in ps]), accuracy)
    return df.groupBy(*keys).agg(arr.alias("_q")).select(
        *keys, *[F.col("_q")[i].alias(f"p{_pct_name(p)}") for i, p in enumerate(ps)])


def boxplot_stats(long: DataFrame, variable: str = "variable", value: str = "value"
                  ) -> DataFrame:
    """Box-plot numbers per variable of a long table.

    Quartiles interpolate linearly; whiskers are the furthest values inside
    1.5 IQR of the box; ``n_outliers`` counts values outside the fences. First
    come the quartiles, ranked over ranges of values, then the fenced extremes. The
    quartile table has one row per variable, a bound set by the schema, so it is broadcast.
    """
    x = _q(value).cast("double")
    vals = long.select(_q(variable).alias("variable"), x.alias("v")).where(F.col("v").isNotNull())
    quart = long_quantiles(vals.toDF("column_name", "value"), {"q1": 0.25, "median": 0.5, "q3": 0.75}
                           ).withColumnRenamed("column_name", "variable")
    fenced = quart.withColumns({"lo": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
                                "hi": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))})
    extremes = vals.join(F.broadcast(fenced.select("variable", "lo", "hi")), "variable").groupBy(
        "variable").agg(
        F.min(F.when(F.col("v") >= F.col("lo"), F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= F.col("hi"), F.col("v"))).alias("upper_whisker"),
        F.count_if((F.col("v") < F.col("lo")) | (F.col("v") > F.col("hi"))).alias("n_outliers"))
    return quart.join(extremes, "variable").select(
        "variable", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers")
