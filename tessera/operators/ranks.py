"""Running totals over a whole table in sorted order, without one task that sees every row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize


def running_total_before(df: DataFrame, order: Sequence[str], size: Column, name: str) -> DataFrame:
    """Adds ``name``: the total of ``size`` over all rows that sort before each row by ``order``.

    Rows are dealt into ranges, each range is summed up for itself, and the
    ranges' totals (one row each) give every range its start. The ranges are
    written once: their bounds come from a sample, so dealing the rows a second
    time could place them differently. ``order`` must tell all rows apart.
    """
    before = Window.unboundedPreceding, -1
    ranged = materialize(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "ranges")
    starts = ranged.groupBy("_part").agg(F.sum(size).alias("_size")).select(
        "_part", F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(*before)), F.lit(0))
        .alias("_start"))
    within = F.sum(size).over(Window.partitionBy("_part").orderBy(*order).rowsBetween(*before))
    return (ranged.join(F.broadcast(starts), "_part")
            .withColumn(name, F.col("_start") + F.coalesce(within, F.lit(0))).drop("_part", "_start"))
