"""Append streamed demand deliveries to the history table exactly once per distinct row.

Each batch is grouped together with the rows already in the table, and only
rows that were not there are appended, once each. The table is partitioned by
month, and each batch reads only the months it touches. A batch that is retried after a stop
finds its rows already present and appends nothing, so restarts never
duplicate; late rows for old days are accepted whenever they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, LongType, StringType, StructField,
                               StructType)

from tessera.session import fresh_path
from tessera.sources.publish import path_exists
from tessera.streaming.source import run_to_end, table_stream

DEMAND_SCHEMA = StructType([StructField("date", DateType()), StructField("store", LongType()),
                            StructField("item", LongType()), StructField("sales", DoubleType())])
COLUMNS = ["date", "store", "item", "sales"]


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", F.date_format("date", "yyyy-MM"))


def existing_rows(spark: SparkSession, table_uri: str) -> DataFrame:
    """The rows stored so far; none if the table has not been written yet."""
    if not path_exists(spark, table_uri):
        return _with_month(spark.createDataFrame([], DEMAND_SCHEMA))
    stored = StructType(DEMAND_SCHEMA.fields + [StructField("month", StringType())])
    return spark.read.schema(stored).parquet(table_uri)


def rows_of_months(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The stored rows of the months that occur in ``batch``, read from those partitions alone."""
    months = [r[0] for r in batch.select("month").distinct().collect()]
    known = F.col("month").isin([m for m in months if m is not None])
    return stored.where(known | F.col("month").isNull() if None in months else known)


def new_distinct_rows(batch: DataFrame, table_uri: str) -> DataFrame:
    """Distinct rows of ``batch`` not yet in the table (nulls compare equal)."""
    rows = batch.select(*COLUMNS)
    if not path_exists(batch.sparkSession, table_uri):
        return _with_month(rows.dropDuplicates())
    present = rows_of_months(existing_rows(batch.sparkSession, table_uri), _with_month(rows.select("date")))
    # One grouping finds repeats within the batch and in the table, so each row is shuffled once.
    marked = rows.withColumn("_present", F.lit(False)).union(
        present.select(*COLUMNS, F.lit(True).alias("_present")))
    return _with_month(marked.groupBy(*COLUMNS).agg(F.max("_present").alias("_present"))
                       .where(~F.col("_present")).drop("_present"))


def append_new_rows(table_uri: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        fresh = new_distinct_rows(batch, table_uri)
        fresh.write.mode("append").partitionBy("month").parquet(table_uri)
    return sink


def read_history(spark: SparkSession, table_uri: str) -> DataFrame:
    return existing_rows(spark, table_uri).select(*COLUMNS)


def run_demand_dedupe(spark: SparkSession, source_folder: str, pattern: str, table_uri: str,
                      checkpoint_uri: str) -> DataFrame:
    stream = table_stream(spark, source_folder, pattern, DEMAND_SCHEMA)
    run_to_end(stream.writeStream.foreachBatch(append_new_rows(table_uri)), checkpoint_uri)
    return read_history(spark, table_uri)


def stream_demand_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The demand history of ``data_dir`` streamed into a fresh deduplicated table."""
    root = fresh_path(spark, "stream_demand_dedupe")
    return run_demand_dedupe(spark, data_dir, "demand_history.parquet", f"{root}/history",
                             f"{root}/checkpoint")
