"""Daily units sold per store, maintained from the streamed demand feed.

Each batch first appends its new distinct rows to a deduplicated history
(as ``demand_dedupe`` does), then recomputes the totals of every (store, day)
the batch touched from that history and writes them to the totals change log
under its batch id. Late rows therefore correct the days they belong to. A
retried batch recomputes the same days from the same history, so a restart
never double counts; the table is the latest total of each (store, day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import fresh_path
from tessera.streaming.changes import fold_changes, read_latest, write_changes
from tessera.streaming.demand_dedupe import (DEMAND_SCHEMA, _with_month, existing_rows,
                                             new_distinct_rows, rows_of_months)
from tessera.streaming.source import run_to_end, table_stream

KEYS = ("store", "date")


def day_totals(history: DataFrame) -> DataFrame:
    """Total non-null sales and distinct items per (store, day) of a deduplicated history."""
    return history.groupBy("store", "date").agg(
        F.sum("sales").alias("total_sales"), F.count_distinct("item").alias("n_items"))


def update_totals(history_uri: str, totals_uri: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new_distinct_rows(batch, history_uri).write.mode("append").partitionBy("month").parquet(
            history_uri)
        touched = batch.select("store", "date").dropDuplicates()
        history = rows_of_months(existing_rows(spark, history_uri), _with_month(batch.select("date")))
        # Totals are far fewer than rows, so the touched days are picked from them.
        totals = day_totals(history)
        same = [totals[c].eqNullSafe(touched[c]) for c in KEYS]
        write_changes(totals.join(touched, same, "left_semi"), totals_uri, batch_id)
    return sink


def read_totals(spark: SparkSession, totals_uri: str) -> DataFrame:
    return read_latest(spark, totals_uri, KEYS).select("store", "date", "total_sales", "n_items")


def run_daily_store_totals(spark: SparkSession, source_folder: str, pattern: str, root: str
                           ) -> DataFrame:
    stream = table_stream(spark, source_folder, pattern, DEMAND_SCHEMA)
    sink = update_totals(f"{root}/history", f"{root}/totals")
    run_to_end(stream.writeStream.foreachBatch(sink), f"{root}/checkpoint")
    fold_changes(spark, f"{root}/totals", KEYS)
    return read_totals(spark, f"{root}/totals")


def stream_daily_store_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-day totals of the demand history of ``data_dir``, maintained as a stream."""
    return run_daily_store_totals(spark, data_dir, "demand_history.parquet",
                                  fresh_path(spark, "stream_daily_store_totals"))


STREAM_DAILY_STORE_TOTALS_SQL = """
SELECT store, date, sum(sales) AS total_sales, count(DISTINCT item) AS n_items
FROM (SELECT DISTINCT date, store, item, sales FROM demand_history)
GROUP BY store, date
"""
