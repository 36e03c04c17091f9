"""Keyed hospital table kept current as feed files stream in.

Each arriving row is cleaned like the batch cleaning; rows without a
readable day are dropped. A streaming aggregation keeps, per (location, day),
the largest value of every measure in Spark's fault-tolerant state store, so
the result depends neither on arrival order nor on batch boundaries, and
late rows are never dropped (no watermark). In update mode each batch emits
only the keys it changed; ``foreachBatch`` upserts them into the table's
change log, which is folded into a keyed version whenever many batches have
gathered (``tessera.streaming.changes``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.health import HOSPITAL_MEASURES, KEY, clean_hospital_feed
from tessera.session import fresh_path
from tessera.sources.schemas import HOSPITALIZATIONS_SCHEMA, apply_schema_by_position
from tessera.streaming.changes import fold_changes, read_latest, write_changes
from tessera.streaming.source import run_to_end, table_stream

KEYS = (KEY, "date")


def upsert_changes(table_uri: str):
    """``foreachBatch`` sink writing a batch's changed keys under its batch id."""
    return lambda batch, batch_id: write_changes(batch, table_uri, batch_id)


def read_keyed_table(spark: SparkSession, table_uri: str) -> DataFrame:
    """Current rows: the latest change of each key across committed batches."""
    return read_latest(spark, table_uri, KEYS).select(KEY, "date", *HOSPITAL_MEASURES)


def run_hospital_upsert(spark: SparkSession, source_folder: str, pattern: str, table_uri: str,
                        checkpoint_uri: str) -> DataFrame:
    """Processes every file present in the source, upserting into the table; returns it."""
    raw = table_stream(spark, source_folder, pattern, HOSPITALIZATIONS_SCHEMA)
    cleaned = clean_hospital_feed(apply_schema_by_position(raw, HOSPITALIZATIONS_SCHEMA))
    latest = (cleaned.where(F.col("date").isNotNull()).groupBy(KEY, "date")
              .agg(*[F.max(c).alias(c) for c in HOSPITAL_MEASURES]))
    writer = latest.writeStream.outputMode("update").foreachBatch(upsert_changes(table_uri))
    run_to_end(writer, checkpoint_uri)
    fold_changes(spark, table_uri, KEYS)
    return read_keyed_table(spark, table_uri)


def stream_hospital_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hospital feed of ``data_dir`` streamed into a fresh keyed table."""
    root = fresh_path(spark, "stream_hospital_upsert")
    return run_hospital_upsert(spark, data_dir, "hospitalizations.parquet", f"{root}/table",
                               f"{root}/checkpoint")


def _upsert_sql() -> str:
    from tessera.plans.health import CLEAN_HOSPITALIZATIONS_SQL
    return (f"SELECT location_key, date, {', '.join(f'max({c}) AS {c}' for c in HOSPITAL_MEASURES)} "
            f"FROM ({CLEAN_HOSPITALIZATIONS_SQL}) WHERE date IS NOT NULL GROUP BY location_key, date")


STREAM_HOSPITAL_UPSERT_SQL = _upsert_sql()
