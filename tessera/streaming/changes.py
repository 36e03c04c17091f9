"""Tables kept as logs of changed rows, folded into keyed versions from time to time.

Every batch of a stream writes the rows it changed under its batch id. The
table is the latest change of each key. Folding publishes these latest rows as a
committed version, and later reads take that version and only the batches
after it. Batches already folded stay where they are, for the storage policy to remove.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.publish import committed_versions, publish


def write_changes(batch: DataFrame, table_uri: str, batch_id: int) -> None:
    """Writes a batch's changed rows; a repeated batch is written twice and counts once."""
    batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(
        f"{table_uri}/changes/batch={batch_id:012d}")


def _latest(spark: SparkSession, table_uri: str, keys: Sequence[str]) -> tuple[DataFrame, int]:
    """The latest change of each key with its ``batch_id``, and how many batches were read for it."""
    changes = spark.read.parquet(f"{table_uri}/changes")
    versions = committed_versions(spark, f"{table_uri}/keyed")
    if versions:
        keyed = spark.read.parquet(versions[-1])
        upto = keyed.agg(F.max("batch_id")).first()[0]
        changes = changes.where(F.col("batch") > (-1 if upto is None else upto))
    batches = changes.select("batch").distinct().count()
    changes = changes.drop("batch")
    if versions:
        changes = changes.unionByName(keyed)
    latest = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("batch_id")))
    return changes.withColumn("_rank", latest).where("_rank = 1").drop("_rank"), batches


def read_latest(spark: SparkSession, table_uri: str, keys: Sequence[str]) -> DataFrame:
    """The table's current rows."""
    return _latest(spark, table_uri, keys)[0].drop("batch_id")


def fold_changes(spark: SparkSession, table_uri: str, keys: Sequence[str], least_batches: int = 20) -> None:
    """Publishes a keyed version once ``least_batches`` batches have gathered since the last one."""
    rows, batches = _latest(spark, table_uri, keys)
    if batches >= least_batches:
        publish(rows, f"{table_uri}/keyed")
