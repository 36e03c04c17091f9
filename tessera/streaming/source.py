"""File-stream sources over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_stream(spark: SparkSession, folder: str, pattern: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the tables in ``folder`` whose names start with ``pattern``.

    A table may be one Parquet file or a folder of part files.
    New files dropped into the folder are picked up by later batches. A batch
    takes all files that wait, or at most ``max_files_per_trigger``. Where a
    batch is compared with what is stored, cutting a backlog into many batches
    would read the stored rows as many times.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}*")


def run_to_end(writer, checkpoint: str, timeout_s: float | None = None):
    """Starts a writer with ``availableNow``: process everything present, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query
