"""Publishing a table so that a rerun or a restart never shows partial or doubled rows.

Each run writes a new version folder ``<table>/v=<millis>-<id>``. Spark's
commit writes ``_SUCCESS`` only once every task has committed, and readers
take the newest version that has it. A stopped run leaves an uncommitted
folder that no reader sees; a rerun simply publishes a newer version. Older
versions are left in place (retention belongs to the storage policy), so no
run ever deletes output it did not write itself.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import work_root


def _fs(spark: SparkSession, uri: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def path_exists(spark: SparkSession, uri: str) -> bool:
    """Whether a file or folder is there; storage errors are raised, not taken for absence."""
    fs, path = _fs(spark, uri)
    return fs.exists(path)


def committed_versions(spark: SparkSession, table_uri: str) -> list[str]:
    """Committed version folders of a published table, oldest first."""
    fs, root = _fs(spark, table_uri)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(name)
    return [f"{table_uri.rstrip('/')}/{n}" for n in sorted(out)]


def publish(df: DataFrame, table_uri: str, fmt: str = "parquet") -> str:
    """Writes ``df`` as a new committed version of the table; returns its folder."""
    version = f"{table_uri.rstrip('/')}/v={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").format(fmt).save(version)
    return version


def read_published(spark: SparkSession, table_uri: str, fmt: str = "parquet") -> DataFrame:
    """The newest committed version of a published table."""
    versions = committed_versions(spark, table_uri)
    if not versions:
        raise FileNotFoundError(f"no committed version under {table_uri}")
    return spark.read.format(fmt).load(versions[-1])


def fingerprint(*tables: DataFrame) -> str:
    """A checksum of the tables' rows, whatever their order."""
    parts = []
    for table in tables:
        row = F.xxhash64(*table.columns)
        parts.append((table.dtypes, *table.agg(F.count("*"), F.bit_xor(row), F.sum(F.shiftright(row, 32))).first()))
    return sha256(repr(parts).encode()).hexdigest()[:32]


def published_once(spark: SparkSession, name: str, inputs: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table that ``make`` returns, made once for all jobs of this application that ask with the same ``inputs``.

    ``inputs`` is any text that stands for everything the table depends on.
    """
    key = sha256(f"{spark.sparkContext.applicationId} {inputs}".encode()).hexdigest()[:32]
    uri = f"{work_root(spark)}/tessera/{name}-{key}"
    if not committed_versions(spark, uri):
        publish(make(), uri)
    return read_published(spark, uri)
