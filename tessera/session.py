"""Session construction and the shared work folder.

Jobs that must write (exports, quarantine tables, lineage cuts, stream
checkpoints) write under the folder the cluster names in
``spark.checkpoint.dir``. On a cluster that folder must be on shared storage;
this module never invents a machine-local folder there. Only for a local
master with no setting (tests, a laptop) does it create a private temporary
folder and register it as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "tessera",
                  shuffle_partitions: int | None = None, driver_memory: str | None = None
                  ) -> SparkSession:
    """A session with the settings these jobs are tuned for.

    Adaptive execution re-plans joins and coalesces or splits skewed shuffle
    partitions at run time; the session time zone is UTC so that dates never
    shift; ANSI mode stays on (the jobs use ``try_*`` functions).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables: ``spark.checkpoint.dir``.

    If it is unset and the master is local, a fresh temporary folder is
    created and registered. On any other master an unset value is an error.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(_CHECKPOINT_KEY, None)
    if not configured:
        try:
            configured = spark.conf.get(_CHECKPOINT_KEY, None)
        except Exception:
            configured = None
    if not configured:
        configured = getattr(spark, "_tessera_work_root", None)
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs that write")
    local = tempfile.mkdtemp(prefix="tessera-work-")
    sc.setCheckpointDir(local)
    spark._tessera_work_root = local
    return local


#: Folders that this process has handed out for writing.
_OWN_PATHS: set[str] = set()


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work root, unique per call."""
    path = f"{work_root(spark)}/tessera/{name}-{uuid.uuid4().hex[:12]}"
    _OWN_PATHS.add(path)
    return path


def remove_written(spark: SparkSession, path: str) -> None:
    """Removes a folder that this process got from ``fresh_path``; any other path is an error."""
    if path not in _OWN_PATHS:
        raise ValueError(f"{path} was not written by this run")
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
    _OWN_PATHS.remove(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the work root and read it back.

    Cuts the lineage of an expensive intermediate that is read several times
    (for example a feature table fed to iterative training): a lost executor
    then re-reads files instead of recomputing windows and shuffles.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
