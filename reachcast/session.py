"""Spark session settings and shared-folder helpers."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: adaptive execution re-plans joins and partition counts
# from runtime sizes, skew handling splits hot join partitions, and times are UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(app_name: str = "reachcast", master: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def shuffles_removed(spark: SparkSession):
    """Within this block, what a query shuffled is deleted as soon as the query has ended.

    Otherwise it stays on the executors' disks until the driver happens to collect its garbage,
    so a job of many queries keeps nearly all it ever shuffled. Needs Spark 4.1; older versions
    ignore the setting.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


def keep(df: DataFrame) -> DataFrame:
    """Persist an intermediate that several branches of one job read.

    Memory first, spilling to local disk; a lost executor's blocks are recomputed from
    lineage, so nothing is lost with it.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or stage intermediate tables write below it, so every
    executor can read what another wrote, and a lost executor loses nothing. The
    setting is fixed when the session starts; when it is absent a folder below
    ``spark.sql.warehouse.dir`` (shared storage on a cluster) becomes the checkpoint
    folder of the session, so later steps agree.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = sc.getCheckpointDir()
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/reachcast-work"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared folder for one run's staged table."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared folder and read it back.

    This cuts the lineage (later plans start from the written files, so they stay
    small) and survives the loss of any executor, unlike a cached copy.
    """
    spark = df.sparkSession
    path = fresh_path(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def read_steps(spark: SparkSession, folder: str, before: int) -> DataFrame | None:
    """What steps earlier than ``before`` stored in ``folder``, with their ``step``; None if
    nothing was stored yet."""
    try:
        return spark.read.parquet(folder).where(F.col("step") < before)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def release(*frames) -> None:
    """Unpersist cached DataFrames once the step that reads them is done."""
    for frame in frames:
        if isinstance(frame, DataFrame) and frame.is_cached:
            frame.unpersist()


def release_cached(obj) -> None:
    """Unpersist every cached DataFrame held in ``obj``'s attributes."""
    release(*vars(obj).values())
