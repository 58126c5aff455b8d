"""Session and workspace helpers.

Jobs that persist something (compacted tables, models, stream checkpoints,
run records) write below one workspace folder.  That folder is taken from the
session's ``spark.checkpoint.dir`` setting, which on a cluster names a shared
file system every executor can reach.  Only a local session without that
setting gets a fresh private folder, so tests run anywhere.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "seatcast", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and the UI off.

    ``shuffle_partitions`` is the upper bound of reduce partitions: size it so
    one partition holds a few hundred MB at the target scale (roughly total
    shuffle bytes / 256 MB; thousands on a large cluster).  AQE coalesces
    small partitions to the advisory size at runtime and splits skewed ones
    in joins.  Input splits are capped at 256 MB so a scan task's decoded
    rows fit comfortably in executor memory.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(256 << 20))
               .config("spark.sql.files.maxPartitionBytes", str(256 << 20))
               .config("spark.sql.session.timeZone", "UTC"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def workspace(spark: SparkSession) -> str:
    """Root folder for everything the jobs write.

    Uses ``spark.checkpoint.dir`` when set.  A local session without it gets a
    new private folder, recorded in the session so later calls agree.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="seatcast-")
        spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the workspace, e.g. ``work_path(spark, "models", key)``."""
    return "/".join([workspace(spark), "seatcast", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path below the workspace, one per call."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table`` written to the workspace and read back, so that reading it several
    times does not rebuild it."""
    path = fresh_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence check through the Hadoop file system of ``path``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf).exists(hpath)


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Names of the files and folders in ``folder`` that match a glob pattern."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder, pattern)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hpath)
    return [status.getPath().getName() for status in found or []]
