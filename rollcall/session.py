"""Spark session settings and the shared work folder for written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every rollcall job relies on.  Adaptive execution re-plans joins at
# run time: it turns a join into a broadcast only when the measured shuffle
# output is below the threshold, splits skewed partitions (a hot phone or the
# walk-in desk parent), and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "rollcall",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster, leave ``master`` unset so that spark-submit decides, and size
    ``shuffle_partitions`` so one partition holds roughly 128-256 MB of shuffle
    data (AQE coalesces from there).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach.
    Where it is unset, a folder on the session's default file system is used,
    so a cluster never falls back to a machine's own disk.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        current = sc._jsc.sc().getCheckpointDir()
        if current.isDefined():
            root = current.get()
    if not root:
        root = _qualified(spark, f"/tmp/rollcall/{uuid.uuid4().hex}")
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(root)
    return root


def _qualified(spark: SparkSession, path: str) -> str:
    """``path`` on the session's default file system."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).makeQualified(hadoop_path).toString()


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one run's written tables, under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Like :func:`run_folder`, for working tables that only this application reads.

    The file system deletes the folder when the application ends: until then
    a DataFrame handed to the caller may still read it.
    """
    path = run_folder(spark, label)
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)
    return path
