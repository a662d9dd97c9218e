"""Session settings and the shared work folder.

Every job pins the SQL session time zone to UTC, because posts, topic records
and day boundaries are all defined in UTC and Spark renders and truncates
timestamps in the session zone.

Jobs that keep files between stages (topics, landing tables, checkpoints,
snapshots) put them under the cluster's shared checkpoint folder, named by
``spark.checkpoint.dir``, unless the caller passes its own folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Make Spark render, parse and truncate timestamps in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def build_session(app_name: str = "tickerpulse", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A session with the settings these jobs expect.

    AQE stays on so that shuffle partitions coalesce and skewed joins split at
    run time; the UI is off because batch jobs have no use for it.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir:
        try:
            if not spark.sparkContext.getCheckpointDir():
                spark.sparkContext.setCheckpointDir(checkpoint_dir)
        except Exception:
            pass
    use_utc(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the setting is absent: job state must live on storage every
    executor and a restarted driver can reach, never on one machine's disk.
    """
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getConf().get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job state "
            "or pass work_dir explicitly")
    return root.rstrip("/")


def work_folder(spark: SparkSession, work_dir: str | None, job: str) -> str:
    """The folder that holds one job's files.

    With an explicit ``work_dir`` the caller owns the folder and reruns reuse
    it, which is what makes restarts resume.  Without one, a fresh folder is
    taken under the shared checkpoint folder.
    """
    if work_dir:
        return work_dir.rstrip("/")
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
