"""Reading the raw input tables.

All inputs are Parquet tables named after what they hold (``posts``,
``screener``, ``post_labels``, ``topic_records``, ``lake_snapshot``,
``sentiment_loads``) inside one folder.  Reads are lazy and select no columns:
each job projects what it needs, so Catalyst prunes the scan and pushes its
filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerpulse.session import use_utc


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table."""
    use_utc(spark)
    return spark.read.parquet(table_path(base_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when a scan arrived in a single split.

    Parquet splits by row groups, so a small table written as one row group
    is read by one task, and the per-row text work (regexes over post texts)
    then runs on one core.  Only in that case are the rows dealt round-robin
    to as many partitions as the session has cores.  One split holds at most
    ``spark.sql.files.maxPartitionBytes``, so this shuffle stays small; any
    larger input passes through untouched.  Streams are left alone.
    """
    if df.isStreaming:
        return df
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        return df
    if splits != 1 or cores == 1:
        return df
    return df.repartition(cores)


def posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "posts")


def screener(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "screener")


def post_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "post_labels")


def topic_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "topic_records")


def lake_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "lake_snapshot")


def sentiment_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sentiment_loads")
