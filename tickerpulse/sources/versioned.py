"""Tables that are replaced by writing a new version and moving a pointer.

A merge that reads a table and writes its new contents cannot overwrite the
files it is reading.  Each new content goes to a fresh version folder, whose
name is then added to ``_CURRENT``.  Readers use the newest name there.  Nothing
is deleted on the way, so a failed write leaves them on the previous version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.sources.drain import _exists


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The current version of the table at ``path``, or None before the first write."""
    path = path.rstrip("/")
    if not _exists(spark, f"{path}/_CURRENT"):
        return None
    version = spark.read.text(f"{path}/_CURRENT").agg(F.max("value")).first()[0]
    if version is None:
        return None
    return spark.read.parquet(f"{path}/{version}")


def write_version(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as a new version, name it in ``_CURRENT``, and return it read back."""
    spark = df.sparkSession
    path = path.rstrip("/")
    version = f"v{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%d%H%M%S%f')}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/{version}")
    spark.createDataFrame([(version,)], "v string").coalesce(1).write.mode("append").text(f"{path}/_CURRENT")
    return spark.read.parquet(f"{path}/{version}")
