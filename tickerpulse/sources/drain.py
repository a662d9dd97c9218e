"""Consumer groups over a table of topic records.

A topic is a table of records keyed by (topic, partition, offset), with
offsets growing without gaps inside each partition, like a Kafka log.  A
consumer group keeps, per (topic, partition), the next offset it has not yet
landed, in a small offsets table of its own.  A drain:

1. reads the committed offsets (one row per partition, broadcast);
2. selects the records at or past them (optionally only those published
   before a cut-off, i.e. those that existed at that instant);
3. writes them to the landing table under a run id derived from the
   committed offsets, so a drain that fails after landing and is retried
   overwrites its own earlier attempt instead of landing twice;
4. commits the new offsets as a new version of the offsets table.

A new group has no offsets and starts from the earliest record.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OFFSETS_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("next_offset", T.LongType()),
])


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the cluster's file system."""
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hpath))
    except Exception:
        pass
    try:
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).limit(1).collect()
        return True
    except Exception:
        return False


def offsets_path(root: str, group: str) -> str:
    return f"{root.rstrip('/')}/offsets/{group}"


def landing_path(root: str, group: str) -> str:
    return f"{root.rstrip('/')}/landing/{group}"


def committed_offsets(spark: SparkSession, root: str, group: str) -> tuple[DataFrame, int]:
    """The group's latest committed offsets and their version (0 when none)."""
    path = offsets_path(root, group)
    if not _exists(spark, path):
        return spark.createDataFrame([], OFFSETS_SCHEMA), 0
    versions = spark.read.parquet(path)
    latest = versions.agg(F.max("version").alias("v")).first()["v"]
    if latest is None:
        return spark.createDataFrame([], OFFSETS_SCHEMA), 0
    return (versions.where(F.col("version") == latest).select("topic", "partition", "next_offset"),
            int(latest))


def kafka_records(spark: SparkSession, servers: str, topics: tuple[str, ...], marks) -> DataFrame:
    """A batch read of Kafka topics from the committed offsets (earliest where none).

    Spark's Kafka source yields the same record columns as a record table, so
    the rest of a drain is the same for both back ends.  Needs the Kafka
    connector on the classpath.
    """
    starting = "earliest"
    per_topic: dict[str, dict[str, int]] = {}
    for r in marks or []:
        per_topic.setdefault(r["topic"], {})[str(r["partition"])] = int(r["next_offset"])
    if per_topic and all(t in per_topic for t in topics):
        # Records before the committed offsets are filtered out again after the
        # read, so starting earlier than needed is never wrong, only slower.
        starting = json.dumps({t: per_topic[t] for t in topics})
    return (spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", ",".join(topics)).option("startingOffsets", starting)
            .option("endingOffsets", "latest").load()
            .select("topic", "partition", "offset", "timestamp", "key", "value"))


def drain_records(spark: SparkSession, records: DataFrame | None, root: str, group: str,
                  topics: tuple[str, ...], before=None, commit: bool = True,
                  kafka_servers: str | None = None) -> tuple[DataFrame, int, str]:
    """Land the group's unread records of ``topics``; returns (landed rows, count, run id).

    ``records`` is a record table; with ``kafka_servers`` (and ``records``
    None) the records are read from Kafka starting at the committed offsets.
    ``before`` limits the drain to records published before that instant.
    ``commit=False`` lands without committing, as a drain that stops before
    its commit does; the next drain lands the same records again under the
    same run id, replacing them.
    """
    committed, _ = committed_offsets(spark, root, group)
    marks = committed.collect()  # one row per topic partition
    fingerprint = ";".join(sorted(f"{r['topic']}/{r['partition']}/{r['next_offset']}" for r in marks))
    bound = "" if before is None else str(before)
    run_id = hashlib.sha1(f"{group}|{','.join(topics)}|{fingerprint}|{bound}".encode()).hexdigest()[:16]

    if records is None:
        records = kafka_records(spark, kafka_servers, topics, marks)
    todo = records.where(F.col("topic").isin(*topics))
    if before is not None:
        todo = todo.where(F.col("timestamp") < F.lit(before))
    if marks:
        # One row per topic partition: a small, counted table.
        small = F.broadcast(committed) if len(marks) <= 100_000 else committed
        todo = (todo.join(small, ["topic", "partition"], "left")
                .where(F.col("offset") >= F.coalesce(F.col("next_offset"), F.lit(0)))
                .drop("next_offset"))
    todo = todo.select("topic", "partition", "offset", "timestamp", "key", "value")
    target = f"{landing_path(root, group)}/run_id={run_id}"
    todo.write.mode("overwrite").parquet(target)
    landed = spark.read.parquet(target)

    n = landed.count()
    if n and commit:
        commit_drain(landed, root, group)
    return landed.withColumn("run_id", F.lit(run_id)), n, run_id


def commit_drain(landed: DataFrame, root: str, group: str) -> None:
    """Move the group's offsets past the ``landed`` records.

    A job that builds something from a drain calls this once that is stored, so
    that a crash in between leaves the records unread.
    """
    committed, version = committed_offsets(landed.sparkSession, root, group)
    advanced = landed.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("_new"))
    merged = (committed.join(advanced, ["topic", "partition"], "full")
              .select("topic", "partition", F.greatest(F.col("next_offset"), F.col("_new")).alias("next_offset")))
    (merged.withColumn("version", F.lit(version + 1))
     .write.mode("append").partitionBy("version").parquet(offsets_path(root, group)))


def landed_records(spark: SparkSession, root: str, group: str) -> DataFrame:
    """Everything the group has landed so far, with its run id."""
    return spark.read.parquet(landing_path(root, group))
