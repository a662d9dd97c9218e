"""Jobs over message topics: inspection, decoding, the stock dimension and landing."""

from __future__ import annotations


import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerpulse.session import use_utc, work_folder
from tickerpulse.sources import tables
from tickerpulse.sources import topics as TP
from tickerpulse.sources.drain import _exists, commit_drain, drain_records
from tickerpulse.sources.versioned import read_current, write_version

STOCK_ATTRIBUTES = ("Name", "Market_Cap", "Country", "Sector", "Industry")
LAKE_COLUMNS = ("Symbol", "data", "Name", "Market_Cap", "Country", "Sector", "Indutry")


def read_topic_values(spark: SparkSession, base_dir: str, topic: str = TP.POST_TOPIC) -> DataFrame:
    """Every record of one topic, value as text, nothing parsed or dropped."""
    return TP.read_topic_values(tables.topic_records(spark, base_dir), topic)


def decode_post_bundles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post-topic messages as bundle rows under the declared nested schema."""
    return TP.decode_post_bundles(tables.topic_records(spark, base_dir))


def decode_stock_messages(spark: SparkSession, base_dir: str, report_path: str | None = None) -> DataFrame:
    """Stock-topic messages as typed stock rows.

    Message fields that differ from the declared columns are reported in the table at
    ``report_path`` (a fresh folder under the shared checkpoint folder by default).
    """
    records = tables.topic_records(spark, base_dir)
    path = report_path or f"{work_folder(spark, None, 'stocks')}/field_report"
    TP.stock_field_report(records).coalesce(1).write.mode("overwrite").parquet(path)
    return TP.decode_stock_messages(records)


def quarantine_bad_messages(spark: SparkSession, base_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Records set aside with a reason, appended to a quarantine table.

    Returns this run's set-aside records.  ``quarantine_path`` defaults to a
    fresh folder under the shared checkpoint folder.
    """
    run = uuid.uuid4().hex
    bad = TP.quarantine_bad_messages(tables.topic_records(spark, base_dir)).withColumn("run_id", F.lit(run))
    path = quarantine_path or f"{work_folder(spark, None, 'quarantine')}/quarantine"
    bad.write.mode("append").parquet(path)
    return spark.read.parquet(path).where(F.col("run_id") == run).drop("run_id")


def duplicate_message_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages published more than once, with copies and first and last publish times."""
    return TP.duplicate_message_report(tables.topic_records(spark, base_dir))


def flatten_post_bundles(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per bundled post with its position and parsed timestamp."""
    return TP.flatten_post_bundles(decode_post_bundles(spark, base_dir))


def topic_run_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per publish day and topic: records, distinct values, empty bundles and bad records."""
    use_utc(spark)
    return TP.topic_run_audit(tables.topic_records(spark, base_dir))


def _stock_messages(records: DataFrame) -> DataFrame:
    usable = TP.usable(records, TP.STOCK_TOPIC)
    return (usable.select("partition", "offset", "timestamp", "value", *TP.stock_fields(F.col("text")))
            .where(F.col("Symbol").isNotNull()))


def latest_rows(messages: DataFrame) -> DataFrame:
    """One row per Symbol from its latest message (timestamp, partition, offset)."""
    fields = [c for c in TP.STOCK_FIELD_ORDER if c != "Symbol"]
    latest = F.max_by(F.struct(*fields, F.col("timestamp").alias("updated_at")),
                      F.struct("timestamp", "partition", "offset"))
    return (messages.groupBy("Symbol").agg(latest.alias("r"))
            .select("Symbol", *[F.col(f"r.{c}").alias(c) for c in fields], F.col("r.updated_at").alias("updated_at")))


def latest_stock_rows(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """The current stock dimension from the stock topic.

    The result is merged into the dimension table at ``table_path`` (a fresh
    folder under the shared checkpoint folder by default): known Symbols are
    updated, new ones inserted.  The merge takes the latest row per Symbol
    across old and new rows, so applying the same messages again, in any order
    or in batches, gives the same table.  Returns the merged table.
    """
    fresh = latest_rows(_stock_messages(tables.topic_records(spark, base_dir)))
    table_path = table_path or f"{work_folder(spark, None, 'stocks')}/stock_dimension"
    current = read_current(spark, table_path)
    merged = fresh
    if current is not None:
        tagged = (current.select(*fresh.columns).withColumn("_new", F.lit(0))
                  .unionByName(fresh.withColumn("_new", F.lit(1))))
        fields = [c for c in fresh.columns if c != "Symbol"]
        pick = F.max_by(F.struct(*fields), F.struct("updated_at", "_new"))
        merged = tagged.groupBy("Symbol").agg(pick.alias("r")).select(
            "Symbol", *[F.col(f"r.{c}").alias(c) for c in fields])
    return write_version(merged, table_path)


HISTORY_COLUMNS = ("Symbol", "valid_from", "valid_to", *STOCK_ATTRIBUTES)


def merge_stock_history(messages: DataFrame, history: DataFrame | None) -> DataFrame:
    """Merge stock messages into a dated history of attributes, closing the versions that end.

    ``messages`` has Symbol, timestamp, partition, offset, value and the attributes; those merged
    before are skipped, and so are exact repeats.  Each version remembers in ``seen`` the digests of
    its messages, so that repeats are known even after the topic has dropped the originals.  New
    messages of a Symbol must be later than its merged ones, as a topic read up to now has them.
    """
    order = ("timestamp", "partition", "offset")
    digest = F.xxhash64("value")
    fresh = messages.withColumn("digest", digest)
    if history is not None:
        known = history.select("Symbol", F.explode("seen").alias("digest"))
        fresh = fresh.join(known, ["Symbol", "digest"], "left_anti")
    fresh = (fresh.groupBy("Symbol", "digest").agg(F.min(F.struct(*order, *STOCK_ATTRIBUTES)).alias("m"))
             .select("Symbol", "m.*", F.array("digest").alias("seen")))
    if history is not None:  # the open version stands for all messages before
        open_now = history.where("valid_to is null")
        changed = fresh.select("Symbol").distinct()
        standing = open_now.join(changed, "Symbol", "left_semi").withColumnRenamed("valid_from", "timestamp").drop("valid_to")
        rest = history.where("valid_to is not null").unionByName(open_now.join(changed, "Symbol", "left_anti"))
        fresh = fresh.unionByName(standing, allowMissingColumns=True)
    by_time = Window.partitionBy("Symbol").orderBy(*[F.asc_nulls_first(c) for c in order])
    same = F.lit(True)
    for attribute in STOCK_ATTRIBUTES:
        same = same & F.col(attribute).eqNullSafe(F.lag(attribute).over(by_time))
    starts = (F.lag("timestamp").over(by_time).isNull() | ~same).cast("int")
    versions = fresh.withColumn("starts", starts).withColumn("version", F.sum("starts").over(by_time))
    first = F.min_by(F.struct(F.col("timestamp").alias("valid_from"), *STOCK_ATTRIBUTES), F.struct(*order))
    merged = versions.groupBy("Symbol", "version").agg(first.alias("v"), F.flatten(F.collect_list("seen")).alias("seen")).select("Symbol", "version", "v.*", "seen")
    following = F.lead("valid_from").over(Window.partitionBy("Symbol").orderBy("version"))
    merged = merged.withColumn("valid_to", following).select(*HISTORY_COLUMNS, "seen")
    return merged if history is None else merged.unionByName(rest)


def stock_dimension_history(spark: SparkSession, base_dir: str, history_path: str | None = None) -> DataFrame:
    """Dated versions of each stock's attributes, a new one whenever an attribute changes.

    New messages are merged into the history at ``history_path`` (a fresh folder under the shared
    checkpoint folder by default).  It outlives the messages it came from.
    """
    path = history_path or f"{work_folder(spark, None, 'stocks')}/stock_history"
    messages = _stock_messages(tables.topic_records(spark, base_dir))
    return write_version(merge_stock_history(messages, read_current(spark, path)), path).select(*HISTORY_COLUMNS)


def lake_rows(bundles: DataFrame, stocks: DataFrame) -> DataFrame:
    """Join bundles to stock rows on ticker = Symbol (case-sensitive), as lake rows.

    A NULL Symbol joins nothing; repeated messages on both sides multiply.
    """
    b = bundles.select(F.col("ticker").alias("Symbol"), F.col("data.text").alias("data"))
    s = stocks.select("Symbol", "Name", "Market_Cap", "Country", "Sector", F.col("Industry").alias("Indutry"))
    return b.join(s, "Symbol").select(*LAKE_COLUMNS)


def write_snapshot(lake: DataFrame, path: str) -> DataFrame:
    """Overwrite the unpartitioned snapshot, rows sorted by Symbol then data."""
    lake.orderBy("Symbol", "data").write.mode("overwrite").parquet(path)
    return lake.sparkSession.read.parquet(path)


def land_lake_snapshot(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                       group: str = "lake", post_topic: str = TP.POST_TOPIC,
                       stock_topic: str = TP.STOCK_TOPIC, drop_repeats: bool = False) -> DataFrame:
    """Drain both topics, decode, join on ticker and overwrite the lake snapshot.

    Positions are tracked per topic and consumer group under ``work_dir``;
    unusable records are quarantined there, never fatal.  Positions move only
    after the snapshot is written, and a run without new records leaves it as it is.
    """
    use_utc(spark)
    root = work_folder(spark, work_dir, "land")
    records = tables.topic_records(spark, base_dir)
    landed, new, _ = drain_records(spark, records, root, group, (post_topic, stock_topic), commit=False)
    if not new and _exists(spark, f"{root}/lake_snapshot"):
        return spark.read.parquet(f"{root}/lake_snapshot")
    lake = land_snapshot_from(landed, root, post_topic, stock_topic, drop_repeats)
    if new:
        commit_drain(landed, root, group)
    return lake


def land_snapshot_from(landed: DataFrame, root: str, post_topic: str, stock_topic: str,
                       drop_repeats: bool) -> DataFrame:
    """Build and overwrite the snapshot from one drain's landed records."""
    recs = landed.select("topic", "partition", "offset", "timestamp", "key", "value")
    if drop_repeats:
        recs = recs.dropDuplicates(["topic", "value"])
    recs = recs.withColumn("topic", F.when(F.col("topic") == post_topic, F.lit(TP.POST_TOPIC))
                           .when(F.col("topic") == stock_topic, F.lit(TP.STOCK_TOPIC)))
    TP.quarantine_bad_messages(recs).write.mode("append").parquet(f"{root}/quarantine")
    lake = lake_rows(TP.decode_post_bundles(recs), TP.decode_stock_messages(recs))
    return write_snapshot(lake, f"{root}/lake_snapshot")


def resume_topic_drain(spark: SparkSession, base_dir: str, cutoff=None, work_dir: str | None = None,
                       group: str = "landing") -> DataFrame:
    """Two drains of one consumer group: records before ``cutoff``, then the rest.

    Returns what the second drain lands.  ``cutoff`` defaults to 00:00 UTC of
    the day of the newest record, so the second drain holds that last day.
    """
    use_utc(spark)
    records = tables.topic_records(spark, base_dir)
    if cutoff is None:
        newest = records.agg(F.max("timestamp").alias("m")).first()["m"]
        from tickerpulse.operators.posts import utc
        cutoff = utc(newest).replace(hour=0, minute=0, second=0, microsecond=0)
    root = work_folder(spark, work_dir, "drain")
    topics = (TP.POST_TOPIC, TP.STOCK_TOPIC)
    drain_records(spark, records, root, group, topics, before=cutoff)
    landed, _, _ = drain_records(spark, records, root, group, topics)
    return landed.select("topic", "partition", "offset", TP.value_text(F.col("value")).alias("value"))
