"""Message topics: reading, validating, decoding, publishing and draining.

A topic record carries (topic, partition, offset, timestamp, key, value), with
the value one UTF-8 JSON object.  Post bundles travel on one topic and stock
rows on another.  Producers may emit the bare token ``NaN`` (not strict JSON),
retried runs publish every message again and a few values are cut off.

Two topic back ends are offered:

* a *file topic*: a Parquet table of records with gap-free offsets, appended
  by :func:`publish` and read by consumer groups (:mod:`tickerpulse.sources.drain`);
* a Kafka topic, through Spark's ``kafka`` sink, selected by passing
  ``kafka_servers``.  It needs the Kafka connector on the classpath and a
  reachable broker, neither of which the tests have.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerpulse.operators.numbering import number_rows

POST_TOPIC = "twitter_topic"
STOCK_TOPIC = "nasdaq_topic"

BUNDLE_POST = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("edit_history_tweet_ids", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("id", T.StringType()),
])
# The declared schema of a post bundle message.  A JSON array in a string field
# is kept as its compact JSON text.
BUNDLE_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("data", T.ArrayType(BUNDLE_POST)),
])
STOCK_TEXT_FIELDS = ("Symbol", "Name", "Last_Sale", "Pct_Change", "Country", "Sector", "Industry")
STOCK_DOUBLE_FIELDS = ("Net_Change", "Market_Cap", "IPO_Year")
STOCK_FIELD_ORDER = ("Symbol", "Name", "Last_Sale", "Net_Change", "Pct_Change", "Market_Cap",
                     "Country", "IPO_Year", "Volume", "Sector", "Industry")
# Field types of a stock message.
STOCK_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in STOCK_TEXT_FIELDS]
    + [T.StructField(f, T.DoubleType()) for f in STOCK_DOUBLE_FIELDS]
    + [T.StructField("Volume", T.LongType())])
RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("run_id", T.StringType()),
])
# A bare NaN as the value of a field.  The quote that ends a field's name is never
# escaped; inside a text every quote is, so NaN within texts does not match.
BARE_NAN = r"((?<!\\)\"\s*:\s*)NaN(?=\s*[,}])"
# created_at text of a bundled post.
BUNDLE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"
BUNDLE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def value_text(value: Column) -> Column:
    """A binary value as UTF-8 text; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def read_topic_values(records: DataFrame, topic: str = POST_TOPIC) -> DataFrame:
    """Every record of one topic: partition, offset, timestamp and the value as text."""
    return (records.where(F.col("topic") == F.lit(topic))
            .select("partition", "offset", "timestamp", value_text(F.col("value")).alias("value")))


def _strict_json(text: Column) -> Column:
    return F.try_parse_json(F.regexp_replace(text, BARE_NAN, "$1null"))


def _field_is_string(parsed: Column, field: str) -> Column:
    return F.schema_of_variant(F.variant_get(parsed, f"$.{field}", "variant")) == F.lit("STRING")


def with_verdict(records: DataFrame) -> DataFrame:
    """Add ``text`` (value as text) and ``reason`` (NULL when the record is usable).

    ``invalid_json``: not exactly one JSON object (bare NaN tokens allowed);
    ``no_ticker``: a bundle without a string ticker; ``no_symbol``: a stock
    row whose Symbol is not a string.
    """
    text = value_text(F.col("value"))
    parsed = _strict_json(F.col("text"))
    # The JSON parser stops after the first value.  In a list before a closing mark,
    # anything but one value shows as a list of another length.
    listed = F.try_variant_get(_strict_json(F.concat(F.lit("["), F.col("text"), F.lit(',"end"]'))), "$", "array<variant>")
    is_object = (F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
                 & F.coalesce(F.size(listed) == 2, F.lit(False)))
    reason = (F.when(~F.col("is_object"), F.lit("invalid_json"))
              .when((F.col("topic") == POST_TOPIC) & ~F.coalesce(_field_is_string(parsed, "ticker"), F.lit(False)),
                    F.lit("no_ticker"))
              .when((F.col("topic") == STOCK_TOPIC) & ~F.coalesce(_field_is_string(parsed, "Symbol"), F.lit(False)),
                    F.lit("no_symbol")))
    return (records.withColumn("text", text).withColumn("is_object", is_object)
            .withColumn("reason", reason.alias("reason")))


def quarantine_bad_messages(records: DataFrame) -> DataFrame:
    """Records set aside, with topic, partition, offset, value as text and reason."""
    return (with_verdict(records).where(F.col("reason").isNotNull())
            .select("topic", "partition", "offset", F.col("text").alias("value"), "reason"))


def usable(records: DataFrame, topic: str) -> DataFrame:
    """Records of ``topic`` that pass validation, with their value as ``text``."""
    return (with_verdict(records.where(F.col("topic") == F.lit(topic)))
            .where(F.col("reason").isNull()).drop("reason", "is_object"))


def parse_bundles(text: Column) -> Column:
    """A bundle message as (ticker, data) under the declared schema."""
    return F.from_json(text, BUNDLE_SCHEMA, {"allowNonNumericNumbers": "true"})


def decode_post_bundles(records: DataFrame) -> DataFrame:
    """Usable post-topic records as (partition, offset, ticker, data)."""
    return (usable(records, POST_TOPIC)
            .select("partition", "offset", parse_bundles(F.col("text")).alias("m"))
            .select("partition", "offset", "m.ticker", "m.data"))


def stock_fields(text: Column) -> list[Column]:
    """Typed stock fields from a message text.

    Doubles keep a bare NaN as NaN; in a text field it is NULL, so text fields
    are read from the message with NaN tokens turned into nulls.  Integers
    widen to double exactly.
    """
    raw = F.from_json(text, STOCK_SCHEMA, {"allowNonNumericNumbers": "true"})
    cleaned = F.from_json(F.regexp_replace(text, BARE_NAN, "$1null"), STOCK_SCHEMA)
    cols = []
    for f in STOCK_FIELD_ORDER:
        src = raw if f in STOCK_DOUBLE_FIELDS else cleaned
        cols.append(src[f].alias(f))
    return cols


#: What the messages' own types may be for a declared type.
FITTING = {"string": ("STRING",), "double": ("DOUBLE", "FLOAT", "DECIMAL", "BIGINT"), "bigint": ("BIGINT",)}


def _schema_fields(schema: str) -> list[tuple[str, str]]:
    """Names and types of the outermost fields in text such as ``OBJECT<a: BIGINT, b: ARRAY<STRING>>``."""
    depth, start, parts = 0, 0, []
    inner = schema[len("OBJECT<"):-1]
    for i, mark in enumerate(inner + ","):
        depth += (mark in "<(") - (mark in ">)")
        if mark == "," and not depth:
            parts.append(inner[start:i].strip())
            start = i + 1
    return [(name.strip("`"), kind) for name, _, kind in (p.rpartition(": ") if "<" not in p else p.partition(": ") for p in parts) if name]


def stock_field_report(records: DataFrame) -> DataFrame:
    """Fields of the stock messages that differ from the declared ones: ``field``, ``declared`` and ``found``.

    The messages' own fields and types are inferred in one aggregation over all of them.
    ``declared`` is null for a field that decoding leaves out, ``found`` for one that no
    message holds.  Nulls fit any type, and numbers fit a wider one.
    """
    parsed = _strict_json(F.col("text"))
    schema = usable(records, STOCK_TOPIC).agg(F.schema_of_variant_agg(parsed)).first()[0] or ""
    fields = records.sparkSession.createDataFrame(_schema_fields(schema), "field string, found string")
    declared = records.sparkSession.createDataFrame([(f.name, f.dataType.simpleString()) for f in STOCK_SCHEMA.fields], "field string, declared string")
    kind = F.regexp_extract("found", "^[A-Z]+", 0)
    fits = F.lit(False)
    for name, kinds in FITTING.items():
        fits = fits | ((F.col("declared") == name) & kind.isin(*kinds, "VOID"))
    return declared.join(fields, "field", "full").where(~F.coalesce(fits, F.lit(False))).select("field", "declared", "found")


def decode_stock_messages(records: DataFrame) -> DataFrame:
    """Usable stock-topic records as (partition, offset, typed stock fields)."""
    return usable(records, STOCK_TOPIC).select("partition", "offset", *stock_fields(F.col("text")))


def bundle_time(created: Column) -> Column:
    """A bundled post's ``created_at`` as a timestamp; NULL in any other form."""
    return F.when(created.rlike(BUNDLE_TIME_PATTERN), F.try_to_timestamp(created, F.lit(BUNDLE_TIME_FORMAT)))


def flatten_post_bundles(bundles: DataFrame) -> DataFrame:
    """One row per bundled post (NULL elements included) with pos and a real timestamp."""
    ts = bundle_time(F.col("p.created_at"))
    return (bundles.select("partition", "offset", "ticker", F.posexplode("data").alias("i", "p"))
            .select("partition", "offset", "ticker", (F.col("i") + 1).cast("bigint").alias("pos"),
                    F.col("p.id").alias("id"), F.col("p.text").alias("text"), ts.alias("created_at")))


def duplicate_message_report(records: DataFrame) -> DataFrame:
    """Messages published more than once, grouped by topic and exact value bytes.

    One scan and one shuffle; copies within a task are combined before it.
    """
    return (records.groupBy("topic", "value")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_seen"),
                 F.max("timestamp").alias("last_seen"))
            .where(F.col("copies") > 1)
            .select("topic", value_text(F.col("value")).alias("value"), "copies", "first_seen", "last_seen"))


def topic_run_audit(records: DataFrame) -> DataFrame:
    """Per publish day and topic: records, distinct values, empty bundles, bad records."""
    from tickerpulse.operators.posts import utc_day
    checked = with_verdict(records)
    parsed = _strict_json(F.col("text"))
    data_kind = F.schema_of_variant(F.variant_get(parsed, "$.data", "variant"))
    empty = ((F.col("topic") == POST_TOPIC) & F.col("is_object")
             & (data_kind.isNull() | (data_kind == "VOID")
                | (F.coalesce(F.array_size(F.try_variant_get(parsed, "$.data", "array<variant>")), F.lit(1)) == 0)))
    return (checked.withColumn("day", utc_day(F.col("timestamp")))
            .groupBy("day", "topic")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct("value").alias("distinct_values"),
                 F.sum(empty.cast("bigint")).alias("empty_bundles"),
                 F.sum(F.col("reason").isNotNull().cast("bigint")).alias("bad")))


# --- publishing and draining -------------------------------------------------

def topic_path(root: str, topic: str) -> str:
    return f"{root.rstrip('/')}/topics/{topic}"


def message_records(messages: DataFrame, topic: str, run_id: str, first_offset: int = 0,
                    published_at: dt.datetime | None = None) -> DataFrame:
    """Shape (value, seq) rows as topic records of one publish run.

    Offsets continue the topic's log from ``first_offset`` in ``seq`` order.
    ``messages`` is read twice, to count and to number them.
    """
    published_at = published_at or dt.datetime.now(dt.timezone.utc)
    numbered = number_rows(messages, F.floor(F.col("seq") / 1000), [F.col("seq"), F.col("value")], "_at")
    return numbered.select(
        F.lit(topic).alias("topic"),
        F.lit(0).cast("int").alias("partition"),
        (F.lit(first_offset) + F.col("_at") - 1).cast("bigint").alias("offset"),
        F.lit(published_at).cast("timestamp").alias("timestamp"),
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col("value"), "UTF-8").alias("value"),
        F.lit(run_id).alias("run_id"))


def read_topic(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """All records of a file topic (empty when nothing was published yet)."""
    from tickerpulse.sources.drain import _exists

    path = topic_path(root, topic)
    if not _exists(spark, path):
        return spark.createDataFrame([], RECORD_SCHEMA)
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def publish(messages: DataFrame, root: str | None, topic: str, run_id: str | None = None,
            kafka_servers: str | None = None) -> str:
    """Append one message per row (``value`` JSON text, ``seq`` order) to a topic.

    Returns the run id tagged on the records of a file topic.
    """
    run_id = run_id or uuid.uuid4().hex
    if kafka_servers:
        (messages.orderBy("seq").select(F.col("value").cast("binary").alias("value"))
         .write.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
         .option("topic", topic).save())
        return run_id
    spark = messages.sparkSession
    current = read_topic(spark, root, topic).agg(F.max("offset").alias("m")).first()["m"]
    first = 0 if current is None else int(current) + 1
    messages = messages.select("value", "seq").persist()
    try:
        message_records(messages, topic, run_id, first).write.mode("append").parquet(topic_path(root, topic))
    finally:
        messages.unpersist()
    return run_id
