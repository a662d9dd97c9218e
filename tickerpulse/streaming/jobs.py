"""Structured Streaming jobs over the post feed.

The post source is a folder of Parquet files that grows as posts arrive
(``ingested_at`` order).  Every job runs with a checkpoint folder, so a
restarted query resumes at the last committed micro-batch, and writes
idempotently, so a replayed batch never double counts.

Repeats of a post id are identical and carry the same ``ingested_at``.  So a
micro-batch is compared with what is stored for its own ingestion days only,
however late or out of order its files come, and no post is ever too late.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerpulse.operators import posts as P
from tickerpulse.operators.mentions import SymbolKeys, mention_pairs, symbol_keys
from tickerpulse.operators.search import DEFAULT_K, bundle_posts, newest_k
from tickerpulse.plans import ranking as R
from tickerpulse.plans.ranking_jobs import bundle_messages, publish_order
from tickerpulse.session import use_utc
from tickerpulse.sources import topics as TP
from tickerpulse.sources.days import replace_days
from tickerpulse.sources.drain import _exists


def post_stream(spark: SparkSession, source_dir: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A streaming read of the post files in ``source_dir``."""
    use_utc(spark)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def append_new(rows: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows whose ``keys`` are not stored yet, filed by the day of ``ingested_at``.

    Only the stored days that ``rows`` touch are read.  A replayed batch finds
    all its rows there and appends nothing.
    """
    spark = rows.sparkSession
    rows = rows.dropDuplicates(keys).withColumn("ingested_day", F.to_date("ingested_at")).persist()
    try:
        new = rows
        if _exists(spark, path):
            days = [r[0] for r in rows.select("ingested_day").distinct().collect()]
            stored = spark.read.parquet(path).where(F.col("ingested_day").isin(days)).select(*keys)
            new = rows.join(stored, keys, "left_anti")
        new.write.mode("append").partitionBy("ingested_day").parquet(path)
    finally:
        rows.unpersist()


def _run(query_builder, checkpoint: str) -> None:
    query: StreamingQuery = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def stream_ticker_mentions(posts: DataFrame, screener: DataFrame, output_path: str, checkpoint: str) -> DataFrame:
    """Append each (id, Symbol, created_at) mention pair once to the table at ``output_path``.

    A redelivered post, or a replayed micro-batch, adds nothing.
    """
    keys = symbol_keys(screener)

    def append(batch: DataFrame, batch_id: int) -> None:
        pairs = mention_pairs(batch.select("id", "text", "created_at", "ingested_at"), keys, extra_cols=("created_at", "ingested_at"))
        append_new(pairs, output_path, ["id", "Symbol"])

    _run(posts.writeStream.foreachBatch(append), checkpoint)
    if not _exists(posts.sparkSession, output_path):
        return posts.sparkSession.createDataFrame([], "id string, Symbol string, created_at timestamp")
    return posts.sparkSession.read.parquet(output_path).select("id", "Symbol", "created_at")


def stream_dedupe_posts(posts: DataFrame, output_path: str, checkpoint: str,
                        columns: tuple[str, ...] = ("id", "text", "created_at", "author_id", "lang",
                                                    "ingested_at")) -> DataFrame:
    """Append every post to the table at ``output_path`` once."""
    _run(posts.select(*dict.fromkeys((*columns, "ingested_at"))).writeStream.foreachBatch(
        lambda batch, _: append_new(batch, output_path, ["id"])), checkpoint)
    if not _exists(posts.sparkSession, output_path):
        return posts.sparkSession.createDataFrame([], posts.select(*columns).schema)
    return posts.sparkSession.read.parquet(output_path).select(*columns)


def stream_daily_mention_counts(posts: DataFrame, screener: DataFrame, work_dir: str, checkpoint: str,
                                language: str = P.DEFAULT_LANGUAGE) -> DataFrame:
    """Keep per-day, per-ticker counts of qualifying posts and authors up to date.

    Each micro-batch appends its (day, Symbol, id, author) pairs to a pairs
    table partitioned by day and recounts only the days it touched, however
    old; the counts are distinct counts, so a replayed batch changes nothing.
    """
    spark = posts.sparkSession
    keys = symbol_keys(screener)
    pairs_path, counts_path = f"{work_dir}/mention_pairs", f"{work_dir}/daily_mention_counts"

    def merge(batch: DataFrame, batch_id: int) -> None:
        q = P.qualifying(batch, language).select("id", "text", "created_at", "author_id")
        pairs = (mention_pairs(q, keys, extra_cols=("created_at", "author_id"))
                 .withColumn("day", P.utc_day(F.col("created_at")))
                 .select("day", "Symbol", "id", "author_id")).persist()
        try:
            pairs.write.mode("append").partitionBy("day").parquet(pairs_path)
            touched = [r["day"] for r in pairs.select("day").distinct().collect()]
        finally:
            pairs.unpersist()
        if not touched:
            return
        recount = (spark.read.parquet(pairs_path).where(F.col("day").isin(touched))
                   .groupBy("day", "Symbol")
                   .agg(F.count_distinct("id").alias("posts"), F.count_distinct("author_id").alias("authors")))
        replace_days(recount, counts_path, touched)

    _run(posts.writeStream.foreachBatch(merge), checkpoint)
    if not _exists(spark, counts_path):
        return spark.createDataFrame([], "day date, Symbol string, posts bigint, authors bigint")
    return spark.read.parquet(counts_path).select("day", "Symbol", "posts", "authors")


def stream_daily_post_bundles(posts: DataFrame, screener: DataFrame, work_dir: str, checkpoint: str,
                              lag: dt.timedelta = P.DEFAULT_LAG, k: int = DEFAULT_K,
                              language: str = P.DEFAULT_LANGUAGE,
                              post_topic: str = TP.POST_TOPIC) -> DataFrame:
    """Publish each day's bundles once the day has closed, and again where late posts change them.

    A day D closes when the feed has passed D+1 00:00 (by ``ingested_at``).
    The ``k`` newest posts of each day and ticker are stored.  A micro-batch
    merges its own into them for the days it touches, so no older post is read
    again.  Bundles of closed days that differ from what was published before
    are published and take the old ones' place in the bundles table.
    """
    spark = posts.sparkSession
    keys: SymbolKeys = symbol_keys(screener)
    order = publish_order(screener)
    kept_path, bundles_path, clock_path = f"{work_dir}/newest_posts", f"{work_dir}/daily_bundles", f"{work_dir}/clock"

    def merge(batch: DataFrame, batch_id: int) -> None:
        first, last, now = batch.agg(*(f(c) for f, c in ((F.min, "created_at"), (F.max, "created_at"), (F.max, "ingested_at")))).first()
        if now is None:
            return
        before = None
        if _exists(spark, clock_path):
            before = P.utc(spark.read.parquet(clock_path).agg(F.max("t")).first()[0]).date()
        closing = max(P.utc(now).date(), before or dt.date.min)  # the first day that is still open
        touched = store_newest(batch, P.utc(first).date(), P.utc(last).date())
        closed = [before + dt.timedelta(days=i) for i in range((closing - before).days)] if before else []
        days = sorted(d for d in {*touched, *closed} if d < closing)
        if days and _exists(spark, kept_path):
            publish_changed(days)
        spark.createDataFrame([(now,)], "t timestamp").coalesce(1).write.mode("append").parquet(clock_path)

    def store_newest(batch: DataFrame, first: dt.date, last: dt.date) -> list[dt.date]:
        own = R.day_range_posts(batch, first, last, lag=lag, language=language, extra_cols=("edit_history_tweet_ids",))
        newest = R.kept_posts(own, keys, ["day"], k, carry=("edit_history_tweet_ids",)).drop("pos").persist()
        try:
            days = [r[0] for r in newest.select("day").distinct().collect()]
            both = newest
            if _exists(spark, kept_path):
                stored = spark.read.schema(newest.schema).parquet(kept_path).where(F.col("day").isin(days))
                both = newest.unionByName(stored.select(*newest.columns))
            if days:
                replace_days(newest_k(both, ["day", "Symbol"], k).drop("pos"), kept_path, days)
        finally:
            newest.unpersist()
        return days

    def publish_changed(days: list[dt.date]) -> None:
        kept = newest_k(spark.read.parquet(kept_path).where(F.col("day").isin(days)), ["day", "Symbol"], k)
        bundles = bundle_posts(kept, ("day",)).checkpoint()
        changed = bundles
        if _exists(spark, bundles_path):
            published = spark.read.schema(bundles.schema).parquet(bundles_path).where(F.col("day").isin(days))
            changed = bundles.join(published, ["day", "ticker", "data"], "left_anti")
        # One publish for all changed bundles; within it, messages follow day then ticker.
        TP.publish(bundle_messages(changed, order).withColumn("seq", F.col("seq") + F.col("_day_rank")), work_dir, post_topic)
        replace_days(bundles, bundles_path, days)

    _run(posts.writeStream.foreachBatch(merge), checkpoint)
    if not _exists(spark, bundles_path):
        return spark.createDataFrame([], "day date, ticker string, data array<struct<text:string,"
                                         "edit_history_tweet_ids:string,created_at:string,id:string>>")
    return spark.read.parquet(bundles_path).select("day", "ticker", "data")


__all__ = ["post_stream", "append_new", "stream_ticker_mentions", "stream_dedupe_posts",
           "stream_daily_mention_counts", "stream_daily_post_bundles"]
