"""Bursts of talk about a stock, kept current while posts stream in.

Posts are counted by ticker and hour.  An hour is busy when far more is said than in the week
before it, and adjoining busy hours form a burst.  A micro-batch counts only the days again that
its posts fall on, and judges only the hours again that these days can change: their own and
those of the week after.  Busy hours are few, so their table is written anew each time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.operators import posts as P
from tickerpulse.operators.mentions import clear_mention_pairs, symbol_keys
from tickerpulse.sources.days import replace_days
from tickerpulse.sources.drain import _exists
from tickerpulse.sources.versioned import read_current, write_version

#: Hours that make up what is usual, the least posts of a busy hour, and how many times the usual it must exceed.
USUAL, LEAST, TIMES = 168, 5, 3
PAIRS, COUNTS = "day date, Symbol string, hour bigint, id string", "day date, Symbol string, hour bigint, posts bigint"
BURSTS = "Symbol string, started_at timestamp, hours bigint, posts bigint, peak bigint"


def busy_hours(counts: DataFrame) -> DataFrame:
    """The rows of ``counts`` (``Symbol``, ``hour``, ``posts``; hours without posts left out) that are busy."""
    week = Window.partitionBy("Symbol").orderBy("hour").rangeBetween(-USUAL, -1)
    usual = F.coalesce(F.sum("posts").over(week), F.lit(0))
    return counts.withColumn("usual", usual).where((F.col("posts") >= LEAST) & (F.col("posts") * USUAL > TIMES * F.col("usual"))).drop("usual")


def join_hours(busy: DataFrame) -> DataFrame:
    """One row per run of adjoining busy hours of a ticker."""
    run = F.col("hour") - F.row_number().over(Window.partitionBy("Symbol").orderBy("hour"))
    return (busy.withColumn("run", run).groupBy("Symbol", "run")
            .agg(F.timestamp_seconds(F.min("hour") * 3600).alias("started_at"), F.count("*").alias("hours"), F.sum("posts").alias("posts"), F.max("posts").alias("peak"))
            .drop("run"))


def stream_mention_bursts(posts: DataFrame, screener: DataFrame, work_dir: str, checkpoint: str, language: str = P.DEFAULT_LANGUAGE) -> DataFrame:
    """Process what has arrived, and return the bursts (``Symbol``, ``started_at``, ``hours``, ``posts``, ``peak``).

    Late posts change past bursts; repeated posts and replayed batches change nothing.  The first week
    after the earliest post has nothing to compare with and is never busy.
    """
    spark, keys = posts.sparkSession, symbol_keys(screener)
    pairs_path, counts_path, busy_path, start_path = (f"{work_dir}/{name}" for name in ("hour_pairs", "hour_counts", "busy_hours", "first_posts"))

    def of_days(path: str, schema: str, days: list[dt.date]) -> DataFrame:
        return spark.read.schema(schema).parquet(path).where(F.col("day").isin(days))

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.agg(F.min("created_at").alias("t")).write.mode("append").parquet(start_path)
        own = clear_mention_pairs(P.qualifying(batch, language).where("created_at is not null"), keys)
        own = own.select(P.utc_day(F.col("created_at")).alias("day"), "Symbol", F.floor(F.unix_seconds("created_at") / 3600).alias("hour"), "id").persist()
        try:
            own.write.mode("append").partitionBy("day").parquet(pairs_path)
            touched = [r[0] for r in own.select("day").distinct().collect()]
        finally:
            own.unpersist()
        if not touched:
            return
        counts = of_days(pairs_path, PAIRS, touched).groupBy("day", "Symbol", "hour").agg(F.count_distinct("id").alias("posts"))
        replace_days(counts, counts_path, touched)
        reach = range(USUAL // 24 + 1)
        judged = sorted({day + dt.timedelta(days=i) for day in touched for i in reach})
        needed = sorted({day - dt.timedelta(days=i) for day in judged for i in reach})
        busy, stored = busy_hours(of_days(counts_path, COUNTS, needed)).where(F.col("day").isin(judged)), read_current(spark, busy_path)
        write_version(busy if stored is None else busy.unionByName(stored.where(~F.col("day").isin(judged))), busy_path)

    posts.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    start = spark.read.parquet(start_path).agg(F.unix_micros(F.min("t"))).first()[0] if _exists(spark, start_path) else None
    busy = read_current(spark, busy_path)
    if start is None or busy is None:
        return spark.createDataFrame([], BURSTS)
    return join_hours(busy.where(F.col("hour") * 3_600_000_000 >= start + USUAL * 3_600_000_000)).select("Symbol", "started_at", "hours", "posts", "peak")
