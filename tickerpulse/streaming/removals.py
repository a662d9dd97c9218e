"""Daily mention counts that take back the mentions of removed posts.

Posts and deletion events are two streams that meet in one streaming aggregation, keyed by post.
Its state remembers what a post was counted for, and whether it was removed, for as long as the
stream runs.  A deletion may therefore come before its post, with it or long after it.  Each
micro-batch yields the posts it changed, as they are now, and only the days they fall on are
counted again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.operators import posts as P
from tickerpulse.operators.mentions import mention_pairs, symbol_keys
from tickerpulse.sources.days import replace_days
from tickerpulse.sources.drain import _exists

#: A post as a micro-batch left it.
CHANGED = "id string, removed boolean, author_id long, symbols array<string>, day date, batch bigint"
#: Files per day and batch, so that several tasks write a day's posts.
FILES = 4


def stream_counts_with_deletions(posts: DataFrame, deletions: DataFrame, screener: DataFrame, work_dir: str, checkpoint: str,
                                 language: str = P.DEFAULT_LANGUAGE) -> DataFrame:
    """Process what both streams hold, and return the counts (``day``, ``Symbol``, ``posts``, ``authors``).

    ``deletions`` has ``post_id``.  Call it again with the same folders when more has arrived; it resumes
    from its checkpoint.  Each batch's posts are filed under the batch, so a replayed batch replaces its
    own.  The state holds one short entry for each post with a listed ticker and each removed id; set
    ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider where that outgrows memory.
    """
    spark = posts.sparkSession
    changed_path, counts_path = f"{work_dir}/changed_posts", f"{work_dir}/counts_with_deletions"
    mentions = mention_pairs(P.qualifying(posts, language).select("id", "text", "created_at", "author_id"), symbol_keys(screener),
                             extra_cols=("created_at", "author_id"))
    events = mentions.select("id", F.lit(False).alias("removed"), P.utc_day(F.col("created_at")).alias("day"), "Symbol", "author_id")
    removals = deletions.select(F.col("post_id").alias("id"), F.lit(True).alias("removed"))
    changed = events.unionByName(removals, allowMissingColumns=True).groupBy("id").agg(
        F.bool_or("removed").alias("removed"), F.min("author_id").alias("author_id"), F.collect_set("Symbol").alias("symbols"), F.min("day").alias("day"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        # A removed id without a day is no post that was ever counted.
        own = batch.where("day is not null").withColumn("batch", F.lit(batch_id).cast("long")).repartition("day", F.pmod(F.hash("id"), F.lit(FILES)))
        own.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(changed_path)
        if not _exists(spark, changed_path):
            return
        stored = spark.read.schema(CHANGED).parquet(changed_path)
        days: list[dt.date] = [r[0] for r in stored.where(F.col("batch") == batch_id).select("day").distinct().collect()]
        if not days:
            return
        # Batches may hold a post again, delivered once more or removed.
        mentions = stored.where(F.col("day").isin(days)).select("day", "id", "author_id", "removed", F.explode("symbols").alias("Symbol"))
        by_post = mentions.groupBy("day", "Symbol", "author_id", "id").agg(F.bool_or("removed").alias("removed")).where("not removed")
        by_author = by_post.groupBy("day", "Symbol", "author_id").agg(F.count("*").alias("posts"))
        counts = by_author.groupBy("day", "Symbol").agg(F.sum("posts").alias("posts"), F.count("author_id").alias("authors")).persist()
        replace_days(counts.repartition("day"), counts_path, days)
        counts.unpersist()

    (changed.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    counts = "day date, Symbol string, posts bigint, authors bigint"
    if not _exists(spark, counts_path):
        return spark.createDataFrame([], counts)
    return spark.read.schema(counts).parquet(counts_path).select("day", "Symbol", "posts", "authors")
