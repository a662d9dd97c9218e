"""Honouring deletion events in stored data.

Posts, their labels and the daily rankings are stored by day.  A purge erases the removed posts and
their labels from the days that hold them, then recomputes the rankings of those days that had
counted a removed post.  All other files stay as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.operators import posts as P
from tickerpulse.operators.mentions import mention_pairs, symbol_keys
from tickerpulse.operators.search import DEFAULT_K, newest_k
from tickerpulse.plans import ranking as R
from tickerpulse.session import use_utc, work_folder
from tickerpulse.sources import tables
from tickerpulse.sources.days import erase_rows
from tickerpulse.sources.drain import _exists

REPORT = "day date, Symbol string, removed bigint, old_data string, new_data string"


def store_by_day(spark: SparkSession, base_dir: str, store: str) -> None:
    """Store posts, labels and the ranking of every day with posts in ``store``, where they are not there yet."""
    posts, screener = tables.posts(spark, base_dir), tables.screener(spark, base_dir)
    if not _exists(spark, f"{store}/posts"):
        posts.withColumn("day", P.utc_day(F.col("created_at"))).write.partitionBy("day").parquet(f"{store}/posts")
    if not _exists(spark, f"{store}/post_labels"):
        labels = tables.post_labels(spark, base_dir)
        labels.withColumn("day", P.utc_day(F.col("labelled_at"))).write.partitionBy("day").parquet(f"{store}/post_labels")
    if not _exists(spark, f"{store}/daily_ranking"):
        first, last = R.post_day_range(posts)
        if first is not None:
            ranking = R.daily_ranking(posts, screener, first, last)
            R.write_days(ranking, f"{store}/daily_ranking", [first + dt.timedelta(days=i) for i in range((last - first).days + 1)])


def purge(spark: SparkSession, store: str, deletions: DataFrame, screener: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Erase the posts named in ``deletions`` (``post_id``) from ``store``.

    Returns a row for each day and stock whose ranking had counted removed posts: their number, and the
    stock's label before and after (null where it no longer ranks).  Applying the same events again finds
    no such post and writes nothing.
    """
    use_utc(spark)
    if not _exists(spark, f"{store}/daily_ranking"):
        return spark.createDataFrame([], REPORT)
    gone = deletions.select(F.col("post_id").alias("id")).where("id is not null").distinct()
    posts = spark.read.parquet(f"{store}/posts")
    held = sorted(r[0] for r in posts.select("day", "id").join(gone, "id", "left_semi").select("day").distinct().collect())
    if not held:
        erase_rows(spark.read.parquet(f"{store}/post_labels"), f"{store}/post_labels", gone.withColumnRenamed("id", "post_id"), "post_id")
        return spark.createDataFrame([], REPORT)

    eligible = R.day_range_posts(posts.where(F.col("day").isin(held)).drop("day"), held[0], held[-1])
    counted = newest_k(mention_pairs(eligible, symbol_keys(screener), extra_cols=("day", "created_at")), ["day", "Symbol"], k)
    removed = counted.join(gone, "id", "left_semi").groupBy("day", "Symbol").agg(F.count("*").alias("removed"))
    before = R.read_days(spark, f"{store}/daily_ranking").select("day", "Symbol", F.col("data").alias("old_data"))
    report = f"{store}/purges/{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}"
    removed.join(before, ["day", "Symbol"], "left").write.parquet(report)  # kept: the posts it is counted from are about to go
    affected = spark.read.parquet(report)
    days = sorted(r[0] for r in affected.select("day").distinct().collect())

    erase_rows(spark.read.parquet(f"{store}/post_labels"), f"{store}/post_labels", gone.withColumnRenamed("id", "post_id"), "post_id")
    if days:  # ranked from what will remain, and stored before the posts go, so that a purge that dies here is done again
        rest = posts.where(F.col("day").isin(days)).drop("day").join(gone, "id", "left_anti")
        R.write_days(R.daily_ranking(rest, screener, days[0], days[-1], k=k, only_days=days), f"{store}/daily_ranking", days)
    erase_rows(posts, f"{store}/posts", gone, "id")
    after = R.read_days(spark, f"{store}/daily_ranking").select("day", "Symbol", F.col("data").alias("new_data"))
    return affected.join(after, ["day", "Symbol"], "left").select("day", "Symbol", "removed", "old_data", "new_data")


def purge_deleted_posts(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Apply ``post_deletions`` to the stored data in ``store``, which is filled from the tables first."""
    use_utc(spark)
    store = work_folder(spark, store, "purge")
    store_by_day(spark, base_dir, store)
    return purge(spark, store, tables.read_table(spark, base_dir, "post_deletions"), tables.screener(spark, base_dir))
