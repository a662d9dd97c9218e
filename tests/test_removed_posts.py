"""Deletion events take effect in streams and in stored data, whenever they arrive and however often they are applied."""

import glob
import os

import pytest
from compare import bag, data_dir
from pyspark.sql import functions as F

from tickerpulse.plans import post_jobs, purge, ranking_jobs
from tickerpulse.sources import tables
from tickerpulse.streaming import jobs, removals


@pytest.fixture(scope="module")
def events(spark):
    return tables.read_table(spark, data_dir("sf0.001"), "post_deletions")


@pytest.fixture(scope="module")
def remaining(spark, events, tmp_path_factory):
    """The tables without removed posts."""
    folder = str(tmp_path_factory.mktemp("remaining"))
    gone = events.select(F.col("post_id").alias("id"))
    tables.posts(spark, data_dir("sf0.001")).join(gone, "id", "left_anti").write.parquet(f"{folder}/posts.parquet")
    tables.screener(spark, data_dir("sf0.001")).write.parquet(f"{folder}/screener.parquet")
    return folder


@pytest.mark.parametrize("order", [("posts", "events"), ("events", "posts"), ("half", "events", "posts"), ("posts", "events", "events", "posts")])
def test_counts_take_back_removed_posts_in_any_order(spark, scratch, events, remaining, order):
    posts, stocks = tables.posts(spark, data_dir("sf0.001")), tables.screener(spark, data_dir("sf0.001"))
    for name, table in (("posts", posts), ("events", events)):
        table.limit(0).write.parquet(f"{scratch}/{name}")
    for arrival in order:  # each arrival is a run of its own, which resumes from the checkpoint
        part = {"posts": posts, "events": events, "half": posts.where("crc32(id) % 2 = 0")}[arrival]
        part.write.mode("append").parquet(f"{scratch}/{'events' if arrival == 'events' else 'posts'}")
        streams = [jobs.post_stream(spark, f"{scratch}/{name}", table.schema) for name, table in (("posts", posts), ("events", events))]
        counts = removals.stream_counts_with_deletions(*streams, stocks, scratch, f"{scratch}/ckpt")
    want = bag(post_jobs.daily_mention_counts(spark, remaining).select(*counts.columns).collect())
    assert want and bag(counts.collect()) == want


def test_a_ticker_and_a_day_without_posts_lose_their_rows(spark, scratch, events):
    posts, stocks = tables.posts(spark, data_dir("sf0.001")), tables.screener(spark, data_dir("sf0.001"))
    posts.write.parquet(f"{scratch}/posts")
    posts.select(F.col("id").alias("post_id"), F.col("created_at").alias("deleted_at"), "ingested_at").where("day(created_at) < 20").write.parquet(f"{scratch}/events")
    for _ in range(2):
        streams = [jobs.post_stream(spark, f"{scratch}/{name}", table.schema) for name, table in (("posts", posts), ("events", events))]
        counts = removals.stream_counts_with_deletions(*streams, stocks, scratch, f"{scratch}/ckpt")
    assert counts.count() and counts.where("day(day) < 20").count() == 0
    # Spark itself keeps the posts' state; a Python call for every post takes hours on large feeds.
    assert {r[0] for r in spark.read.format("state-metadata").load(f"{scratch}/ckpt").select("operatorName").collect()} == {"stateStoreSave"}


def files(folder):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{folder}/*/day=*/*.parquet")}


def test_purge_erases_posts_and_ranks_only_their_days_again(spark, scratch, events, remaining):
    base, store = data_dir("sf0.001"), f"{scratch}/store"
    purge.store_by_day(spark, base, store)
    before, stocks = files(store), tables.screener(spark, base)
    old = {(r["day"], r["Symbol"]): r["data"] for r in ranking_jobs.daily_lexicon_backfill(spark, base).collect()}
    report = purge.purge(spark, store, events, stocks).collect()
    after = files(store)

    left = tables.posts(spark, remaining)
    assert bag(spark.read.parquet(f"{store}/posts").select(*left.columns).select("id", "text").collect()) == bag(left.select("id", "text").collect())
    assert spark.read.parquet(f"{store}/post_labels").join(events, "post_id", "left_semi").count() == 0
    want = ranking_jobs.daily_lexicon_backfill(spark, remaining)
    new = {(r["day"], r["Symbol"]): r["data"] for r in want.collect()}
    assert bag(purge.R.read_days(spark, f"{store}/daily_ranking").collect()) == bag(want.collect())
    assert report and {(r["day"], r["Symbol"]): (r["old_data"], r["new_data"]) for r in report} == {
        (r["day"], r["Symbol"]): (old[r["day"], r["Symbol"]], new.get((r["day"], r["Symbol"]))) for r in report}
    assert {key for key in old if old[key] != new.get(key)} <= {(r["day"], r["Symbol"]) for r in report}

    day = max(r["day"] for r in report)
    as_of = f"{day.isoformat()}T23:59:59.999999Z"
    gone = events.select(F.col("post_id").alias("id"))
    kept = post_jobs.recent_posts_per_ticker(spark, base, as_of=as_of).where(F.to_date("created_at") == F.lit(day)).join(gone, "id", "left_semi")
    assert {r["Symbol"]: r["removed"] for r in report if r["day"] == day} == {r["Symbol"]: r["count"] for r in kept.groupBy("Symbol").count().collect()}

    ranked = {r["day"].isoformat() for r in report}
    assert all(after.get(f) == t for f, t in before.items() if "/daily_ranking/" in f and f.split("day=")[1][:10] not in ranked)
    assert purge.purge(spark, store, events.orderBy("post_id"), stocks).count() == 0
    assert files(store) == after
