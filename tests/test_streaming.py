"""Streaming jobs resume from their checkpoints without losing or repeating rows."""

import pytest
from pyspark.sql import functions as F

from compare import bag, data_dir
from tickerpulse.plans import post_jobs
from tickerpulse.sources import tables
from tickerpulse.streaming import jobs as SJ


def _feed_in_two_parts(spark, base):
    posts = tables.posts(spark, base)
    us = posts.withColumn("_us", F.unix_micros("ingested_at"))
    cut = us.approxQuantile("_us", [0.5], 0.0)[0]
    first = us.where(F.col("_us") <= cut).drop("_us")
    second = us.where(F.col("_us") > cut).drop("_us")
    return posts.schema, first, second


def test_mentions_stream_restarts_without_loss_or_repeats(spark, scratch):
    base = data_dir("sf0.001")
    src, out, ckpt = f"{scratch}/src", f"{scratch}/mentions", f"{scratch}/ckpt"
    schema, first, second = _feed_in_two_parts(spark, base)
    screener = tables.screener(spark, base)
    first.coalesce(1).write.parquet(f"{src}/part=0")
    SJ.stream_ticker_mentions(SJ.post_stream(spark, f"{src}/*", schema), screener, out, ckpt)
    second.coalesce(1).write.parquet(f"{src}/part=1")
    got = SJ.stream_ticker_mentions(SJ.post_stream(spark, f"{src}/*", schema), screener, out, ckpt)
    assert bag(got.collect()) == bag(post_jobs.ticker_mentions(spark, base).collect())


def test_daily_counts_stream_restarts_and_counts_late_posts(spark, scratch):
    base = data_dir("sf0.001")
    src, ckpt = f"{scratch}/src", f"{scratch}/ckpt"
    schema, first, second = _feed_in_two_parts(spark, base)
    screener = tables.screener(spark, base)
    first.coalesce(1).write.parquet(f"{src}/part=0")
    SJ.stream_daily_mention_counts(SJ.post_stream(spark, f"{src}/*", schema), screener, scratch, ckpt)
    second.coalesce(1).write.parquet(f"{src}/part=1")
    got = SJ.stream_daily_mention_counts(SJ.post_stream(spark, f"{src}/*", schema), screener, scratch, ckpt)
    assert bag(got.collect()) == bag(post_jobs.daily_mention_counts(spark, base).collect())


def test_dedupe_stream_restarts_and_keeps_each_id_once(spark, scratch):
    base = data_dir("sf0.001")
    src, out, ckpt = f"{scratch}/src", f"{scratch}/posts", f"{scratch}/ckpt"
    schema, first, second = _feed_in_two_parts(spark, base)
    first.coalesce(1).write.parquet(f"{src}/part=0")
    SJ.stream_dedupe_posts(SJ.post_stream(spark, f"{src}/*", schema), out, ckpt)
    second.coalesce(1).write.parquet(f"{src}/part=1")
    got = SJ.stream_dedupe_posts(SJ.post_stream(spark, f"{src}/*", schema), out, ckpt)
    want = post_jobs.dedupe_posts(spark, base).select(*got.columns)
    assert got.count() == got.select("id").distinct().count()
    assert bag(got.collect()) == bag(want.collect())


def test_daily_bundles_stream_restarts_and_republishes_changed_days(spark, scratch):
    from compare import assert_same_bag
    from tickerpulse.plans.duckdb_sql import STREAM_DAILY_POST_BUNDLES_SQL
    from tickerpulse.sources import topics as TP
    base = data_dir("sf0.001")
    src, ckpt = f"{scratch}/src", f"{scratch}/ckpt"
    schema, first, second = _feed_in_two_parts(spark, base)
    screener = tables.screener(spark, base)
    first.coalesce(1).write.parquet(f"{src}/part=0")
    SJ.stream_daily_post_bundles(SJ.post_stream(spark, f"{src}/*", schema), screener, scratch, ckpt)
    published_before = TP.read_topic(spark, scratch, TP.POST_TOPIC).count()
    second.coalesce(1).write.parquet(f"{src}/part=1")
    got = SJ.stream_daily_post_bundles(SJ.post_stream(spark, f"{src}/*", schema), screener, scratch, ckpt)
    assert TP.read_topic(spark, scratch, TP.POST_TOPIC).count() > published_before
    assert_same_bag(got, base, STREAM_DAILY_POST_BUNDLES_SQL)


@pytest.mark.parametrize("job", ["mentions", "posts", "counts"])
def test_streams_keep_posts_whose_files_come_in_reverse(spark, scratch, job):
    base = data_dir("sf0.001")
    src, ckpt = f"{scratch}/src", f"{scratch}/ckpt"
    schema, older, newer = _feed_in_two_parts(spark, base)
    screener = tables.screener(spark, base)
    run = {"mentions": lambda s: SJ.stream_ticker_mentions(s, screener, f"{scratch}/out", ckpt),
           "posts": lambda s: SJ.stream_dedupe_posts(s, f"{scratch}/out", ckpt),
           "counts": lambda s: SJ.stream_daily_mention_counts(s, screener, scratch, ckpt)}[job]
    want = {"mentions": post_jobs.ticker_mentions, "posts": post_jobs.dedupe_posts, "counts": post_jobs.daily_mention_counts}[job]
    for i, part in enumerate((newer, older, newer)):
        part.write.parquet(f"{src}/part={i}")
        got = run(SJ.post_stream(spark, f"{src}/*", schema))
    assert bag(got.collect()) == bag(want(spark, base).select(*got.columns).collect())
