"""Operators over the posts table: windows, eligibility, repeats and versions.

Posts are redelivered (a repeated id is an exact copy of its row), edited
(each version has its own id and the full edit chain), and some arrive days
after they were written.  These operators turn that raw feed into the sets the
daily run works on.  Filters on ``created_at`` and ``lang`` are plain
comparisons against literals, so Spark pushes them into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions.numbers import id_number

DAY = dt.timedelta(days=1)
DEFAULT_LOOKBACK = dt.timedelta(days=1)
DEFAULT_LAG = dt.timedelta(seconds=30)
DEFAULT_LANGUAGE = "en"
# Types in referenced_tweets that make a post a reply or a repost rather than an original.
NON_ORIGINAL_TYPES = ("replied_to", "retweeted")
# Types in referenced_tweets that make a post point to the post it quotes or reposts.
POINTER_TYPES = ("quoted", "retweeted")


def utc(ts: dt.datetime | str) -> dt.datetime:
    """A timezone-aware UTC datetime from a datetime or an ISO string."""
    if isinstance(ts, str):
        ts = dt.datetime.fromisoformat(ts.replace("Z", "+00:00"))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return ts.astimezone(dt.timezone.utc)


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def day_start(day: Column) -> Column:
    """00:00 UTC of a date, as a timestamp."""
    return F.timestamp_micros(F.unix_date(day).cast("bigint") * F.lit(86_400_000_000))


def lookback_bounds(as_of: dt.datetime | str, lookback: dt.timedelta = DEFAULT_LOOKBACK,
                    lag: dt.timedelta = DEFAULT_LAG) -> tuple[dt.datetime, dt.datetime]:
    """The search window of a run at ``as_of``: ``[as_of - lookback, as_of - lag)``."""
    a = utc(as_of)
    return a - lookback, a - lag


def lookback_bound_strings(as_of: dt.datetime | str, lookback: dt.timedelta = DEFAULT_LOOKBACK,
                           lag: dt.timedelta = DEFAULT_LAG) -> tuple[str, str]:
    """The window bounds as whole-second ISO strings, as a search request takes them."""
    start, end = lookback_bounds(as_of, lookback, lag)
    fmt = "%Y-%m-%dT%H:%M:%SZ"
    return start.strftime(fmt), end.strftime(fmt)


def latest_day_as_of(posts: DataFrame) -> dt.datetime:
    """Default run time: 00:00 UTC of the day of the newest post.

    A daily run at that instant ranks the last complete day before it.  This
    reads one column of the table and returns a single value to the driver.
    """
    row = posts.select(F.max("created_at").alias("m")).first()
    newest = row["m"] if row else None
    if newest is None:
        return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    newest = utc(newest)
    return newest.replace(hour=0, minute=0, second=0, microsecond=0)


def resolve_as_of(posts: DataFrame, as_of) -> dt.datetime:
    """``as_of`` as a UTC datetime, or the default run time when it is None."""
    return utc(as_of) if as_of is not None else latest_day_as_of(posts)


def is_original(referenced: Column) -> Column:
    """True unless the post's references make it a reply or a repost; quotes stay."""
    hit = F.exists(F.coalesce(referenced, F.array().cast("array<struct<type:string,id:string>>")),
                   lambda r: r["type"].isin(*NON_ORIGINAL_TYPES))
    return ~hit


def in_window(ts: Column, start: dt.datetime, end: dt.datetime) -> Column:
    """``start <= ts < end``, against literals so the scan can skip row groups."""
    return (ts >= F.lit(start)) & (ts < F.lit(end))


def qualifying(posts: DataFrame, language: str = DEFAULT_LANGUAGE) -> DataFrame:
    """Posts in the language (exact match; NULL fails) that are originals or quotes."""
    return posts.where((F.col("lang") == F.lit(language)) & is_original(F.col("referenced_tweets")))


def window_posts(posts: DataFrame, as_of, lookback: dt.timedelta = DEFAULT_LOOKBACK,
                 lag: dt.timedelta = DEFAULT_LAG, language: str = DEFAULT_LANGUAGE) -> DataFrame:
    """Qualifying posts of one run's window, repeats not yet removed."""
    start, end = lookback_bounds(as_of, lookback, lag)
    return qualifying(posts.where(in_window(F.col("created_at"), start, end)), language)


def distinct_posts(posts: DataFrame) -> DataFrame:
    """Posts (or a projection of them) with repeats removed.

    Rows that share an id are identical copies, so dropping identical rows
    leaves one row per id.  Grouping on the columns themselves plans as a
    hash aggregation, combined map-side, instead of the sort that keeping
    the first row per id would need for text columns.
    """
    return posts.distinct()


def eligible_posts(posts: DataFrame, as_of, lookback: dt.timedelta = DEFAULT_LOOKBACK,
                   lag: dt.timedelta = DEFAULT_LAG, language: str = DEFAULT_LANGUAGE) -> DataFrame:
    """One row per distinct id of the run's window: id, text, created_at, author_id."""
    return (window_posts(posts, as_of, lookback, lag, language)
            .select("id", "text", "created_at", "author_id")
            .transform(distinct_posts))


def dedupe_posts(posts: DataFrame) -> DataFrame:
    """One row per post id, all columns.  Repeats of an id are identical rows."""
    return distinct_posts(posts)


def latest_post_versions(posts: DataFrame) -> DataFrame:
    """One row per edit chain with its latest version.

    The chain is the first id of ``edit_history_tweet_ids``; the latest version
    has the longest history, ties going to the larger id as an integer.
    """
    versions = (posts.select("id", "text", "created_at", "edit_history_tweet_ids")
                .withColumn("chain_id", F.get(F.col("edit_history_tweet_ids"), 0))
                .withColumn("versions", F.size("edit_history_tweet_ids").cast("bigint")))
    best = F.max_by(F.struct("id", "text", "created_at", "versions"),
                    F.struct(F.col("versions"), id_number(F.col("id"))))
    return (versions.groupBy("chain_id").agg(best.alias("v"))
            .select("chain_id", "v.id", "v.text", "v.created_at", "v.versions"))


def late_post_report(posts: DataFrame) -> DataFrame:
    """Posts that reached the table after the run of their day had read it.

    The run for UTC day D reads the table at D+1 00:00, so a post is late when
    ``ingested_at`` is at or after the start of the day after its creation day.
    """
    day = utc_day(F.col("created_at"))
    delay = F.floor((F.unix_micros("ingested_at") - F.unix_micros("created_at")) / F.lit(1_000_000))
    return (posts.select("id", "created_at", "ingested_at")
            .withColumn("day", day)
            .where(F.col("ingested_at") >= day_start(F.date_add(F.col("day"), 1)))
            .dropDuplicates(["id"])
            .select("id", "day", "created_at", "ingested_at", delay.cast("bigint").alias("delay_seconds")))


def pointer_edges(posts: DataFrame) -> DataFrame:
    """(id, target) for each distinct post that quotes or reposts another."""
    pointing = F.filter(F.col("referenced_tweets"), lambda r: r["type"].isin(*POINTER_TYPES))
    return (posts.select("id", F.get(pointing, 0).alias("ref"))
            .where(F.col("ref").isNotNull())
            .select("id", F.col("ref.id").alias("target"))
            .transform(distinct_posts))


# Largest number of pointing posts whose jump table is broadcast in each round.
MAX_BROADCAST_JUMPS = 2_000_000


def resolve_quote_chains(posts: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Follow quotes and reposts back to their source post.

    Pointer jumping: each round joins the current jumps with themselves, so a
    chain of length L resolves in about log2(L) joins instead of L.  A jump
    stops at the first id that points nowhere (or is not in the table).  The
    jump table has one row per pointing post; it is counted once and
    broadcast when small, else the rounds are shuffle joins, where AQE splits
    a hot target (a post reposted by very many).  Every round is checkpointed
    to keep the plan short.
    """
    edges = pointer_edges(posts)
    jumps = edges.select("id", F.col("target").alias("jump"), F.lit(1).cast("bigint").alias("hops"))
    jumps = jumps.checkpoint()
    small = jumps.count() <= MAX_BROADCAST_JUMPS
    for _ in range(max_rounds):
        nxt = jumps.select(F.col("id").alias("mid"), F.col("jump").alias("jump2"),
                           F.col("hops").alias("hops2"))
        if small:
            nxt = F.broadcast(nxt)
        stepped = (jumps.join(nxt, jumps["jump"] == nxt["mid"], "left")
                   .select("id",
                           F.coalesce(F.col("jump2"), F.col("jump")).alias("jump"),
                           (F.col("hops") + F.coalesce(F.col("hops2"), F.lit(0))).alias("hops"),
                           F.col("mid").isNotNull().alias("moved"))
                   .checkpoint())
        jumps = stepped.drop("moved")
        if stepped.where(F.col("moved")).limit(1).count() == 0:
            break
    return jumps.select("id", F.col("jump").alias("root_id"), "hops")
