"""Influence of accounts: a fixed share of it passes along replies, reposts and quotes until it settles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.operators.posts import distinct_posts

#: Share of an account's influence that it passes to the accounts it points to.
PASSED = 0.85
#: Largest relative change of any account's influence in the last step.  Later steps shrink by PASSED or
#: more, so that the distance to the solution is below PASSED / (1 - PASSED), about six, times this.
SETTLED = 2e-5


def account_links(posts: DataFrame) -> DataFrame:
    """How often each account points to another: ``author_id``, ``to`` and ``n``.

    A post points to the account it replies to, or else to the author of the post that it references first.
    Posts that point nowhere, or to their own author, give no link.
    """
    own = distinct_posts(posts.select("id", "author_id", "in_reply_to_user_id", F.get("referenced_tweets.id", F.lit(0)).alias("ref")))
    replies = own.where("in_reply_to_user_id is not null").select("author_id", F.col("in_reply_to_user_id").alias("to"))
    others = own.where("in_reply_to_user_id is null and ref is not null").select("author_id", "ref")
    # Many posts may reference one; their counts by author and post are small before they meet it.
    counted = others.groupBy("author_id", "ref").agg(F.count("*").alias("n"))
    found = counted.join(own.select(F.col("id").alias("ref"), F.col("author_id").alias("to")), "ref").select("author_id", "to", "n")
    links = replies.withColumn("n", F.lit(1).cast("bigint")).unionByName(found)
    return links.where("author_id <> to").groupBy("author_id", "to").agg(F.sum("n").alias("n"))


def author_influence(posts: DataFrame, passed: float = PASSED, settled: float = SETTLED) -> DataFrame:
    """``author_id`` and ``influence`` for every account that posts or is pointed to; all values sum to 1.

    An account passes ``passed`` of its influence to the accounts it points to, by the number of its posts
    pointing to each.  One that points nowhere shares this part among all accounts, and everyone shares the
    rest so.  Steps repeat until no value changes by more than ``settled`` of itself.  Each step is
    checkpointed, so a lost executor costs one step at most.
    """
    links = account_links(posts).checkpoint()
    out = links.groupBy("author_id").agg(F.sum("n").alias("all"))
    shares = links.join(out, "author_id").select("author_id", "to", (F.col("n") / F.col("all")).alias("share")).checkpoint()
    names = posts.select("author_id").unionByName(links.select(F.col("to").alias("author_id"))).where("author_id is not null").distinct()
    held = names.join(out.select("author_id", F.lit(True).alias("points")), "author_id", "left")
    accounts = held.count()
    if not accounts:
        return posts.sparkSession.createDataFrame([], "author_id bigint, influence double")
    held = held.select("author_id", F.coalesce("points", F.lit(False)).alias("points"), F.lit(1 / accounts).alias("influence"),
                       F.lit(1.0).alias("change")).checkpoint()
    while True:
        total, idle, change = held.agg(F.sum("influence"), F.coalesce(F.sum(F.when(~F.col("points"), F.col("influence"))), F.lit(0.0)), F.max("change")).first()
        if change <= settled:
            return held.select("author_id", (F.col("influence") / total).alias("influence"))
        received = (shares.join(held.select("author_id", "influence"), "author_id").groupBy(F.col("to").alias("author_id"))
                    .agg(F.sum(F.col("share") * F.col("influence")).alias("received")))
        everyone = (1 - passed + passed * idle) / accounts
        after = F.coalesce("received", F.lit(0.0)) * passed + everyone
        held = held.join(received, "author_id", "left").select(
            "author_id", "points", after.alias("influence"), (F.abs(after - F.col("influence")) / after).alias("change")).checkpoint()
