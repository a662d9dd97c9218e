"""Replayed rankings, backtests, influence and weighted votes against plain versions."""

import datetime as dt
import json
import random
from collections import defaultdict

import numpy as np
import pytest
from compare import bag, data_dir
from pyspark.sql import functions as F

from tickerpulse.operators import influence
from tickerpulse.plans import backtest, ranking_jobs, replay
from tickerpulse.sources import tables
from tickerpulse.sources import topics as TP

draw = random.Random(4)
START = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


def test_each_bundle_takes_the_first_stock_row_that_is_not_older(spark):
    at = lambda: START + dt.timedelta(minutes=draw.randrange(40))
    bundles = [(f"S{draw.randrange(4)}", at(), i % 3, i, i) for i in range(200)]
    stocks = [(f"S{draw.randrange(5)}", at(), i % 3, i, (i,)) for i in range(60)]
    found = replay.next_stock_rows(spark.createDataFrame(bundles, "Symbol string, timestamp timestamp, partition int, offset long, n int"),
                                   spark.createDataFrame(stocks, "Symbol string, timestamp timestamp, partition int, offset long, stock struct<i:int>"))
    want = {}
    for symbol, when, _, _, n in bundles:
        later = sorted((s[1:4], s[4][0]) for s in stocks if s[0] == symbol and s[1] >= when)
        if later:
            want[n] = later[0][1]
    assert {r["n"]: r["stock"]["i"] for r in found.collect()} == want


def test_replayed_rankings_ignore_retries(spark):
    # Messages made up for the test.
    post = lambda text, day: {"id": "1", "text": text, "created_at": f"2026-12-0{day}T10:00:00.000Z", "edit_history_tweet_ids": ["1"]}
    bundle = lambda ticker, *posts: (TP.POST_TOPIC, json.dumps({"ticker": ticker, "data": list(posts)}))
    stock = lambda symbol, cap: (TP.STOCK_TOPIC, json.dumps({"Symbol": symbol, "Name": symbol.lower(), "Market_Cap": cap, "Industry": "x"}))
    first = [bundle("A", post("bullish", 1), post("crash", 1)), stock("A", 1e9), bundle("B", post("crash", 1)), stock("B", 2e9), bundle("C", post("rally", 1)), (TP.POST_TOPIC, "{")]
    retry = [bundle("A", post("crash", 1)), stock("A", 7e9), bundle("B", post("bullish", 1)), stock("B", 8e9)]
    second = [bundle("B", post("so so", 2), post("old", 1)), stock("B", 3e9), bundle("A", {"created_at": "2026-12-02T10:00:00.000Z"}), stock("A", 1.0), bundle("D")]

    def rows(messages):
        return spark.createDataFrame([(topic, 0, i, START + dt.timedelta(hours=i), None, value.encode(), None) for i, (topic, value) in enumerate(messages)], TP.RECORD_SCHEMA)

    want = {(1, "A", "Positive", 1.0, 1), (1, "B", "Negative", 2.0, 2), (2, "B", "Neutral", 3.0, 1)}
    for messages in (first + second, first + retry + second):
        found = replay.replay_rankings(rows(messages)).collect()
        assert {(r["day"].day, r["Symbol"], r["data"], r["Market_Cap_B"], r["R"]) for r in found} == want


def test_backtest_equals_a_plain_loop(spark, scratch):
    days = [dt.date(2026, 12, d) for d in (1, 2, 3, 4, 7, 8, 9)]
    exports = [(d, f"S{i}", draw.choice(["$10.00", "$12.50", "$9.99", "$0.00", "", "$x", f"${draw.randint(1, 50)}"])) for d in days for i in range(12) if draw.random() < 0.9]
    loads = [(d - dt.timedelta(days=1), f"S{i}", draw.choice(["Positive", "Neutral", "Negative", None]), None, None, None) for d in days for i in range(12)]
    spark.createDataFrame(exports, "export_date date, Symbol string, Last_Sale string").write.parquet(f"{scratch}/screener_exports.parquet")
    spark.createDataFrame(loads, "load_date date, Symbol string, data string, Sector string, Country string, Market_Cap_B double").write.parquet(f"{scratch}/sentiment_loads.parquet")

    def number(text):
        try:
            return max(0.0, float(text.removeprefix("$")))
        except ValueError:
            return 0.0

    prices, growth, want = {(d, s): number(p) for d, s, p in exports}, 1.0, []
    for day, following in zip(days, days[1:]):
        sides = defaultdict(list)
        for when, symbol, label, *_ in loads:
            a, b = prices.get((day, symbol), 0), prices.get((following, symbol), 0)
            if when == day - dt.timedelta(days=1) and a and b:
                sides[label].append(b / a - 1)
        long, short = sides["Positive"], sides["Negative"]
        if long or short:
            means = [sum(x) / len(x) if x else None for x in (long, short)]
            growth *= 1 + (means[0] or 0) - (means[1] or 0)
            want.append((day, len(long), len(short), *means, (means[0] or 0) - (means[1] or 0), growth))
    found = backtest.backtest_daily_ranking(spark, scratch)
    assert len(want) > 3 and bag(found.select("trade_date", "longs", "shorts", "long_return", "short_return", "spread", "growth").collect()) == bag(want)


def posts_of(spark, rows):
    return spark.createDataFrame(rows, "id string, author_id long, in_reply_to_user_id long, referenced_tweets array<struct<type:string,id:string>>")


def test_influence_is_near_the_exact_solution(spark):
    # A hub, a chain, accounts that point nowhere or to themselves, repeated rows and references to unknown posts.
    rows = [(str(i), draw.randrange(40), draw.choice([None, 0, 0, draw.randrange(60)]), [("quoted", str(draw.randrange(400)))] if i % 2 else None) for i in range(300)]
    rows += [(str(1000 + i), 100 + i, 101 + i, None) for i in range(12)] + rows[:20]
    found = {r["author_id"]: r["influence"] for r in influence.author_influence(posts_of(spark, rows)).collect()}
    authors, links = {r[0]: r[1] for r in rows}, defaultdict(int)
    for _, author, reply, refs in dict((r[0], r) for r in rows).values():
        to = reply if reply is not None else authors.get(refs[0][1]) if refs else None
        if to is not None and to != author:
            links[author, to] += 1
    names = sorted({r[1] for r in rows} | {to for _, to in links})
    place, n = {a: i for i, a in enumerate(names)}, len(names)
    passes = np.zeros((n, n))
    for (author, to), count in links.items():
        passes[place[to], place[author]] = count
    total = passes.sum(0)
    passes = np.where(total > 0, passes / np.where(total > 0, total, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * passes, np.full(n, 0.15 / n))
    assert sorted(found) == names and sum(found.values()) == pytest.approx(1)
    assert max(abs(found[a] / exact[place[a]] - 1) for a in names) < 1e-3


def test_influence_of_nobody_and_of_accounts_that_point_nowhere(spark):
    assert influence.author_influence(posts_of(spark, [])).count() == 0
    found = influence.author_influence(posts_of(spark, [("1", 1, None, None), ("2", 2, 2, None)])).collect()
    assert {r["author_id"]: round(r["influence"], 9) for r in found} == {1: 0.5, 2: 0.5}


def test_weighted_votes(spark, scratch):
    base = data_dir("sf0.01")
    as_of = dt.datetime(2026, 12, 20, tzinfo=dt.timezone.utc)
    found = ranking_jobs.author_weighted_ranking(spark, base, as_of).collect()
    plain = {r["Symbol"]: (r["data"], r["R"]) for r in ranking_jobs.lexicon_sentiment_ranking(spark, base, as_of).collect()}
    assert found and {r["Symbol"]: (r["plain_data"], r["plain_R"]) for r in found} == plain
    assert [r["R"] for r in sorted(found, key=lambda r: (-r["score"], r["Symbol"]))] == list(range(1, len(found) + 1))
    drawn = defaultdict(int)
    for r in tables.posts(spark, base).where(F.col("created_at") < F.lit(as_of - dt.timedelta(seconds=30))).dropDuplicates(["id"]).select("author_id", "public_metrics").collect():
        drawn[r["author_id"]] += sum(x or 0 for x in r["public_metrics"] or ())
    kept = replay_votes(spark, base, as_of)
    for r in found:
        weight = defaultdict(int)
        for label, author, _ in kept[r["Symbol"]]:
            weight[label] += 1 + drawn[author]
        newest = {label: max(when for x, _, when in kept[r["Symbol"]] if x == label) for label in weight}
        assert (r["data"], r["weight"]) == (max(weight, key=lambda x: (weight[x], newest[x])), sum(weight.values()))


def replay_votes(spark, base, as_of):
    from tickerpulse.plans import post_jobs
    labels = {r["id"]: r["label"] for r in post_jobs.lexicon_label_probabilities(spark, base).select("id", "label").collect()}
    authors = {r["id"]: r["author_id"] for r in tables.posts(spark, base).select("id", "author_id").collect()}
    kept = defaultdict(list)
    for r in post_jobs.recent_posts_per_ticker(spark, base, as_of=as_of).collect():
        kept[r["Symbol"]].append((labels[r["id"]], authors[r["id"]], (r["created_at"], int(r["id"]))))
    return kept
