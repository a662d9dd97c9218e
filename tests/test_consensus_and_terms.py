"""Label consensus and ticker terms against plain versions, on whole tables and on rows made up for the tests."""

import math
import os
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from compare import data_dir

from tickerpulse.operators import posts as P
from tickerpulse.operators.consensus import annotator_consensus
from tickerpulse.operators.labels import annotator_votes
from tickerpulse.plans import post_jobs, ranking_jobs
from tickerpulse.sources import tables

LABELS = ("Negative", "Neutral", "Positive")


def plain_consensus(votes):
    of_post, of_annotator = defaultdict(list), defaultdict(list)
    for post, annotator, label in votes:
        of_post[post].append((annotator, label))
        of_annotator[annotator].append((post, label))
    p = {post: {x: sum(v == x for _, v in own) / len(own) for x in LABELS} for post, own in of_post.items()}
    while True:
        r = {a: (8 + sum(p[post][x] for post, x in own)) / (10 + len(own)) for a, own in of_annotator.items()}
        new = {}
        for post, own in of_post.items():
            odds = {x: math.prod(r[a] if v == x else (1 - r[a]) / 2 for a, v in own) for x in LABELS}
            new[post] = {x: o / sum(odds.values()) for x, o in odds.items()}
        change = max(abs(new[post][x] - p[post][x]) for post in p for x in LABELS)
        p = new
        if change <= 1e-9:
            return p, r


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_consensus(spark, scale, scratch):
    folder = data_dir(scale)
    votes = [tuple(r) for r in annotator_votes(tables.post_labels(spark, folder)).collect()]
    want, reliability = plain_consensus(votes)
    found = ranking_jobs.annotator_consensus(spark, folder, work_dir=scratch).collect()
    assert len(found) == len(want)
    for row in found:
        p = want[row["post_id"]]
        assert [row["p_negative"], row["p_neutral"], row["p_positive"]] == pytest.approx([p[x] for x in LABELS], abs=1e-7)
        first, second = sorted(p.values(), reverse=True)[:2]
        assert row["label"] == (max(p, key=p.get) if first - second >= 1e-6 else None)
    stored = {r["annotator_id"]: r for r in spark.read.parquet(os.path.join(scratch, "annotators")).collect()}
    assert {a: r["votes"] for a, r in stored.items()} == Counter(a for _, a, _ in votes)
    assert {a: r["reliability"] for a, r in stored.items()} == pytest.approx(reliability, abs=1e-7)


def test_consensus_of_no_votes(spark):
    empty = spark.createDataFrame([], "post_id string, annotator_id string, label string, labelled_at timestamp")
    assert [df.count() for df in annotator_consensus(empty)] == [0, 0]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_ticker_terms(spark, scale):
    folder = data_dir(scale)
    words = {r["id"]: set(re.findall("[a-z0-9]+", re.sub(r"(^|\s)(http|@)\S*", " ", r["text"].lower(), flags=re.A)))
             for r in post_jobs.dedupe_posts(spark, folder).select("id", "text").collect()}
    day = {r["id"]: r["day"] for r in P.qualifying(tables.posts(spark, folder)).select("id", P.utc_day("created_at").alias("day")).collect()}
    of_day, about = defaultdict(list), defaultdict(list)
    for post, d in day.items():
        of_day[d].append(post)
    for r in post_jobs.ticker_mentions(spark, folder).collect():
        if r["id"] in day:
            about[day[r["id"]], r["Symbol"]].append(r["id"])
    held = {d: Counter(w for post in own for w in words[post]) for d, own in of_day.items()}
    want = []
    for (d, symbol), own in about.items():
        counts = Counter(w for post in own for w in words[post] - set(re.findall("[a-z0-9]+", symbol.lower())))
        excess = {w: Fraction(n, len(own)) - Fraction(held[d][w], len(of_day[d])) for w, n in counts.items() if n >= 2}
        best = sorted((-e, w) for w, e in excess.items() if e > 0)[:5]
        want += [(d, symbol, i, w, counts[w], round(float(-e), 9)) for i, (e, w) in enumerate(best, 1)]
    found = [(*r[:5], round(r[5], 9)) for r in post_jobs.daily_ticker_terms(spark, folder).collect()]
    assert want and sorted(found) == sorted(want)
