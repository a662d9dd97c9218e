"""Jobs that count only posts which surely mean the stock, against plain versions over whole small tables."""

import datetime as dt
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from compare import data_dir
from pyspark.sql import functions as F

from tickerpulse.functions.text import names_clearly
from tickerpulse.plans import backtest, post_jobs, ranking_jobs
from tickerpulse.sources import tables
from tickerpulse.streaming import bursts, jobs

SCALES = ["sf0.001", "odd"]


def clear(text, symbol):
    pieces = [p for p in re.split(r"[ \t\n\x0b\f\r]+", text) if not p.lower().startswith(("http", "@"))]
    follows = lambda rest: not re.match("[A-Za-z0-9]", rest)
    return any(p.startswith(symbol) and follows(p[len(symbol):]) or
               any(p[i] in "$#" and p[i + 1:i + 1 + len(symbol)].lower() == symbol.lower() and follows(p[i + 1 + len(symbol):]) for i in range(len(p)))
               for p in pieces)


def mentions(spark, base):
    """Clear mentions as (post, Symbol) and the posts by id."""
    posts = {r["id"]: r for r in tables.posts(spark, base).where("id is not null").collect()}
    pairs = post_jobs.ticker_mentions(spark, base).select("id", "Symbol").distinct().collect()
    return [(posts[r["id"]], r["Symbol"]) for r in pairs if r["id"] in posts and clear(posts[r["id"]]["text"], r["Symbol"])]


def qualifies(post):
    return post["lang"] == "en" and not any(r["type"] in ("replied_to", "retweeted") for r in post["referenced_tweets"] or ())


def test_names_that_surely_mean_the_stock(spark):
    texts = ["S", "$s", "it's", "$ABC's", "(#S)", "S.", "sS", "S1", "@S", "httpS $x", "http://x/$S", "a\nS b", "$BRK.B", "BRK.B,", "brk b", "BRK.Bx", "BRKxB", "$A^B", "A^B", "A B", "x#brk.b"]
    rows = [(t, s) for t in texts for s in ("S", "ABC", "BRK.B", "A^B", "A")]
    found = spark.createDataFrame(rows, "t string, s string").select("t", "s", names_clearly(F.col("t"), F.col("s")).alias("c")).collect()
    assert {(r["t"], r["s"]): r["c"] for r in found} == {row: clear(*row) for row in rows}


@pytest.mark.parametrize("scale", SCALES)
def test_false_mention_effect(spark, scale):
    base = data_dir(scale)
    posts = {r["id"]: r for r in tables.posts(spark, base).where("id is not null").collect()}
    labels = {r["id"]: r["label"] for r in post_jobs.lexicon_label_probabilities(spark, base).collect()}
    by_day = defaultdict(set)
    for r in post_jobs.ticker_mentions(spark, base).collect():
        post = posts.get(r["id"])
        if post and qualifies(post) and post["created_at"]:
            at = post["created_at"]
            if at < dt.datetime.combine(at.date() + dt.timedelta(days=1), dt.time()) - dt.timedelta(seconds=30):
                by_day[at.date(), r["Symbol"]].add((at, int(r["id"]), labels[r["id"]], clear(post["text"], r["Symbol"])))

    def vote(kept):
        n = Counter(x[2] for x in kept if x[2])
        return max(n, key=lambda label: (n[label], max(x[:2] for x in kept if x[2] == label)), default=None)

    want = {}
    for key, rows in by_day.items():
        newest = sorted(rows, reverse=True)
        unclear = sum(not x[3] for x in newest[:10])
        if unclear:
            want[key] = (unclear, vote(newest[:10]), vote([x for x in newest if x[3]][:10]))
    found = {(r["day"], r["Symbol"]): (r["unclear"], r["old_data"], r["new_data"]) for r in ranking_jobs.false_mention_effect(spark, base).collect()}
    assert found == want and (want or scale != "odd")
    stored = {(r["day"], r["Symbol"]): r["data"] for r in ranking_jobs.daily_lexicon_backfill(spark, base).collect()}
    assert all(stored[key] == old for key, (_, old, _) in found.items() if key in stored)


@pytest.mark.parametrize("scale", SCALES)
def test_track_record(spark, scale):
    base = data_dir(scale)
    labels = {r["id"]: r["label"] for r in post_jobs.lexicon_label_probabilities(spark, base).collect()}
    exports = tables.read_table(spark, base, "screener_exports")
    days = sorted(r[0] for r in exports.select("export_date").distinct().collect() if r[0])
    change = {(r["trade_date"], r["Symbol"]): r["change"] for r in backtest.stock_returns(exports).collect()}
    newest = {}
    for post, symbol in mentions(spark, base):
        if qualifies(post) and labels[post["id"]] in ("Positive", "Negative") and post["created_at"] and post["author_id"] is not None:
            at = bisect_right(days, post["created_at"].date())
            if at < len(days):
                key = post["author_id"], symbol, days[at]
                newest[key] = max(newest.get(key, ()), (post["created_at"], int(post["id"]), labels[post["id"]] == "Positive"))
    calls, right = Counter(), Counter()
    for (author, symbol, day), (_, _, positive) in newest.items():
        if change.get((day, symbol)):
            calls[author] += 1
            right[author] += positive == (change[day, symbol] > 0)
    order = sorted(calls, key=lambda a: (-(right[a] + 10) / (calls[a] + 20), a))
    found = backtest.author_track_record(spark, base).collect()
    assert order and [(r["author_id"], r["calls"], r["right"], r["R"]) for r in sorted(found, key=lambda r: r["R"])] == [
        (a, calls[a], right[a], i + 1) for i, a in enumerate(order)]


def together(rows):
    """Days, meetings and share of each pair of accounts, by comparing all posts of a stock and date."""
    posts = defaultdict(lambda: defaultdict(set))
    for symbol, author, at in rows:
        posts[symbol, at.date()][author].add(at)
    met = defaultdict(set)
    for key, by_author in posts.items():
        for a, b in combinations(sorted(by_author), 2):
            if any(abs(x - y) <= dt.timedelta(minutes=5) for x in by_author[a] for y in by_author[b]):
                met[a, b].add(key)
    covers = lambda a: {key for key, by_author in posts.items() if a in by_author}
    return {pair: (len({day for _, day in keys}), len(keys), len(keys) / len(covers(pair[0]) | covers(pair[1])))
            for pair, keys in met.items() if len({day for _, day in keys}) > 1}


def pairs_of(found):
    return {(r["author_a"], r["author_b"]): (r["days"], r["meetings"], r["share"]) for r in found.collect()}


@pytest.mark.parametrize("scale", SCALES)
def test_coordinated_accounts_of_whole_tables(spark, scale):
    base = data_dir(scale)
    rows = [(symbol, post["author_id"], post["created_at"]) for post, symbol in mentions(spark, base) if post["author_id"] is not None and post["created_at"]]
    assert pairs_of(post_jobs.coordinated_accounts(spark, base)) == together(rows)


def test_bursts_do_not_depend_on_the_order_of_arrival(spark, scratch):
    start, rows = dt.datetime(2026, 11, 1, 5, 30), []

    def say(symbol, hour, times):
        rows.extend((str(len(rows) + i), f"${symbol} up", start.replace(minute=0) + dt.timedelta(hours=hour, minutes=i % 60)) for i in range(times))

    rows.append(("first", "nothing", start))
    for hour, times in [(3, 9), (167, 9), (168, 9), (169, 6), (170, 5), (171, 4), (400, 7), (401, 30), (402, 5)]:
        say("AA", hour, times)
    for hour in range(1, 500):
        say("BB", hour, 2)
    for hour, times in [(300, 3), (310, 5), (311, 6), (312, 9)]:
        say("BB", hour, times)
    counts = Counter((text[1:3], (at - start.replace(minute=0)) // dt.timedelta(hours=1)) for _, text, at in rows if text[0] == "$")
    busy = {(s, h): n for (s, h), n in counts.items() if n >= 5 and h > 168 and 168 * n > 3 * sum(counts[s, h - i] for i in range(1, 169))}
    want = set()
    for s, h in busy:
        if (s, h - 1) not in busy:
            run = []
            while (s, h + len(run)) in busy:
                run.append(busy[s, h + len(run)])
            want.add((s, start.replace(minute=0) + dt.timedelta(hours=h), len(run), sum(run), max(run)))
    stocks = spark.createDataFrame([("AA",), ("BB",)], "Symbol string")
    posts = spark.createDataFrame([(*r, "en", None) for r in rows + rows[:99]], "id string, text string, created_at timestamp, lang string, referenced_tweets array<struct<type:string,id:string>>")
    for name, parts in {"late": [F.col("created_at") > "2026-11-12", F.col("created_at") <= "2026-11-12"], "mixed": [F.crc32("id") % 2 == 0, F.crc32("id") % 2 == 1]}.items():
        for part in parts:
            posts.where(part).write.mode("append").parquet(f"{scratch}/{name}/source")
            found = bursts.stream_mention_bursts(jobs.post_stream(spark, f"{scratch}/{name}/source", posts.schema), stocks, f"{scratch}/{name}", f"{scratch}/{name}/ckpt")
        assert len(want) > 2 and {tuple(r) for r in found.collect()} == want
