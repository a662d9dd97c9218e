"""Operators on small tables built here, including odd rows."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import bag
from tickerpulse.operators.mentions import mention_pairs, symbol_keys
from tickerpulse.operators.posts import lookback_bound_strings, window_posts
from tickerpulse.operators.search import newest_k
from tickerpulse.operators.votes import array_plurality, plurality_vote, rank_rows
from tickerpulse.plans import warehouse_jobs
from tickerpulse.scoring.model import BatchUDFScorer, lexicon_batch_model
from tickerpulse.sources.screener import read_screener_csv, parse_screener, select_stock_basket

UTC = dt.timezone.utc
POST_SCHEMA = ("id string, text string, created_at timestamp, lang string, "
               "referenced_tweets array<struct<type:string,id:string>>")


def test_lookback_bounds_are_whole_seconds():
    as_of = dt.datetime(2024, 1, 31, 0, 0, 0, 900000, tzinfo=UTC)
    assert lookback_bound_strings(as_of) == ("2024-01-30T00:00:00Z", "2024-01-30T23:59:30Z")


def test_window_keeps_start_and_drops_end(spark):
    as_of = dt.datetime(2024, 1, 31, tzinfo=UTC)
    rows = [("1", "a", dt.datetime(2024, 1, 30, tzinfo=UTC), "en", None),
            ("2", "b", dt.datetime(2024, 1, 30, 23, 59, 30, tzinfo=UTC), "en", None),
            ("3", "c", dt.datetime(2024, 1, 30, 12, tzinfo=UTC), "EN", None),
            ("4", "d", dt.datetime(2024, 1, 30, 12, tzinfo=UTC), None, None),
            ("5", "e", dt.datetime(2024, 1, 30, 12, tzinfo=UTC), "en", [("replied_to", "1")]),
            ("6", "f", dt.datetime(2024, 1, 30, 12, tzinfo=UTC), "en", [("quoted", "1")])]
    df = spark.createDataFrame(rows, POST_SCHEMA)
    assert sorted(r["id"] for r in window_posts(df, as_of).collect()) == ["1", "6"]


def test_mentions_match_whole_token_sequences(spark):
    screener = spark.createDataFrame([("S1",), ("S10",), ("BRK.B",), ("NA",), ("",)], "Symbol string")
    # Post texts made up for the test.
    posts = spark.createDataFrame([
        ("1", "$S1 #s1 and S10x", dt.datetime(2024, 1, 1)),
        ("2", "@S1 https://x.com/S1 s10", dt.datetime(2024, 1, 1)),
        ("3", "buy brk.b and BRK b now, na", dt.datetime(2024, 1, 1)),
        ("4", "brk", dt.datetime(2024, 1, 1)),
    ], "id string, text string, created_at timestamp")
    got = {(r["id"], r["Symbol"]) for r in mention_pairs(posts, symbol_keys(screener)).collect()}
    assert got == {("1", "S1"), ("2", "S10"), ("3", "BRK.B"), ("3", "NA")}


def test_newest_k_breaks_time_ties_by_numeric_id_and_counts_copies_once(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [("S1", str(i), t) for i in range(1, 12)] + [("S1", "11", t), ("S1", "9", t)]
    df = spark.createDataFrame(rows, "Symbol string, id string, created_at timestamp")
    kept = newest_k(df, ["Symbol"], 10).collect()
    assert sorted((r["pos"], r["id"]) for r in kept) == [(i, str(12 - i)) for i in range(1, 11)]


def test_vote_ties_go_to_the_newest_tied_post(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [("A", "1", t, "Positive"), ("A", "2", t, "Negative"),
            ("B", "1", t, "Negative"), ("B", "2", t + dt.timedelta(seconds=1), "Positive"),
            ("C", "5", t, None)]
    df = spark.createDataFrame(rows, "Symbol string, id string, created_at timestamp, label string")
    from tickerpulse.functions.numbers import id_number
    got = {r["Symbol"]: r["data"] for r in
           plurality_vote(df, ["Symbol"], "label", [F.col("created_at"), id_number(F.col("id"))]).collect()}
    assert got == {"A": "Negative", "B": "Positive"}


def test_rank_numbers_by_score_then_symbol(spark):
    df = spark.createDataFrame([("B", 1), ("A", 1), ("C", -1)], "Symbol string, score int")
    got = {r["Symbol"]: r["R"] for r in rank_rows(df, [F.col("score").desc(), F.col("Symbol")]).collect()}
    assert got == {"A": 1, "B": 2, "C": 3}


def test_screener_csv_keeps_na_and_quotes(spark, scratch):
    path = f"{scratch}/screener.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("Symbol,Name,Last_Sale,Net_Change,Pct_Change,Market_Cap,Country,IPO_Year,Volume,Sector,Industry\n")
        f.write('NA,"N, ""x"" Inc",$1.50,0.1,1.0%,5.0e7,,,100,Energy,Oil\n')
        f.write('ZZ,Bad Co,$x,0.1,1.0%,,Canada,1999,7,,\n')
    raw = read_screener_csv(spark, path)
    row = raw.first()
    assert (row["Symbol"], row["Name"], row["Country"]) == ("NA", 'N, "x" Inc', "")
    parsed = {r["Symbol"]: r for r in parse_screener(raw).collect()}
    assert parsed["NA"]["Market_Cap"] == 5.0e7 and parsed["NA"]["Country"] is None and parsed["NA"]["valid"]
    assert parsed["ZZ"]["Last_Sale"] is None and not parsed["ZZ"]["valid"]


def test_basket_puts_foreign_first_and_tops_up_with_home(spark):
    rows = [("A", "United States", "900000000.00"), ("B", "Canada", "60000000.00"),
            ("C", "Canada", "40000000.00"), ("D", "", "99000000000.00"), ("E", "Israel", ""),
            ("F", "United States", "800000000.00"), ("G", "Japan", "60000000.00")]
    df = spark.createDataFrame(rows, "Symbol string, Country string, Market_Cap string")
    got = [r["Symbol"] for r in select_stock_basket(df, n=3).orderBy("pick").collect()]
    assert got == ["B", "G", "A"]


def test_udf_scorer_on_lake_rows_equals_native_vote(spark):
    # Lake rows made up for the test, with NULL and empty arrays and NULL texts.
    rows = [("A", ["moon rally", "crash", None, "crash dump"], "n", 2665e6, "c", "s", "i"),
            ("A", ["moon rally", "crash", None, "crash dump"], "n", 2665e6, "c", "s", "i"),
            ("B", [], None, float("nan"), None, None, None),
            ("C", None, "n", None, "c", "s", "i"),
            ("D", [None], "n", 125e6, "c", "s", "i"),
            ("E", ["meh", "buy", "sell"], "n", 5e7, "c", "s", "i")]
    lake = spark.createDataFrame(rows, "Symbol string, data array<string>, Name string, Market_Cap double, "
                                       "Country string, Sector string, Indutry string")
    native = warehouse_jobs.classify_rows_lexicon(lake)
    batch = warehouse_jobs.classify_rows_with(lake, BatchUDFScorer(lexicon_batch_model, "lexicon-lake"))
    assert bag(native.collect()) == bag(batch.collect())
    got = {r["Symbol"]: (r["data"], r["Market_Cap_B"]) for r in native.collect()}
    assert got["A"] == ("Negative", 2.67) and got["B"] == (None, None) and got["C"] == (None, None)
    assert got["D"] == (None, 0.12) and got["E"] == ("Neutral", 0.05)


LABELS = st.sampled_from(["Negative", "Neutral", "Positive", None])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(LABELS, max_size=6), min_size=1, max_size=6))
def test_in_row_vote_equals_grouped_vote(spark, arrays):
    rows = [(i, a) for i, a in enumerate(arrays)]
    df = spark.createDataFrame(rows, "k int, a array<string>")
    in_row = {r["k"]: r["v"] for r in df.select("k", array_plurality(F.col("a")).alias("v")).collect()}
    exploded = df.select("k", F.posexplode("a").alias("pos", "label"))
    grouped = {r["k"]: r["data"] for r in
               plurality_vote(exploded, ["k"], "label", [(-F.col("pos")).alias("p")]).collect()}
    for k in in_row:
        assert in_row[k] == grouped.get(k)


TEXT = st.text(alphabet=st.sampled_from(list("ab @h:/tp\n\t.é")), max_size=30)


@settings(max_examples=30, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=8))
def test_masking_laws_hold_for_random_text(spark, texts):
    from tickerpulse.functions.text import mask_text
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    once = mask_text(F.col("t"))
    for r in df.select("t", once.alias("m1"), mask_text(once).alias("m2")).collect():
        assert r["m1"] == r["m2"]
        assert len(r["m1"].split(" ")) == len(r["t"].split(" "))
        expected = " ".join("@user" if p.startswith("@") and len(p) > 1 else "http" if p.startswith("http") else p
                            for p in r["t"].split(" "))
        assert r["m1"] == expected


def _tokens(text: str) -> list[str]:
    import re
    pieces = [p for p in re.split(r"[ \t\n\x0b\f\r]+", text.lower()) if p and not p.startswith(("http", "@"))]
    return [t for p in pieces for t in re.findall("[a-z0-9]+", p)]


def _mentions(text: str, symbol: str) -> bool:
    import re
    want = re.findall("[a-z0-9]+", symbol.lower())
    have = _tokens(text)
    return bool(want) and any(have[i:i + len(want)] == want for i in range(len(have)))


SYMBOLS = st.sampled_from(["AB", "ABC", "A", "BRK.B", "AB^C", "X/WS", "NA", "AB1"])
POST_TEXT = st.lists(st.sampled_from(["ab", "$AB", "#abc", "brk.b", "brk", "b", "@ab", "http://ab", "ab's",
                                      "x", "ws", "na", "ab1", "a", "\n", "\t", "  ", "(ab)", "c"]),
                     max_size=12).map(" ".join)


@settings(max_examples=25, deadline=None)
@given(st.lists(POST_TEXT, min_size=1, max_size=6), st.sets(SYMBOLS, min_size=1, max_size=5))
def test_mentions_equal_the_token_rule(spark, texts, symbols):
    screener = spark.createDataFrame([(s,) for s in sorted(symbols)], "Symbol string")
    posts = spark.createDataFrame([(str(i), t, dt.datetime(2024, 1, 1)) for i, t in enumerate(texts)],
                                  "id string, text string, created_at timestamp")
    got = {(r["id"], r["Symbol"]) for r in mention_pairs(posts, symbol_keys(screener)).collect()}
    want = {(str(i), s) for i, t in enumerate(texts) for s in symbols if _mentions(t, s)}
    assert got == want


def test_invalid_stock_rows_are_quarantined_raw(spark, scratch):
    from tickerpulse.sources.screener import quarantine_invalid
    cols = "Symbol string, Name string, Last_Sale string, Net_Change string, Pct_Change string, " \
           "Market_Cap string, Country string, IPO_Year string, Volume string, Sector string, Industry string"
    raw = spark.createDataFrame([
        ("OK", "Fine Co", "$1.00", "0.1", "1.0%", "100.00", "Canada", "2001", "10", "Energy", "Oil"),
        ("BAD", "Odd Co", "$1.00", "x", "1.0%", "100.00", "Canada", "2001", "10", "Energy", "Oil"),
        ("", "No Symbol", "", "", "", "", "", "", "", "", ""),
    ], cols)
    parsed = parse_screener(raw)
    assert {r["Symbol"]: r["valid"] for r in parsed.collect()} == {"OK": True, "BAD": False, None: False}
    quarantine_invalid(raw, parsed, f"{scratch}/quarantine")
    kept = spark.read.parquet(f"{scratch}/quarantine")
    assert sorted(r["Symbol"] for r in kept.collect()) == ["", "BAD"]
    assert kept.where(F.col("Symbol") == "BAD").first()["Net_Change"] == "x"
