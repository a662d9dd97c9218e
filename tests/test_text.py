"""Column functions: masking, tokens, rounding, scores and in-row votes."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickerpulse.functions.numbers import cap_billions, label_score
from tickerpulse.functions.text import mask_text, ngrams, ticker_tokens
from tickerpulse.operators.votes import array_plurality
from tickerpulse.scoring import lexicon
from tickerpulse.scoring.model import BatchUDFScorer, LexiconScorer, lexicon_batch_model

MASK_CASES = [
    ("@bob hi", "@user hi"),
    ("@ alone", "@ alone"),
    ("a  b ", "a  b "),
    ("see https://t.co/x now", "see http now"),
    ("httpd HTTP://x", "http HTTP://x"),
    ("(@bob) a@b.c", "(@bob) a@b.c"),
    ("x\n@bob", "x\n@bob"),
    ("@bob\ngreat day", "@user day"),
    ("@bob, @@ @\n", "@user @user @user"),
    ("é 😀 @é", "é 😀 @user"),
    ("", ""),
    (None, None),
]


def test_masking_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(MASK_CASES)], "i int, t string")
    got = {r["i"]: r["m"] for r in df.select("i", mask_text(F.col("t")).alias("m")).collect()}
    for i, (_, want) in enumerate(MASK_CASES):
        assert got[i] == want, MASK_CASES[i]


def test_masking_is_idempotent_and_keeps_piece_count(spark):
    texts = ["@a @b http://x y", "a  @b\thttpz", " @x ", "@@ http"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    once = mask_text(F.col("t"))
    rows = df.select(once.alias("m1"), mask_text(once).alias("m2"), "t").collect()
    for r in rows:
        assert r["m1"] == r["m2"]
        assert len(r["m1"].split(" ")) == len(r["t"].split(" "))


def test_ticker_tokens_and_ngrams(spark):
    df = spark.createDataFrame([("$ABC's run @ABC https://ABC.com BRK.B #xyz",)], "t string")
    row = df.select(ticker_tokens(F.col("t")).alias("tok")).select(
        "tok", ngrams(F.col("tok"), 2).alias("g")).first()
    assert row["tok"] == ["abc", "s", "run", "brk", "b", "xyz"]
    assert "brk b" in row["g"] and "abc" in row["g"] and "run brk" in row["g"]


@pytest.mark.parametrize("cap,want", [(5e7, 0.05), (125e6, 0.12), (2665e6, 2.67), (2675e6, 2.67),
                                      (2345678e6, 2345.68), (None, None), (float("nan"), None)])
def test_cap_billions_rounds_the_binary_value(spark, cap, want):
    df = spark.createDataFrame([(cap,)], "c double")
    assert df.select(cap_billions(F.col("c")).alias("b")).first()["b"] == want


def test_label_score(spark):
    df = spark.createDataFrame([("Positive",), ("Neutral",), ("Negative",), ("positive",), (None,)], "d string")
    assert [r[0] for r in df.select(label_score(F.col("d"))).collect()] == [1, 0, -1, -1, -1]


@pytest.mark.parametrize("labels,want", [
    (["Positive", "Negative"], "Positive"),
    (["Negative", "Positive"], "Negative"),
    (["Neutral", "Positive", "Negative", "Negative", "Positive"], "Positive"),
    ([], None),
    ([None, None], None),
    (None, None),
])
def test_array_plurality(spark, labels, want):
    df = spark.createDataFrame([(labels,)], "a array<string>")
    assert df.select(array_plurality(F.col("a"))).first()[0] == want


def test_lexicon_probabilities_sum_to_one_without_overflow(spark):
    text = " ".join(["moon"] * 1000)
    df = spark.createDataFrame([(text,), ("crash crash buy",), ("nothing here",)], "masked_text string")
    rows = lexicon.score_texts(df).collect()
    for r in rows:
        assert math.isclose(r["p_negative"] + r["p_neutral"] + r["p_positive"], 1.0, rel_tol=1e-9)
    assert [r["label"] for r in rows] == ["Positive", "Negative", "Neutral"]


def test_batch_udf_scorer_equals_native(spark):
    texts = ["bullish moon @user", "crash and dump", "meh", "red green", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, masked_text string")
    native = {r["i"]: r for r in LexiconScorer().score(df).collect()}
    batch = {r["i"]: r for r in BatchUDFScorer(lexicon_batch_model, "lexicon-test").score(df).collect()}
    for i in range(len(texts)):
        assert native[i]["label"] == batch[i]["label"]
        if texts[i] is not None:
            assert math.isclose(native[i]["p_positive"], batch[i]["p_positive"], rel_tol=1e-9)


CAPS = st.one_of(
    st.integers(min_value=0, max_value=4_000_000).map(lambda k: k * 5e6),
    st.floats(min_value=0, max_value=5e12, allow_nan=False, allow_infinity=False),
)


@settings(max_examples=20, deadline=None)
@given(st.lists(CAPS, min_size=1, max_size=50))
def test_cap_billions_equals_python_rounding(spark, caps):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(caps)], "i int, c double")
    got = {r["i"]: r["b"] for r in df.select("i", cap_billions(F.col("c")).alias("b")).collect()}
    for i, c in enumerate(caps):
        assert got[i] == round(c / 1e9, 2), (c, got[i])
