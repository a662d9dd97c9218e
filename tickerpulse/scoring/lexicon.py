"""The word-list scorer: a deterministic stand-in for the pretrained model.

It scores a masked text by counting runs of a-z found in two word lists.  The
logits are ``[negatives, 0.5, positives]`` for Negative, Neutral, Positive, so a
text without any listed word is Neutral.  It exercises every stage of the
pipeline exactly; it says little about real sentiment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions.numbers import argmax_label, softmax3, with_value
from tickerpulse.functions.text import mask_text, word_runs

# Words that count towards Positive.
POSITIVE_WORDS = ("bullish", "moon", "rally", "beat", "strong", "buy", "upgrade",
                  "breakout", "green", "soaring", "love", "record", "gains",
                  "undervalued", "winner", "ripping", "squeeze")
# Words that count towards Negative.
NEGATIVE_WORDS = ("bearish", "crash", "dump", "miss", "weak", "sell", "downgrade",
                  "red", "plunge", "fraud", "bagholder", "overvalued", "loss",
                  "lawsuit", "terrible", "dilution", "tanking")
NEUTRAL_LOGIT = 0.5


def _count_in(runs: Column, words: tuple[str, ...]) -> Column:
    listed = F.array(*[F.lit(w) for w in words])
    return F.size(F.filter(runs, lambda r: F.array_contains(listed, r)))


def lexicon_logits(masked: Column) -> tuple[Column, Column, Column]:
    """The three logits of an already masked text."""
    runs = word_runs(masked)
    return (_count_in(runs, NEGATIVE_WORDS).cast("double"),
            F.lit(NEUTRAL_LOGIT),
            _count_in(runs, POSITIVE_WORDS).cast("double"))


def lexicon_label(text: Column) -> Column:
    """The word-list label of a raw text: mask, then pick the top class.

    NULL texts give NULL.
    """
    counts = with_value(word_runs(mask_text(text)), lambda runs: F.struct(
        _count_in(runs, NEGATIVE_WORDS).alias("negative"), _count_in(runs, POSITIVE_WORDS).alias("positive")))
    return F.when(text.isNotNull(), with_value(counts, lambda n: argmax_label(n["negative"], F.lit(NEUTRAL_LOGIT), n["positive"])))


def score_texts(df: DataFrame, text_col: str = "masked_text") -> DataFrame:
    """Add p_negative, p_neutral, p_positive and label for a masked text column."""
    neg, neu, pos = lexicon_logits(F.col(text_col))
    pn, pu, pp = softmax3(F.col("_ln"), neu, F.col("_lp"))
    return (df.withColumn("_ln", neg).withColumn("_lp", pos)
            .withColumn("p_negative", pn)
            .withColumn("p_neutral", pu)
            .withColumn("p_positive", pp)
            .withColumn("label", argmax_label(F.col("_ln"), F.lit(NEUTRAL_LOGIT), F.col("_lp")))
            .drop("_ln", "_lp"))
