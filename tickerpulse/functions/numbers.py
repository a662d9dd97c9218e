"""Numeric column expressions: market caps, scores and raw number fields."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the three sentiment classes, in the model's output order.
LABELS = ("Negative", "Neutral", "Positive")
# Score of each label on the warehouse scores table.
LABEL_SCORES = {"Positive": 1, "Neutral": 0, "Negative": -1}


def cap_billions(cap: Column) -> Column:
    """Market cap in billions, rounded to 2 decimals on its exact binary value.

    The division happens in double precision and the rounding looks at the
    exact binary value of the quotient, sending exact halves to even: 2665e6
    gives 2.67 (the double lies just above 2.665), 2675e6 gives 2.67 (just
    below 2.675) and 125e6 gives 0.12 (exactly 0.125).  ``round`` and
    ``bround`` round the shortest decimal form instead, so the number is
    formatted with a half-even decimal pattern, which reads the binary value.
    NULL and NaN give NULL.
    """
    q = cap.cast("double") / F.lit(1e9)
    formatted = F.call_function("format_number", q, F.lit("0.00"))
    return (F.when(cap.isNull() | F.isnan(cap.cast("double")), F.lit(None).cast("double"))
            .otherwise(formatted.try_cast("double")))


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it.

    For costly expressions inside higher-order functions, where Spark does not
    share what is written twice.
    """
    return F.transform(F.array(value), use)[0]


def label_score(label: Column) -> Column:
    """1 for exactly 'Positive', 0 for exactly 'Neutral', otherwise -1 (NULL included)."""
    return (F.when(label == "Positive", F.lit(1).cast("bigint"))
            .when(label == "Neutral", F.lit(0).cast("bigint"))
            .otherwise(F.lit(-1).cast("bigint")))


def strict_label_score(label: Column) -> Column:
    """1, 0, -1 for exactly Positive, Neutral, Negative; NULL for anything else."""
    return (F.when(label == "Positive", F.lit(1).cast("bigint"))
            .when(label == "Neutral", F.lit(0).cast("bigint"))
            .when(label == "Negative", F.lit(-1).cast("bigint")))


def score_label(score: Column) -> Column:
    """The label of a score 1, 0 or -1."""
    return (F.when(score == 1, F.lit("Positive"))
            .when(score == 0, F.lit("Neutral"))
            .when(score == -1, F.lit("Negative")))


def blank_to_null(field: Column) -> Column:
    """A blank raw text field (the empty string) as NULL."""
    return F.nullif(field, F.lit(""))


def id_number(post_id: Column) -> Column:
    """A decimal post id as an exact integer, for ordering ids numerically."""
    return post_id.try_cast("decimal(38,0)")


def softmax3(a: Column, b: Column, c: Column) -> tuple[Column, Column, Column]:
    """Softmax of three logits, shifted by their maximum so it never overflows."""
    m = F.greatest(a, b, c)
    ea, eb, ec = F.exp(a - m), F.exp(b - m), F.exp(c - m)
    total = ea + eb + ec
    return ea / total, eb / total, ec / total


def argmax_label(a: Column, b: Column, c: Column) -> Column:
    """The label of the largest of three scores; the earlier class wins a tie."""
    return (F.when((a >= b) & (a >= c), F.lit(LABELS[0]))
            .when(b >= c, F.lit(LABELS[1]))
            .when(c.isNotNull(), F.lit(LABELS[2])))
