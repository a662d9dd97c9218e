"""Votes and ranks: from labelled posts to one label and one rank per stock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions.numbers import with_value


def plurality_vote(labelled: DataFrame, keys: list[str], label: str = "label",
                   order: list[Column] | None = None, out: str = "data",
                   total: str | None = None) -> DataFrame:
    """The most frequent label per key.

    A tie goes to the tied label whose newest row (by ``order``, compared as a
    struct, largest first) is the newest.  NULL labels cast no vote; keys
    without a vote get no row.  Two aggregations: per (key, label), which
    combines map-side so a hot key costs one row per label and task, then per
    key over at most one row per label.  With ``total``, the number of votes
    per key is returned in that column as well.
    """
    newest = F.struct(*order) if order else F.lit(0)
    per_label = (labelled.where(F.col(label).isNotNull())
                 .groupBy(*keys, label)
                 .agg(F.count(F.lit(1)).alias("_n"), F.max(newest).alias("_newest")))
    aggs = [F.max_by(F.col(label), F.struct("_n", "_newest")).alias(out)]
    if total:
        aggs.append(F.sum("_n").cast("bigint").alias(total))
    return per_label.groupBy(*keys).agg(*aggs)


def label_counts(labelled: DataFrame, keys: list[str], label: str = "label") -> DataFrame:
    """Per key, the sorted list of (label, n) pairs for labels that occur."""
    per_label = (labelled.where(F.col(label).isNotNull())
                 .groupBy(*keys, label).agg(F.count(F.lit(1)).alias("n")))
    return (per_label.groupBy(*keys)
            .agg(F.sort_array(F.collect_list(F.struct(F.col(label).alias("label"), "n"))).alias("counts")))


def array_plurality(labels: Column) -> Column:
    """Plurality label of an array of labels, inside the row, with no shuffle.

    NULL elements cast no vote; a tie goes to the tied label that occurs first
    in the array; an array without a non-NULL element gives NULL.
    """
    return with_value(F.filter(labels, lambda x: x.isNotNull()), _most_frequent)


def _most_frequent(present: Column) -> Column:
    distinct = F.array_distinct(present)
    scored = F.transform(
        distinct,
        lambda lab, i: F.struct(
            F.size(F.filter(present, lambda x: x == lab)).alias("n"),
            (-i).alias("first"),
            lab.alias("label")))
    return F.when(F.size(present) > 0, F.array_max(scored)["label"])


def rank_rows(df: DataFrame, order: list[Column], partition: list[str] | None = None,
              out: str = "R") -> DataFrame:
    """Number rows 1..N by ``order`` (within ``partition`` when given).

    The ranked sets here are one row per stock (per day): the stock list is a
    bounded dimension, so a window over all of them in one task is cheap.
    """
    w = Window.orderBy(*order) if not partition else Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w).cast("bigint"))
