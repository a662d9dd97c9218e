"""True labels and the annotators' reliability, estimated together from their votes."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions.numbers import LABELS, softmax3
from tickerpulse.operators.labels import annotator_votes
from tickerpulse.operators.mentions import bounded_broadcast

#: Votes that every annotator starts with, and how many of them were right.
PRIOR_VOTES, PRIOR_RIGHT = 10, 8
#: Largest change of a probability in the last step, and the lead that a label needs.
SETTLED, LEAD = 1e-9, 1e-6
#: Steps that run as one job before the change is looked at.
STEPS = 5


def _weights(reliability: Column) -> list[Column]:
    """What a vote adds to the log-odds of each label: ln(r / ((1 - r) / 2)) for its own, nothing for others."""
    weight = F.log(2 * reliability / (1 - reliability))
    return [F.when(F.col("label") == name, weight).otherwise(0.0) for name in LABELS]


def _of_own_label(probabilities) -> Column:
    return F.coalesce(*(F.when(F.col("label") == name, p) for name, p in zip(LABELS, probabilities, strict=True)))


def annotator_consensus(post_labels: DataFrame, settled: float = SETTLED) -> tuple[DataFrame, DataFrame]:
    """Posts with the probability of each label, and annotators with their ``reliability`` and ``votes``.

    An annotator's reliability is the mean probability of the labels they chose, together with the
    prior votes; a post's label is weighed by the reliability of its annotators.  Both are
    computed in turn until no probability changes by more than ``settled``.  A post whose two most
    probable labels are level has no label.

    The annotators are all that changes from step to step.  Votes are dealt by post once, and each
    step reads them in place and shuffles one partial sum per annotator and task.
    """
    votes = annotator_votes(post_labels).repartition("post_id").sortWithinPartitions("post_id").checkpoint()
    by_post = Window.partitionBy("post_id")
    over = lambda columns: [F.sum(c).over(by_post) for c in columns]
    shares = [n / F.count("*").over(by_post) for n in over([(F.col("label") == name).cast("double") for name in LABELS])]
    reliability = (F.lit(PRIOR_RIGHT) + F.sum("chosen")) / (PRIOR_VOTES + F.count("*"))

    known = votes.select("annotator_id", _of_own_label(shares).alias("chosen")).groupBy("annotator_id").agg(
        reliability.alias("reliability"), F.lit(0.5).alias("before"), F.count("*").alias("votes")).checkpoint()
    annotators, change = known.count(), math.inf
    while change > settled and annotators:
        for _ in range(STEPS):
            now, before = (softmax3(*over(_weights(F.col(c)))) for c in ("reliability", "before"))
            moved = F.greatest(*(F.abs(a - b) for a, b in zip(now, before, strict=True)))
            known = votes.join(bounded_broadcast(known, annotators), "annotator_id").select(
                "annotator_id", "reliability", _of_own_label(now).alias("chosen"), moved.alias("change")).groupBy("annotator_id").agg(
                F.first("reliability").alias("before"), reliability.alias("reliability"), F.count("*").alias("votes"), F.max("change").alias("change"))
        known = known.checkpoint()
        change = known.agg(F.max("change")).first()[0]

    known = known.select("annotator_id", "reliability", "votes")
    odds = votes.join(bounded_broadcast(known, annotators), "annotator_id").groupBy("post_id").agg(
        *(F.sum(w).alias(name) for w, name in zip(_weights(F.col("reliability")), LABELS, strict=True)))
    names = [f"p_{name.lower()}" for name in LABELS]
    posts = odds.select("post_id", *(p.alias(n) for p, n in zip(softmax3(*map(F.col, LABELS)), names, strict=True)))
    ranked = F.sort_array(F.array(*(F.struct(F.col(n).alias("p"), F.lit(name).alias("label")) for n, name in zip(names, LABELS, strict=True))), asc=False)
    return posts.withColumn("label", F.when(ranked[0]["p"] - ranked[1]["p"] >= LEAD, ranked[0]["label"])), known
