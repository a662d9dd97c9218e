"""Human annotations: one majority label per post."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions.numbers import LABELS


def canonical_label(label):
    """Negative, Neutral or Positive after trimming and ignoring case; else NULL."""
    key = F.lower(F.regexp_replace(label, r"^\s+|\s+$", ""))
    out = None
    for name in LABELS:
        out = (F.when(key == name.lower(), F.lit(name)) if out is None
               else out.when(key == name.lower(), F.lit(name)))
    return out


def annotator_votes(post_labels: DataFrame) -> DataFrame:
    """One vote per (post, annotator): the latest canonical label, ties to the
    alphabetically first.

    The three labels are in alphabetical order, so (time, label) packs into one
    number, ``micros * 4 + (3 - label index)``, whose maximum picks the vote:
    a plain numeric max that Spark runs as a map-side combined hash
    aggregation.
    """
    code = None
    for i, name in enumerate(LABELS):
        code = (F.when(F.col("label") == name, F.lit(i)) if code is None
                else code.when(F.col("label") == name, F.lit(i)))
    votes = (post_labels.select("post_id", "annotator_id", "labelled_at",
                                canonical_label(F.col("label")).alias("label"))
             .where(F.col("label").isNotNull()))
    key = F.unix_micros("labelled_at") * F.lit(4) + (F.lit(3) - code)
    best = votes.groupBy("post_id", "annotator_id").agg(F.max(key).alias("_k"))
    picked = F.lit(3) - F.pmod(F.col("_k"), F.lit(4))
    label = None
    for i, name in enumerate(LABELS):
        label = (F.when(picked == i, F.lit(name)) if label is None else label.when(picked == i, F.lit(name)))
    return best.select("post_id", "annotator_id", label.alias("label"))


def human_label_majority(post_labels: DataFrame) -> DataFrame:
    """Per post: votes, majority (NULL on a tie for most) and agreement."""
    per_label = annotator_votes(post_labels).groupBy("post_id", "label").agg(F.count(F.lit(1)).alias("n"))
    ranked = (per_label.groupBy("post_id")
              .agg(F.sum("n").alias("votes"),
                   F.sort_array(F.collect_list(F.struct("n", "label")), asc=False).alias("tally")))
    top = F.col("tally")[0]
    tied = (F.size("tally") > 1) & (F.col("tally")[1]["n"] == top["n"])
    return ranked.select(
        "post_id",
        F.col("votes").cast("bigint").alias("votes"),
        F.when(~tied, top["label"]).alias("majority"),
        (top["n"] / F.col("votes")).cast("double").alias("agreement"))
