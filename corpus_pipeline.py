"""A training corpus from raw documents, in five stages.

Each stage takes what the one before it kept.  All but the last return the columns of
``documents``; the last writes the token shards and returns where each document is.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm import decontamination, mixing, near_duplicates, quality, tokens
from tickerpulse.llm.storage import stored
from tickerpulse.session import work_folder


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects (a score below 0.3)."""
    model = quality.train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rejected = model.score(docs).where("score < 0.3").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each group of near duplicates."""
    groups = near_duplicates.near_duplicates(docs, work_folder(spark, None, "near-duplicates"))
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat ten words in a row of a benchmark item, or are a shorter item as a whole.

    A short answer inside a longer text, such as a name or a year, says nothing about where the text is from.
    """
    # The words that decontamination compares, joined by single spaces.
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.trim(F.regexp_replace(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    is_short = F.size(F.split(words, " ", 10)) < 10
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    passages = decontamination.contamination(docs, items.where(~is_short)).where(F.size("spans") > 0).select("doc_id")
    answers = items.where(is_short & (words != "")).select(words.alias("words")).distinct()
    whole = docs.where(is_short).select("doc_id", words.alias("words")).join(answers, "words", "left_semi").select("doc_id")
    return docs.join(passages.unionByName(whole), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target weights."""
    taken = mixing.mix(docs, work_folder(spark, None, "mix")).where("copies > 0").select("doc_id", "copies").distinct()
    return docs.join(taken, "doc_id").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the corpus as token shards; one row per document with its place and checksum."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return tokens.crc32(tokens.read_token_shards(tokens.write_token_shards(docs, file, work_folder(spark, None, "tokens"))))


STAGES = [
    ("quality classifier", keep_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("token shards", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written before the next one reads it."""
    folder, docs = work_folder(spark, None, "corpus"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), folder, f"stage-{i}")
    return docs
