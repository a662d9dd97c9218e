"""The operators applied to whole tables, each with the parameters used in production.

Every function takes a session and the folder that holds the tables, and returns one row
per document, page or hit, with digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm import (decontamination, lines, mixing, near_duplicates, page_text, passages, quality, secrets, tokens, vector_search,
                             warc, whitening)
from tickerpulse.session import work_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in windows of benchmark items, and of which items."""
    found = decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["words"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates (3-word shingles, 85 % shared), and the one of it to keep."""
    found = near_duplicates.near_duplicates(_table(spark, folder, "documents"), work_folder(spark, None, "near-duplicates"), size=3, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts of the base kinds, a digest of their spans, and all spans."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    kinds = [r.kind for r in secrets.BASE]
    base = F.filter("spans", lambda s: s["kind"].isin(kinds))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, kinds),
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from each document, next to its source's size and target."""
    found = mixing.mix(_table(spark, folder, "documents"), work_folder(spark, None, "mix"))
    return found.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def token_checksums(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenise all documents into shards, read them back, and give each document's place and checksum."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    shards = tokens.write_token_shards(_table(spark, folder, "documents"), file, work_folder(spark, None, "tokens"))
    return tokens.crc32(tokens.read_token_shards(shards))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document; every fifth document by id hash is held out from training."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality.train_quality(docs, labels.where(~held_out))
    return model.score(docs).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector, on components scaled to whole numbers."""
    scaled = _table(spark, folder, "embeddings").select("vec_id", F.transform("embedding", lambda x: F.when(
        F.isnan(x) | (F.abs(x) == float("inf")), x.cast("double")).otherwise(F.floor(64 * x.cast("double")).cast("double"))).alias("vector"))
    found = vector_search.top_k(scaled, scaled.where("vec_id % 20 = 0"), work_folder(spark, None, "vectors"))
    return found.withColumn("score", F.col("score").cast("long"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document loses because a smaller doc_id has the same 50 in a row."""
    found = passages.drop_repeated_passages(_table(spark, folder, "documents"), work_folder(spark, None, "passages"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that each document loses because five or more documents share them."""
    docs, place = _table(spark, folder, "documents"), work_folder(spark, None, "lines")
    found = lines.drop_common_lines(docs, lines.count_lines(lines.line_entries(docs)), place)
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives, read them back, and list the records."""
    place = work_folder(spark, None, "archives")
    archives = warc.write_archives(warc.record_chunks(_table(spark, folder, "pages"), place), place)
    return warc.read_archives(archives, with_data=False).where("last").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding in its four leading principal components, scaled to unit variance."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return whitening.whiten(vectors, work_folder(spark, None, "whitening"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_text.page_text(_table(spark, folder, "pages"), work_folder(spark, None, "page-text"))
