"""The queries on whole tables, against plain versions with the same parameters written out."""

import math
import os
import sys
import zlib

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
import plain

from tickerpulse.llm import queries


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return path if os.path.isdir(path) else pytest.skip(f"no {request.param}")


def read(spark, folder, table, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/{table}.parquet").select(*columns).collect()]


def same(df, want, *columns):
    found = df.select(*columns) if columns else df
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)


def test_documents(spark, folder):
    docs = read(spark, folder, "documents", "doc_id", "text")
    same(queries.benchmark_overlap(spark, folder), plain.benchmark_overlap(docs, read(spark, folder, "benchmark", "item_id", "text")))
    same(queries.near_duplicate_groups(spark, folder), [(*r, r[0] == r[2]) for r in plain.near_duplicates(docs, 3, 85)])
    same(queries.secret_spans(spark, folder).drop("spans"), plain.secrets(docs))
    same(queries.repeated_passages(spark, folder), plain.repeated_passages(docs))
    same(queries.common_lines(spark, folder), plain.common_lines(docs))


def test_token_checksums(spark, folder):
    from tokenizers import Tokenizer
    tokenizer, at, want = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), 0, []
    for doc_id, text in sorted(read(spark, folder, "documents", "doc_id", "text"), key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((doc_id, at, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))))
        at += len(ids)
    same(queries.token_checksums(spark, folder), want)


def test_source_mix(spark, folder):
    rows = read(spark, folder, "documents", "doc_id", "text", "source")
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(plain.WORD.findall(text or ""))
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights, targets, total = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, {}, 1.5 * sum(sizes.values())
    while True:
        rest = [s for s in names if s not in targets]
        level = (total - sum(targets.values())) / max(1, sum(weights[s] for s in rest))
        above = [s for s in rest if level * weights[s] > 2 * sizes[s]]
        if not above:
            targets |= {s: level * weights[s] for s in rest}
            break
        targets |= {s: 2.0 * sizes[s] for s in above}
    found = queries.source_mix(spark, folder).collect()
    assert len(found) == len(rows) and all(0 <= r["taken"] <= 2 * r["size"] for r in found)
    for source in names:
        own = [r for r in found if r["source"] == source]
        assert {r["source_size"] for r in own} == {sizes[source]} and own[0]["target"] == pytest.approx(targets[source])
        # Single documents are a large part of a source that has few.
        near = 0.01 * targets[source] if len(own) >= 40 else max(r["size"] for r in own) / 2
        assert abs(sum(r["taken"] for r in own) - targets[source]) <= near


def test_nearest_vectors_and_pages(spark, folder):
    vectors = [(i, [math.floor(64 * x) for x in v]) for i, v in read(spark, folder, "embeddings", "vec_id", "embedding")
               if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    same(queries.nearest_vectors(spark, folder), plain.top_vectors(vectors, [v for v in vectors if v[0] % 20 == 0], 20))
    same(queries.archived_pages(spark, folder), plain.archived_pages(read(spark, folder, "pages", "page_id", "html")),
         "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def test_quality_scores(spark, folder):
    found = queries.quality_scores(spark, folder).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(i for i, in read(spark, folder, "documents", "doc_id"))
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) and r["predicted"] == int(r["score"] >= 0.3) and 0 <= r["score"] <= 1 for r in found)
