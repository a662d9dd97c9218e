"""A quality classifier on learned subword vectors.

Every word and every character n-gram of it has a hashed vector.  Of the word pairs, those
of a word with itself share one vector, so that droning texts show whatever the word is.
A document is the average over its words, and a softmax layer tells its classes apart.
Vectors and layer are learned together by stochastic gradient descent.

Averaging and the layer's weights are both linear.  So after training each vector shrinks
to one number, its share in the score's logit, and scoring a text means looking up words.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.rows import flat_map

#: Hashed vectors and their length; lengths of the n-grams; words a task keeps scored.
BUCKETS, SIZE, GRAMS, KNOWN = 1 << 17, 8, (1, 2, 3), 500_000
#: The vector of words that follow themselves.
REPEAT = BUCKETS
#: Characters up to which a word's buckets are listed and remembered, and bytes of a longer word that are hashed at once.
SHORT, PIECE = 60, 1 << 16
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


_CRC = np.array([zlib.crc32(bytes([b]), 0xFFFFFFFF) ^ 0xFFFFFFFF for b in range(256)], np.uint32)


def _features(word: str) -> list[int]:
    """Buckets of the word and of its character n-grams, which know the word's ends."""
    data = f"<{word}>".encode()
    return [zlib.crc32(word.encode()) % BUCKETS] + [zlib.crc32(data[i:i + n], n) % BUCKETS for n in GRAMS for i in range(len(data) - n + 1)]


def _pieces(word: str) -> Iterator[np.ndarray]:
    """The buckets of ``_features`` for a long word, a bounded number at a time."""
    yield np.array([zlib.crc32(word.encode()) % BUCKETS])
    data = np.frombuffer(f"<{word}>".encode(), np.uint8)
    for n in GRAMS:
        for at in range(0, len(data) - n + 1, PIECE):
            part = data[at:at + PIECE + n - 1]
            crc = np.full(len(part) - n + 1, n ^ 0xFFFFFFFF, np.uint32)
            for i in range(n):
                crc = _CRC[(crc ^ part[i:i + len(crc)]) & np.uint32(255)] ^ crc >> np.uint32(8)
            yield (crc ^ np.uint32(0xFFFFFFFF)) % np.uint32(BUCKETS)


def _repeats(words: list[str]) -> float:
    """The share of words that follow themselves."""
    return sum(map(eq, words, islice(words, 1, None))) / len(words)


@dataclass(frozen=True)
class QualityModel:
    """What each bucket adds to the logit of class 1, and the logit of an empty text."""

    shares: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id`` and ``score``, the probability of class 1, for every whole ``text``.

        A null, empty or blank text has no words and gets the score of the bias alone.
        """
        shares, bias = self.shares, self.bias

        def prepare():
            known: dict[str, float] = {}

            def long_word(word):
                sums = [(float(shares[ids].sum(dtype=float)), len(ids)) for ids in _pieces(word)]
                return sum(s for s, _ in sums) / sum(n for _, n in sums)

            def score(doc_id, text):
                words = _WORD.findall(text or "")
                if len(known) > KNOWN:
                    known.clear()
                own = {}
                for word in set(words).difference(known):
                    if len(word) > SHORT:
                        own[word] = long_word(word)
                    else:
                        known[word] = float(shares[_features(word)].mean())
                logit = bias + (sum([own[w] if w in own else known[w] for w in words] if own else [known[w] for w in words]) / len(words) + shares[REPEAT] * _repeats(words) if words else 0.0)
                return [(doc_id, float(1 / (1 + np.exp(-np.clip(logit, -500, 500)))))]

            return score

        return flat_map(docs.select("doc_id", "text"), prepare, "doc_id long, score double")


def _learn(texts: list[str], labels: list[int], epochs: int, rate: float, seed: int) -> tuple[np.ndarray, float]:
    """Train on one document at a time; returns the shares and the bias."""
    draw = np.random.default_rng(seed)
    vectors = draw.normal(0, 0.1, (BUCKETS + 1, SIZE)).astype(np.float32)
    layer, bias = draw.normal(0, 0.1, (SIZE, 2)).astype(np.float32), np.zeros(2, np.float32)
    known: dict[str, list[int]] = {}
    rows = []
    for text in texts:
        words = _WORD.findall(text or "")
        short = [w for w in words if len(w) <= SHORT]
        for w in set(short).difference(known):
            known[w] = _features(w)
        ids = np.array([i for w in short for i in known[w]], dtype=np.int32)
        parts = np.repeat(np.array([1 / len(known[w]) / len(words) for w in short], np.float32), np.array([len(known[w]) for w in short], int))
        sums = np.bincount(ids, parts, BUCKETS + 1).astype(float)
        for w, times in Counter(w for w in words if len(w) > SHORT).items():
            count = sum(len(ids) for ids in _pieces(w))
            for ids in _pieces(w):
                np.add.at(sums, ids, times / count / len(words))
        sums[REPEAT] = _repeats(words) if words else 0
        own = np.flatnonzero(sums)
        rows.append((own.astype(np.int32), sums[own].astype(np.float32)[:, None]))
    target = np.eye(2, dtype=np.float32)[labels] if labels else np.zeros((0, 2), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in draw.permutation(len(rows)):
            ids, parts = rows[i]
            own = vectors[ids]
            mean = (own * parts).sum(axis=0)
            logits = mean @ layer + bias
            odds = np.exp(logits - logits.max())
            wrong = odds / odds.sum() - target[i]
            back = layer @ wrong
            layer -= step * np.outer(mean, wrong)
            bias -= step * wrong
            vectors[ids] = own - step * parts / (parts ** 2).sum().clip(1e-6) * 0.1 * back if len(ids) else own
    return vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0])


def train_quality(docs: DataFrame, labels: DataFrame, most: int = 2500, epochs: int = 3, rate: float = 1.0, seed: int = 7) -> QualityModel:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1) and the whole texts of their documents.

    At most ``most`` labelled documents are used, chosen by a hash of the id, which bounds
    the one task that trains.  Null labels are left out.  Without labels every text scores 0.5.
    """
    chosen = labels.where("quality in (0, 1)").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "text").coalesce(1)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        shares, bias = _learn(table["text"].to_pylist(), table["quality"].to_pylist(), epochs, rate, seed) if len(table) else (np.zeros(BUCKETS + 1), 0.0)
        yield pa.RecordBatch.from_pydict({"shares": [shares.astype("<f4").tobytes()], "bias": [bias]})

    row = sample.select("text", F.col("quality").cast("int").alias("quality")).mapInArrow(train, "shares binary, bias double").first()
    return QualityModel(np.frombuffer(row["shares"], "<f4") if row else np.zeros(BUCKETS + 1, np.float32), row["bias"] if row else 0.0)
