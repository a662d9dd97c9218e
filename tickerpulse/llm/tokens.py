"""Tokenised corpora: whole texts to token ids, stored as wavelet-matrix shards.

Documents are dealt out by ranges of ``doc_id``, so the shards in name order hold
the corpus in ``doc_id`` order.  A shard closes after a fixed number of tokens,
which bounds a task's memory whatever the size of its partition.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.llm import storage, wavelet

#: Tokens after which a shard is closed.
SHARD_TOKENS = 2_000_000
#: Memory for encoded pieces.  Beyond it, only the most used ones stay, in half of it.
CACHE_BYTES = 40_000_000
#: What a piece takes beside its characters and ids: where both end, and its uses.
ENTRY_BYTES = 24
#: Documents, and characters, whose new pieces are encoded together.
TOGETHER, CHARACTERS = 2_000, 4_000_000
#: A space that is followed by white space, or that ends the text.
_ODD_SPACE = re.compile(r" (?:\s|$)")
_CUT = re.compile(r"(?= \S)")


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct piece once.

    The tokenizer never joins characters across a space that stands before
    another character, so a text may be cut there and the pieces encoded apart.
    Words repeat, and looking up a piece is far cheaper than encoding it again.
    For the same reason, new pieces are encoded as one text: a piece begins
    wherever a token begins with a space.  Known pieces lie in Arrow arrays, which
    are small enough for a worker process to keep from task to task.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        vocabulary = self.tokenizer.get_vocab()
        self.bits = (self.tokenizer.get_vocab_size() - 1).bit_length()
        self.dtype = np.dtype("<u2" if self.bits <= 16 else "<u4")
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True  # how the vocabulary writes a space
        # Pieces, the ids of each and how often it was used.  Only a text's first piece can be empty.
        self.known, self.ids, self.uses = pa.array([""], pa.large_string()), pa.array([b""], pa.large_binary()), np.zeros(1, np.int64)

    def _encoded(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, dtype=self.dtype) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: pa.Array) -> None:
        """Find and remember the ids of ``pieces``, each with a space before it."""
        texts = pieces.to_numpy(zero_copy_only=False)
        # With a space inside, a piece cannot be told from two.
        whole = pc.invert(pc.match_substring(pieces, " ")).to_numpy(zero_copy_only=False)
        ids = self._encoded([" " + " ".join(texts[whole])])[0]
        cuts = np.flatnonzero(self.opens[ids])
        if len(cuts) != np.count_nonzero(whole) or len(cuts) and cuts[0]:
            whole[:], cuts, ids = False, cuts[:0], ids[:0]
        ends = np.append(cuts, len(ids)) * self.dtype.itemsize
        found = pa.concat_arrays([
            pa.Array.from_buffers(pa.large_binary(), len(cuts), [None, pa.py_buffer(ends), pa.py_buffer(ids)]),
            pa.array([x.tobytes() for x in self._encoded([" " + x for x in texts[~whole]])], pa.large_binary())])
        self.known, self.uses = pa.concat_arrays([self.known, pieces]), np.append(self.uses, np.zeros(len(texts), np.int64))
        self.ids = pa.concat_arrays([self.ids, found.take(pa.array(np.argsort(np.argsort(~whole, kind="stable"))))])

    def _trim(self) -> None:
        """Forget the least used pieces once all of them take more than ``CACHE_BYTES``."""
        sizes = pc.add(pc.binary_length(self.known), pc.binary_length(self.ids)).to_numpy() + ENTRY_BYTES
        if sizes.sum() > CACHE_BYTES:
            order = np.argsort(self.uses[1:], kind="stable")[::-1] + 1  # of equals, the newest first
            stay = np.append(0, order[np.cumsum(sizes[order]) <= CACHE_BYTES // 2])
            self.known, self.ids, self.uses = self.known.take(pa.array(stay)), self.ids.take(pa.array(stay)), self.uses[stay]

    def _pieces(self, texts: list[str]) -> pa.Array:
        """Each text's pieces, without the spaces between them."""
        odd = [i for i, t in enumerate(texts) if _ODD_SPACE.search(t)]
        if not odd:
            return pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        texts = texts.copy()
        cut = [_CUT.split(texts[i]) for i in odd]
        for i in odd:
            texts[i] = ""
        plain = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        places = np.arange(len(texts))
        places[odd] = len(texts) + np.arange(len(odd))
        return pa.concat_arrays([plain, pa.array([[start, *(x[1:] for x in rest)] for start, *rest in cut], plain.type)]).take(pa.array(places))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian integers of ``dtype``.

        A special token's string in a text becomes that token, as the tokenizer has it.
        """
        cut, before = self._pieces(texts), len(self.known)
        # Known pieces come first, so each has its place in them as its code, and new ones have the next.
        pieces = pa.concat_arrays([self.known, cut.flatten()]).dictionary_encode()
        codes, ends = pieces.indices.to_numpy()[before:].copy(), cut.offsets.to_numpy()
        if len(pieces.dictionary) > before:
            self._learn(pieces.dictionary[before:])
        self.uses += np.bincount(codes, minlength=len(self.uses))
        # Where a text begins, no space stands before its first piece.
        first = ends[:-1]
        starts = self._encoded(pieces.dictionary.take(pa.array(codes[first])).to_pylist())
        codes[first] = len(self.known) + np.arange(len(texts))
        ids = pa.concat_arrays([self.ids, pa.array([x.tobytes() for x in starts], pa.large_binary())]).take(pa.array(codes))
        bounds, data = np.frombuffer(ids.buffers()[1], np.int64)[ends].tolist(), ids.buffers()[2]
        self._trim()
        return [data[x:y].to_pybytes() for x, y in pairwise(bounds)]


@lru_cache(1)
def _encoder(tokenizer_file: str) -> PieceEncoder:
    """One encoder for each worker process, so that its frequent pieces last from task to task."""
    return PieceEncoder(tokenizer_file)


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[str]]]:
    """Documents in groups of bounded size."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            ids.append(doc_id)
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if len(ids) >= TOGETHER or size >= CHARACTERS:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def write_token_shards(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0) -> DataFrame:
    """Encode every ``text`` and write the ids, each document followed by ``end_id``.

    Returns one row per shard: ``shard``, ``path``, ``documents``, ``tokens``.
    Needs ``doc_id`` and ``text``; other columns are ignored.  A null text counts
    as empty and gives the end id alone.  Rows that repeat a doc_id are each kept.
    An empty table gives no shards.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = _encoder(tokenizer_file), TaskContext.get().partitionId()
        end, width = np.array([end_id], dtype=encoder.dtype).tobytes(), encoder.dtype.itemsize
        ids, parts, size, made = [], [], 0, 0

        def close() -> pa.RecordBatch:
            path = f"{folder}/shard-{task:06d}-{made:05d}.wvmx"
            ends = np.cumsum([len(p) // width for p in parts])
            matrix = wavelet.WaveletMatrix.build(np.frombuffer(b"".join(parts), dtype=encoder.dtype), encoder.bits)
            with storage.new_file(path) as out:
                wavelet.write_shard(out, np.array(ids), ends, matrix)
            return pa.RecordBatch.from_pydict({"shard": [task << 20 | made], "path": [path], "documents": [len(ids)], "tokens": [size]})

        for group, texts in _together(batches):
            for doc_id, encoded in zip(group, encoder.encode(texts), strict=True):
                ids.append(doc_id)
                parts.append(encoded + end)
                size += len(parts[-1]) // width
                if size >= SHARD_TOKENS:
                    yield close()
                    ids, parts, size, made = [], [], 0, made + 1
        if ids:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    manifest = ordered.mapInArrow(write, "shard long, path string, documents long, tokens long")
    return storage.stored(manifest, folder, "manifest")


def read_token_shards(manifest: DataFrame) -> DataFrame:
    """Read shards back: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    (with the end id) and ``ids`` (little-endian unsigned 32-bit integers), one row per document."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch["path"].to_pylist(), batch["before"].to_pylist(), strict=True):
                with storage.open_file(path) as source:
                    doc_ids, ends, matrix = wavelet.read_shard(source)
                data, starts = matrix.decode(), np.concatenate([[0], ends[:-1]])
                for at in range(0, len(doc_ids), 2000):
                    a, b = starts[at:at + 2000], ends[at:at + 2000]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(doc_ids[at:at + 2000], pa.int64()), pa.array(before + a, pa.int64()), pa.array(b - a, pa.int64()),
                        pa.array([data[x:y].astype("<u4").tobytes() for x, y in zip(a, b, strict=True)], pa.binary())],
                        names=["doc_id", "start", "n_tokens", "ids"])

    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one short row per shard
    placed = manifest.select("shard", "path", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    # Shards are large and their rows are few, so each goes to a task of its own.
    tasks = max(1, manifest.count())
    return placed.repartition(tasks, "shard").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def crc32(ids: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``."""
    return ids.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
