"""Pack tokenised documents into training sequences of bounded length.

Vector best fit: each sequence has a remaining capacity of tokens, of documents and of
attention cost (the sum of squared piece lengths). Pieces are placed longest first. Among
the sequences that can take a piece under every limit, the one left with the smallest weighted
residual norm gets it, or the one whose residual has the largest dot product with the piece.

Each task packs the documents of its own input split, so texts are never shuffled; a task
ends with a few part-filled sequences at most. Null texts are empty and consist of the end id alone.
Repeated rows are packed each on its own. Sequence ids differ between tasks.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tenantflow.llm.common import small_batches

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A space before white space or the end; elsewhere a space always begins a token.
LOOSE_SPACE = re.compile(r" (?=\s|$)")
MAX_CACHED = 150_000


@dataclass(frozen=True)
class Limits:
    """Capacity of one sequence. The defaults for documents and cost never bind before the tokens do."""

    tokens: int = 1024
    documents: int = 1024
    cost: int = 1024 * 1024
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    rule: str = "norm"  # or "dot"


class WordEncoder:
    """Token ids as little-endian 32-bit bytes, with those of frequent words kept at hand.

    Reads a byte-level BPE vocabulary whose ids follow the order of its merges, and merges with
    tiktoken, which is several times faster on single words. The ids are those of the tokenizers library.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        self.source = tokenizer_json
        self.special = {t["content"] for t in spec["added_tokens"]}
        # The vocabulary writes bytes as characters: printable ones as they are, the others from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        self.merge = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.cache: dict[str, bytes] = {}

    @cached_property
    def with_special(self) -> Tokenizer:
        """The whole tokenizer, read once where a text holds a special token."""
        return Tokenizer.from_str(self.source)

    def ids(self, text: str) -> bytes:
        return array("I", self.merge(text)).tobytes()

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return array("I", self.with_special.encode(text, add_special_tokens=False).ids).tobytes()
        if LOOSE_SPACE.search(text):
            return self.ids(text)
        first, *words = text.split(" ")
        known = list(map(self.cache.get, words))
        if None in known:
            for i, (word, ids) in enumerate(zip(words, known)):
                if ids is None:
                    known[i] = ids = self.ids(" " + word)
                    if len(self.cache) < MAX_CACHED:
                        self.cache[word] = ids
        return self.ids(first) + b"".join(known)


@dataclass
class Packer:
    """Places pieces into open sequences; carries the emptiest ones over to the next pieces."""

    limits: Limits
    next_id: int
    left: np.ndarray = field(default_factory=lambda: np.zeros((0, 3)))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def place(self, lengths: np.ndarray, carried: int = 2048) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset for each piece."""
        full = np.array([self.limits.tokens, self.limits.documents, self.limits.cost], np.float64)
        scale = np.array(self.limits.weights) / full ** 2
        n = len(self.ids)
        left, ids = np.concatenate([self.left, np.zeros((len(lengths), 3))]), np.concatenate([self.ids, np.zeros(len(lengths), np.int64)])
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for i in np.argsort(-lengths, kind="stable"):
            need = np.array([lengths[i], 1, float(lengths[i]) ** 2])
            j = n
            if n:
                rest = left[:n] - need
                value = (rest * rest) @ scale if self.limits.rule == "norm" else -(left[:n] @ (need * scale))
                value[(rest < 0).any(1)] = np.inf
                j = int(value.argmin())
                j = j if value[j] < np.inf else n
            if j == n:
                left[n], ids[n], self.next_id, n = full, self.next_id, self.next_id + 1, n + 1
            sequence[i], offset[i] = ids[j], self.limits.tokens - left[j, 0]
            left[j] -= need
            if left[j].min() < 1:  # full: the last open sequence takes its place
                n -= 1
                left[j], ids[j] = left[n], ids[n]
        keep = np.argsort(-left[:n, 0], kind="stable")[:carried]
        self.left, self.ids = left[keep], ids[keep]
        return sequence, offset


def pack_documents(docs: DataFrame, tokenizer_file: str, limits: Limits = Limits(), end_id: int = 2,
                   buffer_pieces: int = 8192) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids, sequence_id, offset``.

    A document is its token ids and ``end_id``. Only documents longer than a sequence are cut, so
    that every piece but the first is a full sequence. ``ids`` holds little-endian 32-bit ids.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    small_batches(docs.sparkSession)
    size, end = limits.tokens, np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_json)
        packer = Packer(limits, TaskContext.get().partitionId() << 33)
        rows: list[tuple] = []

        def flush():
            lengths = np.array([r[3] for r in rows], np.int64)
            sequence, offset = packer.place(lengths)
            for i in range(0, len(rows), 2048):
                doc_id, piece, start, length, ids = zip(*rows[i:i + 2048])
                yield pa.record_batch([
                    pa.array(doc_id, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()), pa.array(ids, pa.binary()), pa.array(sequence[i:i + 2048]),
                    pa.array(offset[i:i + 2048])], names=["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])
            rows.clear()

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encoder.encode(text or "") + end
                n = len(ids) // 4
                first = (n - 1) % size + 1
                cuts = [0, *range(first, n + 1, size)]
                rows += [(doc_id, k, a, b - a, ids[4 * a:4 * b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                if len(rows) >= buffer_pieces:
                    yield from flush()
        if rows:
            yield from flush()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long")
