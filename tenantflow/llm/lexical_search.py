"""Ranked search by words: the best documents for each query, exactly, over bit-sliced Bloom signatures.

``build_index`` reads the texts once. It keeps, per block of documents of similar size, a bitmap over the
documents for every slice of their Bloom signatures. A term is in the signature once for each level that
its count in the document reaches. ``search`` joins the bitmaps of a query's terms: they show a term wherever
it occurs, and in a few more documents. Their weighted sums, level by level, are thus upper bounds of the
scores. The texts with the highest bounds are scored first; the worst of a query's best scores then excludes
most documents, and all others are scored exactly.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII, compared without the case of
A-Z by 64-bit hashes. A term found ``tf`` times among the ``n`` terms of a document adds
``w * ((1000000000 * tf) div (1000 * tf + 12 * m))`` for each time that it is in the query, where
``m = 75 + (25 * n * N) div L`` and ``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``. ``N`` documents
have terms, ``L`` in all, and ``df`` hold this one.

Null and empty texts are never found. Rows without a doc_id count in the statistics but cannot be named in
a result. Rows that share a doc_id are ranked each. Equal queries are answered once; queries without
terms, or whose terms no document holds, have no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantflow.llm.common import shared_folder, small_batches, stored
from tenantflow.llm.text_arrays import NO_LETTER, find_words, mix, text_blocks

LEVELS = np.array([1, 2, 3, *(a << i for i in range(1, 29) for a in (2, 3))])  # counts at which a term gets a further entry
SLICES, BITS = 4, 12    # slices that an entry sets, and slices per entry of the fullest document of a block
ENTRIES = 1_000_000     # entries that a task gathers before it cuts blocks
CELLS = 1 << 24         # slices times documents in a block
BLOCK = 2_048           # documents in a block at most
QUERIES = 1_000         # queries answered in one pass over the index


@dataclass(frozen=True)
class Index:
    blocks: DataFrame
    documents: int  # with at least one term
    terms: int      # in all of them, repeats included


def term_counts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, hash and count of every distinct term of each text, and the number of terms in each text."""
    words = find_words(data, offsets, NO_LETTER)
    order = np.lexsort((words.hash, words.text))
    text, term = words.text[order], words.hash[order]
    first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (term[1:] != term[:-1])) if len(text) else text)
    return text[first], term[first], np.diff(np.append(first, len(text))), np.diff(words.first)


def slices_of(terms: np.ndarray, level: int | np.ndarray, rows: int) -> np.ndarray:
    """The ``SLICES`` slices that the entry of each term at a level sets."""
    start = mix(terms + np.asarray(level, np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    step = (start >> np.uint64(32)) | np.uint64(1)
    return ((start[:, None] + np.arange(SLICES, dtype=np.uint64) * step[:, None]) % np.uint64(rows)).astype(np.int64)


def _blocks(ids: list[pa.Array], parts: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    """Cut gathered documents into blocks of similar size; the first also has the document count of each term."""
    text, term, count, length = (np.concatenate(x) for x in zip(*parts))
    ids = pa.concat_arrays(ids)
    level = np.searchsorted(LEVELS, count, "right")
    entries = np.bincount(text, level, len(length)).astype(np.int64)
    order = np.argsort(entries, kind="stable")
    begin = np.searchsorted(text, np.arange(len(length) + 1))
    terms, often = np.unique(term, return_counts=True)
    low = int(np.searchsorted(entries[order], 1))
    while low < len(order):
        high = min(low + BLOCK, int(np.searchsorted(entries[order], 2 * entries[order[low]], "right")))
        high = max(low + 1, min(high, low + CELLS // (BITS * int(entries[order[high - 1]]))))
        docs, rows = order[low:high], BITS * int(entries[order[high - 1]])
        own = np.concatenate([np.arange(begin[d], begin[d + 1]) for d in docs])
        place = np.repeat(np.arange(len(docs)), begin[docs + 1] - begin[docs])
        bits = np.zeros((rows, len(docs)), bool)
        for i in range(int(level[own].max())):
            deep = level[own] > i
            bits[slices_of(term[own[deep]], i, rows), place[deep][:, None]] = True
        yield pa.record_batch({
            "doc_ids": pa.array([ids.take(pa.array(docs)).to_pylist()], pa.list_(pa.int64())),
            "lengths": pa.array([length[docs]], pa.list_(pa.int64())), "slices": pa.array([rows], pa.int32()),
            "bits": pa.array([np.packbits(bits, axis=1).tobytes()], pa.binary()),
            "terms": pa.array([terms.view(np.int64)], pa.list_(pa.int64())), "often": pa.array([often], pa.list_(pa.int64()))})
        terms, often, low = terms[:0], often[:0], high


def build_index(docs: DataFrame) -> Index:
    """Signatures of all documents, in a stored table that any number of searches can read."""
    small_batches(docs.sparkSession)

    def run(batches):
        ids, parts, texts, entries = [], [], 0, 0
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                text, term, count, length = term_counts(data, offsets)
                ids.append(batch.column(0).slice(row, len(length)))
                parts.append((text + texts, term, count, length))
                texts, entries = texts + len(length), entries + len(term)
                if entries >= ENTRIES:
                    yield from _blocks(ids, parts)
                    ids, parts, texts, entries = [], [], 0, 0
        if parts:
            yield from _blocks(ids, parts)

    blocks = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_ids array<long>, lengths array<long>, slices int, bits binary, terms array<long>, often array<long>"))
    n = blocks.agg(F.sum(F.size("lengths")).alias("documents"),
                   F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("terms")).first()
    return Index(blocks, n.documents or 0, n.terms or 0)


@dataclass(frozen=True)
class Queries:
    """Queries of one pass: the distinct terms of all, and for each query which ones it has and what they weigh."""

    vocabulary: np.ndarray
    weights: np.ndarray      # of each distinct term; 0 where no document holds it
    terms: np.ndarray        # places in the vocabulary, query by query
    repeats: np.ndarray
    first: np.ndarray
    documents: int
    length: int

    @staticmethod
    def read(texts: list[str], index: Index) -> "Queries":
        first, terms, repeats = [0], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _, data, offsets in text_blocks(pa.array(texts, pa.string())):
            text, term, count, _ = term_counts(data, offsets)
            first.extend((first[-1] + np.cumsum(np.bincount(text, minlength=len(offsets) - 1))).tolist())
            terms.append(term)
            repeats.append(count)
        vocabulary, places = np.unique(np.concatenate(terms), return_inverse=True)

        def held(batches):
            total = np.zeros(len(vocabulary), np.int64)
            for batch in batches:
                at, ok = find(vocabulary, batch.column(0).flatten().to_numpy().view(np.uint64))
                np.add.at(total, at[ok], batch.column(1).flatten().to_numpy()[ok])
            some = np.flatnonzero(total)
            yield pa.record_batch({"i": pa.array(some, pa.int32()), "n": pa.array(total[some])})

        counts = index.blocks.select("terms", "often").where(F.size("terms") > 0).mapInArrow(held, "i int, n long").groupBy("i").agg(F.sum("n").alias("n"))
        weights = np.zeros(len(vocabulary), np.int64)
        for r in counts.collect():  # a row per distinct term of the queries at most
            weights[r.i] = math.floor(1000 * math.log((2 * index.documents + 2) / (2 * r.n + 1)))
        return Queries(vocabulary, weights, places, np.concatenate(repeats), np.array(first), index.documents, index.terms)

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        """What document length adds to the divisor of a term's share."""
        return 12 * (75 + 25 * lengths * self.documents // self.length)

    def bounds(self, bits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Upper bounds of the score of each query (row) for each document (column) of a block."""
        out, damping = np.zeros((len(self.first) - 1, len(lengths))), self.damping(lengths)
        alive, held, before = np.flatnonzero(self.weights), None, 0.0
        for level in range(len(LEVELS)):
            found = np.bitwise_and.reduce(bits[slices_of(self.vocabulary[alive], level, len(bits))], axis=1)
            held = found if held is None else found & held
            some = held.any(1)
            alive, held = alive[some], held[some]
            if not len(alive):
                break
            most = LEVELS[level + 1] - 1 if level + 1 < len(LEVELS) else np.inf
            share = 1e9 / (1000 + damping / most)
            place = np.full(len(self.vocabulary), -1)
            place[alive] = np.arange(len(alive))
            shown, gain = np.unpackbits(held, axis=1, count=len(lengths)), share - before
            for q in np.unique(self._owners[place[self.terms] >= 0]):
                own = slice(self.first[q], self.first[q + 1])
                at = place[self.terms[own]]
                weight = (self.weights[self.terms[own]] * self.repeats[own])[at >= 0].astype(np.float64)
                out[q] += (weight @ shown[at[at >= 0]]) * gain
            before = share
        return out * (1 + 1e-9)

    @property
    def _owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def scores(self, data: np.ndarray, offsets: np.ndarray, texts: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Exact score of each pair of a text and a query."""
        text, term, count, length = term_counts(data, offsets)
        at, ok = find(self.vocabulary, term)
        key, count = text[ok] * len(self.vocabulary) + at[ok], count[ok]
        size = np.diff(self.first)[queries]
        pair = np.repeat(np.arange(len(queries)), size)
        own = np.arange(len(pair)) - np.repeat(np.cumsum(size) - size, size) + self.first[queries][pair]
        place, ok = find(key, texts[pair] * len(self.vocabulary) + self.terms[own])
        pair, own, tf = pair[ok], own[ok], count[place[ok]]
        share = 1_000_000_000 * tf // (1000 * tf + self.damping(length)[texts[pair]])
        out = np.zeros(len(queries), np.int64)
        np.add.at(out, pair, self.weights[self.terms[own]] * self.repeats[own] * share)
        return out


def find(sorted_values: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``values`` in a sorted array, and which of them are really there."""
    if not len(sorted_values):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return at, sorted_values[at] == values


def _read_block(batch: pa.RecordBatch, i: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    doc_ids, lengths, slices, bits = (batch.column(c)[i] for c in range(4))
    known = ~np.array(doc_ids.values.is_null())
    ids = doc_ids.values.fill_null(0).to_numpy()
    return np.where(known, ids, 0), np.where(known, lengths.values.to_numpy(), -1), np.frombuffer(bits.as_py(), np.uint8).reshape(slices.as_py(), -1)


def _candidates(index: Index, queries: Queries, k: int, least: np.ndarray | None) -> DataFrame:
    """Documents whose bound reaches ``least``; without it, the ``k`` highest bounds that each task sees."""
    n = len(queries.first) - 1

    def run(batches):
        best, ids = np.zeros((n, k)), np.zeros((n, k), np.int64)
        for batch in batches:
            for i in range(batch.num_rows):
                own, lengths, bits = _read_block(batch, i)
                bounds = queries.bounds(bits, np.maximum(lengths, 0))
                bounds[:, lengths < 0] = 0
                if least is None:
                    both, names = np.concatenate([best, bounds], 1), np.concatenate([ids, np.broadcast_to(own, bounds.shape)], 1)
                    top = np.argpartition(-both, k - 1, axis=1)[:, :k]
                    best, ids = np.take_along_axis(both, top, 1), np.take_along_axis(names, top, 1)
                else:
                    q, d = np.nonzero((bounds >= least[:, None]) & (bounds > 0))
                    yield pa.record_batch({"doc_id": pa.array(own[d]), "query": pa.array(q, pa.int32()), "bound": pa.array(bounds[q, d])})
        if least is None:
            q, d = np.nonzero(best)
            yield pa.record_batch({"doc_id": pa.array(ids[q, d]), "query": pa.array(q, pa.int32()), "bound": pa.array(best[q, d])})

    return index.blocks.select("doc_ids", "lengths", "slices", "bits").mapInArrow(run, "doc_id long, query int, bound double")


def _best(scored: DataFrame, by: str, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc(by), "doc_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _scored(docs: DataFrame, candidates: DataFrame, queries: Queries) -> DataFrame:
    """Exact scores above zero of the candidates."""
    asked = stored(candidates.groupBy("doc_id").agg(F.collect_set("query").alias("queries")))  # a pass has few queries

    def run(batches):
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                lists = batch.column(2).slice(row, len(offsets) - 1)
                asked, texts = lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
                score = queries.scores(data, offsets, texts, asked)
                yield pa.record_batch({"doc_id": batch.column(0).take(pa.array(row + texts)), "query": pa.array(asked, pa.int32()), "score": pa.array(score)})

    return (docs.select(F.col("doc_id").cast("long"), "text").join(asked, "doc_id").select("doc_id", "text", "queries")
            .mapInArrow(run, "doc_id long, query int, score long").where("score > 0"))


def search(index: Index, docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents of each row of ``items``: ``item_id, rank, doc_id, score``.

    ``docs`` are those that the index was built from. Equal scores rank by doc_id. Items are read in
    passes of about ``QUERIES``, each with two passes over the index and over the texts.
    """
    spark = docs.sparkSession
    small_batches(spark)
    items = stored(items.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).distinct())
    passes = -(-items.count() // QUERIES)
    path, schema = shared_folder(spark), items.select(F.col("id").alias(id_col)).schema.add("rank", "integer").add("doc_id", "long").add("score", "long")
    spark.createDataFrame([], schema).write.parquet(path)
    for i in range(passes if index.terms else 0):
        asked = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == i).collect()
        queries = Queries.read([r.text or "" for r in asked], index)
        first = _best(_scored(docs, _best(_candidates(index, queries, k, None), "bound", k), queries), "score", k)
        least = np.zeros(len(asked))
        for r in first.groupBy("query").agg(F.count("*").alias("n"), F.min("score").alias("score")).where(F.col("n") == k).collect():
            least[r.query] = r.score
        found = _best(_scored(docs, _candidates(index, queries, k, least), queries), "score", k)
        names = spark.createDataFrame([(q, r.id) for q, r in enumerate(asked)], f"query int, `{id_col}` {items.schema['id'].dataType.simpleString()}")
        # At most as many names as one pass has queries.
        found.join(F.broadcast(names), "query").select(id_col, "rank", "doc_id", "score").write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)
