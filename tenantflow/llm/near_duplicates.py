"""Join texts whose sets of five-word shingles are similar, and group them.

MinHash banding finds the candidates: every text has 24 sequences of minimum hashes (trees), cut to
prefixes of one length, and texts meet where one of these prefixes is equal. The length is the longest
at which pairs at the similarity threshold meet with the target recall; it follows from these two
figures alone, not from the texts. Candidates are then compared exactly, on all their shingles.

Texts with equal shingles count as copies and are compared once. Large candidate groups are
dealt out in pairs of blocks, so no task holds more than two blocks and no pair becomes a row.

Words are separated by white space and compared without the case of A-Z. Texts of one to four
words have one shingle of all their words. Null texts and texts without words are alone in their
class. Rows that share a doc_id count as one document; rows without one are left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantflow.llm.common import connected_components, small_batches, stored, unwrapped, with_row_keys
from tenantflow.llm.text_arrays import find_words, mix, powers, text_blocks

TREES, DEPTH = 24, 12
BLOCK = 1024
_TEXT_BITS = np.uint64(54)  # a block has fewer than 1024 texts; the rest of the key is the shingle


def prefix_length(threshold: float, recall: float, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest prefix at which texts of this similarity share one in some tree often enough."""
    length = depth
    while length > 1 and 1 - (1 - threshold ** length) ** trees < recall:
        length -= 1
    return length


def shingles(data: np.ndarray, offsets: np.ndarray, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """All distinct shingles, text by text, and where each text's begin."""
    w = find_words(data, offsets)
    m, texts = len(w.start), len(offsets) - 1
    power, inverse = powers(m + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(w.hash * power[:m])])
    begin = np.arange(max(0, m - n + 1))
    begin = begin[w.text[begin] == w.text[begin + n - 1]]
    count = np.diff(w.first)
    short = np.flatnonzero((count > 0) & (count < n))
    start, end = np.concatenate([begin, w.first[short]]), np.concatenate([begin + n, w.first[short + 1]])
    key = mix((total[end] - total[start]) * inverse[start]) >> (np.uint64(64) - _TEXT_BITS)
    key = np.sort(w.text[start].astype(np.uint64) << _TEXT_BITS | key)
    key = key[np.append(True, key[1:] != key[:-1])] if len(key) else key
    first = np.searchsorted(key, np.arange(texts + 1, dtype=np.uint64) << _TEXT_BITS)
    return key & ((np.uint64(1) << _TEXT_BITS) - np.uint64(1)), first


def tree_prefixes(sets: np.ndarray, first: np.ndarray, length: int, trees: int = TREES) -> np.ndarray:
    """For each non-empty set, a hash of its prefix in every tree."""
    rng = np.random.default_rng(17)
    factor, shift = rng.integers(0, 1 << 32, (2, trees * length), np.uint64).astype(np.uint32)
    small, begin = mix(sets).astype(np.uint32), first[:-1][first[:-1] < first[1:]]
    out = np.zeros((len(begin), trees), np.uint64)
    for i, (a, b) in enumerate(zip(factor | np.uint32(1), shift)):
        least = np.minimum.reduceat(small * a + b, begin).astype(np.uint64)
        out[:, i // length] = mix(out[:, i // length] * np.uint64(31) + least + np.uint64(i))
    return out


def _signatures(docs: DataFrame, length: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                sets, first = shingles(data, offsets)
                some = np.flatnonzero(np.diff(first))
                if not len(some):
                    continue
                total = np.add.reduceat(mix(sets), first[some])
                prefixes = tree_prefixes(sets, first, length)
                yield pa.record_batch({
                    "doc_id": batch.column(0).take(pa.array(row + some)), "set": pa.array(total.view(np.int64)),
                    "size": pa.array(np.diff(first)[some], pa.int32()),
                    "prefixes": pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1) * TREES, pa.int32()), pa.array(prefixes.view(np.int64).ravel()))})
    return docs.mapInArrow(run, "doc_id long, set long, size int, prefixes array<long>")


def overlaps(columns: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Number of common shingles for each pair of ``n`` sets, from the (shingle, set) entries."""
    _, columns, often = np.unique(columns, return_inverse=True, return_counts=True)
    out = np.zeros((n, n), np.float32)
    order = np.argsort(columns, kind="stable")
    columns, rows = columns[order], rows[order]
    rare = often[columns] <= 8
    c, r = columns[rare], rows[rare]
    for shift in range(1, 8):
        same = c[shift:] == c[:-shift]
        if not same.any():
            break
        pair = r[shift:][same] * n + r[:-shift][same]
        out += np.bincount(pair, minlength=n * n).reshape(n, n)
    out += out.T
    c, r = columns[~rare], rows[~rare]
    _, c = np.unique(c, return_inverse=True)
    for a in range(0, int(c.max()) + 1 if len(c) else 0, 1024):
        low, high = np.searchsorted(c, (a, a + 1024))
        held = np.zeros((n, min(1024, int(c.max()) + 1 - a)), np.float32)
        held[r[low:high], c[low:high] - a] = 1
        out += held @ held.T
    return out


def _links(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        doc, copies = table.column("doc").to_numpy(), table.column("copies").to_numpy()
        block, lists = table.column("block").to_numpy(), table.column("shingles").combine_chunks()
        size = np.diff(lists.offsets.to_numpy())
        n = len(doc)
        common = overlaps(lists.flatten().to_numpy(), np.repeat(np.arange(n), size), n)
        linked, links = np.zeros((n, n), bool), np.zeros(n, np.int64)
        parts = [slice(a, a + 128) for a in range(0, n, 128)]
        for p in parts:
            linked[p] = common[p] >= threshold * (size[p, None] + size - common[p]) - 1e-6
            if table.column("cross")[0].as_py():  # pairs within a block belong to another task
                linked[p] &= block[p, None] != block
        np.fill_diagonal(linked, False)
        del common
        label = doc.copy()
        while True:
            new = label.copy()
            for p in parts:
                new[p] = np.minimum(label[p], np.where(linked[p], label, np.iinfo(np.int64).max).min(1))
            if (new == label).all():
                break
            label = new
        for p in parts:
            links[p] = np.where(linked[p], copies, 0).sum(1)
        return pa.table({"doc": doc, "root": label, "links": links})
    return run


def similar_documents(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """``doc_id, class_id, n_links`` for every document.

    ``n_links`` counts the other documents at least as similar as ``threshold``. A class holds
    what such links connect; its id is the smallest doc_id in it.
    """
    small_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    found = stored(_signatures(docs, prefix_length(threshold, recall)))
    sets = stored(found.groupBy("set", "size").agg(F.min("doc_id").alias("doc"), F.countDistinct("doc_id").alias("copies"),
                                                   F.first("prefixes").alias("prefixes")))

    places = sets.select("doc", F.posexplode("prefixes").alias("tree", "prefix"))
    shared = places.groupBy("tree", "prefix").agg(F.min("doc").alias("least"), F.max("doc").alias("most")).where("least < most")
    candidates = places.join(shared.select("tree", "prefix", "least"), ["tree", "prefix"]).select(F.col("doc").alias("a"), F.col("least").alias("b"))
    groups = stored(connected_components(candidates).select(F.col("node").alias("doc"), F.col("component").alias("candidates")))
    blocks = groups.groupBy("candidates").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = (groups.join(blocks, "candidates").join(sets.select("doc", "copies"), "doc")
               .withColumn("block", F.pmod(F.xxhash64("doc"), "blocks").cast("int")))

    def texts_to_sets(batches):
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(batch.num_columns - 1)):
                values, first = shingles(data, offsets)
                part = batch.slice(row, len(offsets) - 1)
                yield pa.record_batch([*part.columns[:-1], pa.ListArray.from_arrays(
                    pa.array(first, pa.int32()), pa.array(values.view(np.int64)))], names=[*part.schema.names[:-1], "shingles"])

    held = (docs.withColumnRenamed("doc_id", "doc").join(members, "doc").select("candidates", "doc", "copies", "blocks", "block", "text")
            .mapInArrow(texts_to_sets, "candidates long, doc long, copies long, blocks int, block int, shingles array<long>"))
    # Block i meets block j in the task (i, j) with i <= j.
    tasks = held.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "candidates", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        (F.col("block") != F.col("other")).alias("cross"), "block", "doc", "copies", "shingles")
    links = stored(tasks.groupBy("candidates", "i", "j").applyInArrow(_links(threshold), "doc long, root long, links long"))

    classes = connected_components(links.select(F.col("doc").alias("a"), F.col("root").alias("b")))
    counted = links.groupBy("doc").agg(F.sum("links").alias("links"))
    by_set = (sets.select("set", "size", "doc", "copies").join(classes.withColumnRenamed("node", "doc"), "doc", "left")
              .join(counted, "doc", "left")
              .select("set", "size", F.coalesce("component", "doc").alias("class_id"),
                      (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    by_doc = found.join(by_set, ["set", "size"]).groupBy("doc_id").agg(F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links"))
    return docs.select("doc_id").distinct().join(by_doc, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def keep_one_per_class(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row of each class of similar texts: that of the smallest doc_id, rows without one last.

    Every row counts by itself, so rows that share a doc_id or have none lose no text of their own.
    """
    keyed = with_row_keys(docs)
    classes = similar_documents(keyed.select(F.col("row_key").alias("doc_id"), "text"), threshold).where("n_links > 0")
    ranked = stored(keyed.select("row_key", F.struct(F.col("doc_id").isNull(), "doc_id", "row_key").alias("rank"))
                    .join(classes, F.col("row_key") == classes["doc_id"]).select("row_key", "rank", "class_id"))
    first = ranked.groupBy("class_id").agg(F.min("rank").alias("first"))
    copies = ranked.join(first, "class_id").where("rank <> first").select("row_key")
    return unwrapped(keyed.join(copies, "row_key", "left_anti"), docs.columns, ("doc_id", "text"))
