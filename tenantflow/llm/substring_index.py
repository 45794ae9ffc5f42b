"""Remove every byte that lies in a 50-byte string which an earlier document also holds.

The strings are found by induced sorting, spread over the cluster. Sorting all suffixes
would write several times the corpus to disk, so only sampled ones travel: of every ``SPAN`` bytes,
the suffix with the least hash. Equal strings hold equal samples at the same place.

1. Tuples of each sampled suffix (prefix, fingerprint of all it stands for, smallest document) go
   to the bucket of their prefix, through Spark's disk-backed sort and shuffle. A tuple that equals
   one of an earlier document is repeated as a whole.
2. Only where suffixes share a prefix but differ further on, their bytes follow. A bucket sorts
   these, notes common-prefix lengths, and induces the order of the strings that begin one, two
   and more bytes further left from the order already known. That decides every single start.

Both answers return to the documents' blocks. A block sends equal tuples once, so a passage
that millions of documents share adds one tuple per block. Texts are shuffled once; all
steps read that same exchange.

Texts are handled as UTF-8 bytes, null texts as empty ones. Matches never cross documents. Documents
with equal ids don't remove from each other; rows without an id rank last. Each row gives one result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenantflow.llm.text_arrays import mix, powers, prefix_hash, span_hash

SPAN = 50               # bytes of a repeated string
PREFIX = 16             # bytes by which samples are chosen and dealt out
LEFT = SPAN - PREFIX    # a string begins this many bytes before its sample at most
SEGMENT = 1 << 20
_PLACE = np.uint64(22)

REPEATED, SHARED = 1, 2


@dataclass
class Samples:
    """Sampled suffixes of a block: their place, the first and last start they stand for, and hashes."""

    at: np.ndarray
    low: np.ndarray
    high: np.ndarray
    prefix: np.ndarray
    whole: np.ndarray


def sample_suffixes(data: np.ndarray, offsets: np.ndarray) -> Samples:
    # Starts whose string would leave the document are no starts.
    edge = np.zeros(len(data) + 1, np.int32)
    np.add.at(edge, np.maximum(offsets[:-1], offsets[1:] - SPAN + 1), 1)
    np.add.at(edge, offsets[1:], -1)
    inside = np.cumsum(edge[:-1]) == 0
    parts = [[np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)] * 2]
    for s in range(0, len(data) - SPAN + 1, SEGMENT):
        d = data[s:s + SEGMENT + SPAN - 1]
        total, inverse = prefix_hash(d), powers(len(d) + 1)[1]
        n = len(d) - PREFIX + 1
        h = mix((total[PREFIX:] - total[:-PREFIX]) * inverse[:n])
        least = h >> _PLACE << _PLACE | np.arange(n, dtype=np.uint64)
        width = 1
        while width * 2 <= LEFT + 1:
            least, width = np.minimum(least[:-width], least[width:]), width * 2
        if rest := LEFT + 1 - width:
            least = np.minimum(least[:-rest], least[rest:])
        start = np.flatnonzero(inside[s:s + len(least)])
        if not len(start):
            continue
        at = (least[start] & np.uint64((1 << 22) - 1)).astype(np.int64)
        first = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (start[1:] != start[:-1] + 1)))
        low, high, at = start[first], start[np.append(first[1:], len(start)) - 1], at[first]
        whole = mix(span_hash(total, low, high + SPAN) + (at - low).astype(np.uint64))
        parts.append([at + s, low + s, high + s, h[at], whole])
    return Samples(*(np.concatenate(x) for x in zip(*parts)))


def _planes(x: np.ndarray, n: int) -> bytes:
    """The ``n`` high bytes of 64-bit numbers, byte by byte, so that equal ones compress away."""
    return x.view(np.uint8).reshape(-1, 8)[:, 8 - n:].T.tobytes()


def _from_planes(data: bytes, n: int) -> np.ndarray:
    out = np.zeros((len(data) // n, 8), np.uint8)
    out[:, 8 - n:] = np.frombuffer(data, np.uint8).reshape(n, -1).T
    return out.view(np.uint64).ravel()


class Block:
    """The documents of one block in order of their ids, with the distinct tuples they send."""

    def __init__(self, table: pa.Table, buckets: int):
        ids = table.column("doc_id").combine_chunks()
        rank = ids.fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
        texts = [t.as_buffer() for t in table.column("data").combine_chunks()]
        # The order must not depend on how the shuffle delivered the rows.
        order = np.argsort(rank, kind="stable")
        if (np.diff(rank[order]) == 0).any():
            order = np.array(sorted(range(len(rank)), key=lambda i: (rank[i], bytes(texts[i]))))
        self.rows, self.rank = table.column("row").combine_chunks().take(pa.array(order)), (rank[order].astype(np.uint64) ^ np.uint64(1 << 63))
        texts = [texts[i] for i in order]
        self.offsets = np.concatenate([[0], np.cumsum([t.size for t in texts])]).astype(np.int64)
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.samples = s = sample_suffixes(self.data, self.offsets)
        _, first, same = np.unique(s.whole, return_index=True, return_inverse=True)
        doc = self.rank[np.searchsorted(self.offsets, s.low, "right") - 1]
        bucket = (s.prefix[first] % np.uint64(buckets)).astype(np.int64)
        by_bucket = np.argsort(bucket, kind="stable")
        place = np.empty(len(first), np.int64)
        place[by_bucket] = np.arange(len(first))
        self.sent, self.tuple_of = first[by_bucket], place[same]
        self.doc = doc[self.sent]
        self.later = doc > self.doc[self.tuple_of]  # an earlier document of this block holds the same
        self.bucket, self.cut = np.unique(bucket[by_bucket], return_index=True)
        self.cut = np.append(self.cut, len(first))

    def codes(self, replies: pa.Table) -> np.ndarray:
        """What the buckets say of each sent tuple."""
        return self._answers(replies, 1, np.uint8, np.arange(len(self.sent)))

    def starts(self, replies: pa.Table, shared: np.ndarray) -> np.ndarray:
        """For each tuple that sent its bytes, a bit for every start (counted back from the sample)."""
        return self._answers(replies, 2, np.uint64, shared)

    def _answers(self, replies: pa.Table, step: int, kind: type, places: np.ndarray) -> np.ndarray:
        out = np.zeros(len(self.sent), kind)
        bounds = dict(zip(self.bucket.tolist(), zip(self.cut[:-1], self.cut[1:])))
        for s, bucket, answer in zip(*(replies.column(c).to_pylist() for c in ("step", "bucket", "answer"))):
            if s == step:
                a, b = np.searchsorted(places, bounds[bucket])
                out[places[a:b]] = np.frombuffer(answer, kind)
        return out


def judge_tuples(prefix: np.ndarray, whole: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """REPEATED: an earlier document has the same tuple. SHARED: others share the prefix only."""
    codes = np.zeros(len(prefix), np.uint8)
    order = np.argsort(prefix, kind="stable")
    same = prefix[order][1:] == prefix[order][:-1]
    some = order[np.append(same, False) | np.append(False, same)]
    some = some[np.lexsort((doc[some], whole[some], prefix[some]))]
    if not len(some):
        return codes
    p, w, d = prefix[some], whole[some], doc[some]
    new_prefix = np.append(True, p[1:] != p[:-1])
    new_tuple = new_prefix | np.append(True, w[1:] != w[:-1])
    first = np.maximum.accumulate(np.where(new_tuple, np.arange(len(p)), 0))
    group = np.cumsum(new_prefix) - 1
    several = np.bincount(group, new_tuple) > 1
    codes[some] = np.where(d > d[first], REPEATED, np.where(several[group], SHARED, 0))
    return codes


def induce_starts(context: np.ndarray, low: np.ndarray, high: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which strings around shared samples an earlier document holds too.

    ``context`` has ``LEFT`` bytes before each sample and ``SPAN`` from it on. The string that begins
    ``i`` bytes before it counts if ``high <= i <= low``. Returns bit ``i`` for each repeated one.
    """
    n = len(doc)
    right = np.zeros((n, -(-SPAN // 8) * 8), np.uint8)
    right[:, :SPAN] = context[:, LEFT:]
    words = right.view(">u8").astype(np.uint64)
    order = np.lexsort(words.T[::-1])
    context, low, high, doc = context[order], low[order], high[order], doc[order]
    differs = context[1:, LEFT:] != context[:-1, LEFT:]
    common = np.where(differs.any(1), differs.argmax(1), SPAN)   # with the suffix before, in sorted order
    found, left = np.zeros(n, np.uint64), np.zeros(n, np.int64)
    for i in range(LEFT + 1):
        if i:  # one byte further left: the order follows from that byte and the order so far
            left = np.unique(left << 8 | context[:, LEFT - i], return_inverse=True)[1]
        rows = np.flatnonzero((high <= i) & (i <= low))
        suffix = np.append(0, np.cumsum(common < SPAN - i))
        key = left[rows] << 32 | suffix[rows]
        by_key = np.lexsort((doc[rows], key))
        k, d = key[by_key], doc[rows][by_key]
        first = np.maximum.accumulate(np.where(np.append(True, k[1:] != k[:-1]), np.arange(len(k)), 0)) if len(k) else k
        found[rows[by_key[d > d[first]]]] |= np.uint64(1 << i)
    out = np.empty(n, np.uint64)
    out[order] = found
    return out


def repeated_bytes(docs: DataFrame, block_bytes: int = 4 << 20) -> DataFrame:
    """Adds the removed ``spans`` (array of ``start`` and ``end`` in bytes) and the ``kept`` bytes to each row; drops ``text``."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("text", "spans", "kept")])
    raw = docs.select(others.alias("row"), F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("data"))
    size = raw.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    # Long texts go to blocks by content as well, so rows with one common id don't meet in one block.
    dealt = raw.withColumn("block", F.pmod(F.xxhash64("doc_id", F.octet_length("data")), F.lit(blocks))).repartition("block")

    def send_tuples(table: pa.Table) -> pa.Table:
        b, block = Block(table, blocks), table.column("block")[0].as_py()
        s, rows = b.samples, []
        for bucket, i, j in zip(b.bucket.tolist(), b.cut, b.cut[1:]):
            sent = b.sent[i:j]
            rows.append((bucket, block, _planes(s.prefix[sent], 6), _planes(s.whole[sent], 5), _planes(b.doc[i:j], 8)))
        return _table(rows, ["bucket", "block", "prefix", "whole", "doc"])

    def answer_tuples(table: pa.Table) -> pa.Table:
        parts = [[_from_planes(x, n) for x in table.column(c).to_pylist()] for c, n in (("prefix", 6), ("whole", 5), ("doc", 8))]
        codes = judge_tuples(*(np.concatenate(p) for p in parts))
        return _answers(table, codes, [len(x) for x in parts[0]], 1)

    def send_bytes(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _table([], ["bucket", "block", "context", "reach", "doc"])
        b, block = Block(table, blocks), table.column("block")[0].as_py()
        shared = np.flatnonzero(b.codes(replies) == SHARED)
        s, rows = b.samples, []
        padded = np.concatenate([np.zeros(LEFT, np.uint8), b.data, np.zeros(SPAN, np.uint8)])
        for bucket, i, j in zip(b.bucket.tolist(), *np.searchsorted(shared, (b.cut[:-1], b.cut[1:]))):
            if i < j:
                sent = b.sent[shared[i:j]]
                at = s.at[sent]
                context = padded[at[:, None] + np.arange(LEFT + SPAN)]
                reach = np.stack([at - s.low[sent], at - s.high[sent]]).astype(np.uint8)
                rows.append((bucket, block, context.tobytes(), reach.tobytes(), _planes(b.doc[shared[i:j]], 8)))
        return _table(rows, ["bucket", "block", "context", "reach", "doc"])

    def answer_bytes(table: pa.Table) -> pa.Table:
        context = np.frombuffer(b"".join(table.column("context").to_pylist()), np.uint8).reshape(-1, LEFT + SPAN)
        low, high = np.concatenate([np.frombuffer(x, np.uint8).reshape(2, -1) for x in table.column("reach").to_pylist()], 1)
        docs_of = [_from_planes(x, 8) for x in table.column("doc").to_pylist()]
        return _answers(table, induce_starts(context, low, high, np.concatenate(docs_of)), [len(x) for x in docs_of], 2)

    def cut_out(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _result(table.column("row").combine_chunks(), [], [], [0])
        b = Block(table, blocks)
        codes, s = b.codes(replies), b.samples
        starts = b.starts(replies, np.flatnonzero(codes == SHARED))[b.tuple_of]
        change = np.zeros(len(b.data) + 1, np.int32)
        whole = b.later | (codes[b.tuple_of] == REPEATED)
        np.add.at(change, s.low[whole], 1)
        np.add.at(change, s.high[whole] + SPAN, -1)
        some = np.flatnonzero(~whole & (starts > 0))
        for i in range(LEFT + 1):
            at = s.at[some[(starts[some] >> np.uint64(i)) & np.uint64(1) == 1]] - i
            np.add.at(change, at, 1)
            np.add.at(change, at + SPAN, -1)
        gone = np.cumsum(change[:-1]) > 0
        kept, spans, counts = [], [], [0]
        for a, e in zip(b.offsets, b.offsets[1:]):
            g = gone[a:e]
            kept.append(b.data[a:e][~g].tobytes())
            edges = np.flatnonzero(np.diff(np.concatenate([[False], g, [False]]).astype(np.int8)))
            spans.append(edges)
            counts.append(counts[-1] + len(edges) // 2)
        return _result(b.rows, kept, spans, counts)

    tuples = dealt.groupBy("block").applyInArrow(send_tuples, "bucket long, block long, prefix binary, whole binary, doc binary")
    reply = "block long, bucket long, step int, answer binary"
    codes = tuples.groupBy("bucket").applyInArrow(answer_tuples, reply)
    contexts = dealt.groupBy("block").cogroup(codes.groupBy("block")).applyInArrow(
        send_bytes, "bucket long, block long, context binary, reach binary, doc binary")
    starts = contexts.groupBy("bucket").applyInArrow(answer_bytes, reply)
    span = T.StructType().add("start", T.LongType()).add("end", T.LongType())
    result = T.StructType().add("row", raw.schema["row"].dataType).add("spans", T.ArrayType(span)).add("kept", T.BinaryType())
    return dealt.groupBy("block").cogroup(codes.union(starts).groupBy("block")).applyInArrow(cut_out, result).select("row.*", "spans", "kept")


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.table({n: pa.array(c, pa.int64() if n in ("bucket", "block") else pa.binary()) for n, c in zip(names, columns)})


def _answers(table: pa.Table, answers: np.ndarray, sizes: list[int], step: int) -> pa.Table:
    parts = [x.tobytes() for x in np.split(answers, np.cumsum(sizes)[:-1])]
    return pa.table({"block": table.column("block"), "bucket": table.column("bucket"),
                     "step": pa.array([step] * len(parts), pa.int32()), "answer": pa.array(parts, pa.binary())})


def _result(rows: pa.Array, kept: list[bytes], spans: list[np.ndarray], counts: list[int]) -> pa.Table:
    edges = np.concatenate([*spans, np.zeros(0, np.int64)]).astype(np.int64)
    pairs = pa.StructArray.from_arrays([pa.array(edges[::2]), pa.array(edges[1::2])], ["start", "end"])
    return pa.table({"row": rows, "spans": pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pairs), "kept": pa.array(kept, pa.binary())})


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated bytes taken out of ``text``; characters cut apart go too."""
    kept = F.coalesce(F.try_validate_utf8(F.col("kept").cast("string")), F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\uFFFD", ""))
    return repeated_bytes(docs).withColumn("text", kept).select(*docs.columns)
