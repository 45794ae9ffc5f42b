"""Approximate nearest neighbours over balanced posting lists.

A bounded sample is split into equally full cells, whose centres name the posting lists. Each
vector joins its nearest list and also further ones that are almost as near, so that neighbours
across a border still share a list. The centres are linked to a graph, which tasks walk in
memory. A query reads its eight nearest lists, and all whose centres are at most so many times as far
away as the eighth: few in the midst of a cell, many between cells. This ratio is measured, not fixed: a bounded
sample of the queries is compared with the whole table, and the ratio grows until the lists hold
the wanted share of the true neighbours. Distances to the vectors in those lists are exact.

Vectors that are null, zero, hold null or non-finite components, or differ in length from
most others take no part. Lists of any length are dealt out in blocks, each with its own
copy of the queries, and so are the queries of a list that very many ask, so a very common vector
fills many small tasks instead of one. Rows that share an id count as one vector found at the
nearest of its places. Ties go to the smaller id.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantflow.llm.common import stored


@dataclass(frozen=True)
class IndexParams:
    sample: int = 20_000        # vectors that fit the centres at least; 8 for each list, if that is more
    list_size: int = 512        # vectors per list aimed at
    max_lists: int = 16_384     # bounds the graph that every task holds
    replicas: int = 4           # lists a vector can be in
    replica_ratio: float = 1.05
    least_lists: int = 8        # lists a query reads at least
    recall: float = 0.97        # share of the true neighbours that the lists read must hold
    trial: int = 256            # queries on which that share is measured
    block: int = 4_096          # vectors, and queries, per task and list


@dataclass
class CentreGraph:
    """Centres linked to their nearest ones, which a search for near centres walks along."""

    centres: np.ndarray
    links: np.ndarray

    @staticmethod
    def build(centres: np.ndarray, degree: int = 24) -> "CentreGraph":
        near = [np.argsort(_squares(centres[a:a + 256], centres), axis=1, kind="stable")[:, 1:degree + 1] for a in range(0, len(centres), 256)]
        # A ring through all centres in random order leads to every part of the graph.
        ring, after = np.random.default_rng(3).permutation(len(centres)), np.zeros((len(centres), 1), np.int64)
        after[ring, 0] = np.roll(ring, -1)
        return CentreGraph(centres, np.concatenate([np.concatenate(near), after], 1))

    def search(self, x: np.ndarray, ratio: float, least: int, most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``x``, each with the centres at most ``ratio`` times as far away as its ``least``-th nearest, ``most`` at most."""
        rows, nodes, step = [], [], max(1, (1 << 20) // len(self.centres))
        for a in range(0, len(x), step):
            found = self._walk(x[a:a + step], ratio, least)
            near = found <= _reach(found, ratio, least)
            if most is not None:
                near &= found <= _reach(found, 1, most)
            row, node = np.nonzero(near)
            rows.append(row + a)
            nodes.append(node)
        return np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64), np.concatenate([*nodes, np.zeros(0, np.int64)]).astype(np.int64)

    def _walk(self, x: np.ndarray, ratio: float, least: int) -> np.ndarray:
        """Squared distances to the centres met on the way; infinite for all others."""
        found = np.full((len(x), len(self.centres)), np.inf, np.float32)
        new = np.zeros(found.shape, bool)
        new[:, np.linspace(0, len(self.centres) - 1, min(len(self.centres), 32)).astype(int)] = True
        ahead = new.copy()
        while new.any():
            row, node = np.nonzero(new)
            for a in range(0, len(row), 1 << 16):
                r, c = row[a:a + (1 << 16)], node[a:a + (1 << 16)]
                found[r, c] = ((x[r] - self.centres[c]) ** 2).sum(1)
            ahead |= new
            go = ahead & (found <= np.maximum(_reach(found, 1, 16), _reach(found, ratio, least)))
            ahead &= ~go
            row, node = np.nonzero(go)
            new[:] = False
            new[row[:, None], self.links[node]] = True
            new &= np.isinf(found)
        return found


def _reach(found: np.ndarray, ratio: float, least: int) -> np.ndarray:
    """The squared distance up to which centres count, for each row."""
    last = min(least, found.shape[1]) - 1
    return np.partition(found, last, axis=1)[:, last:last + 1] * np.float32(ratio * ratio)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def balanced_centres(x: np.ndarray, lists: int) -> np.ndarray:
    """Centres of equally full cells: split at the median between two centres, again and again."""
    rng, cells, done = np.random.default_rng(5), [np.arange(len(x))], []
    while cells:
        cell = cells.pop()
        if len(cell) <= max(1, len(x) / lists * 1.5):
            done.append(x[cell].mean(0, dtype=np.float64))
            continue
        pair = x[rng.choice(cell, 2, replace=False)].astype(np.float64)
        for _ in range(6):
            side = (x[cell] @ (pair[1] - pair[0]))
            half = side > np.median(side)
            if half.all() or not half.any():
                break
            pair = np.stack([x[cell][~half].mean(0), x[cell][half].mean(0)])
        order = np.argsort(x[cell] @ (pair[1] - pair[0]), kind="stable")
        cells += [cell[order[:len(cell) // 2]], cell[order[len(cell) // 2:]]]
    return np.unique(np.array(done, np.float32), axis=0)  # a very common vector fills several cells


def _matrix(column, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float32, copy=False).reshape(-1, width)


def usable_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, int]:
    """Rows that take part, as ``id`` and ``v``, and the length of their vectors."""
    v = F.col("v")
    fine = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<float>").alias("v"))
            .where(F.col("id").isNotNull() & v.isNotNull())
            .where(~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(v, lambda x: x != 0)))
    most = fine.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    width = most["n"] if most else 1
    return fine.where(F.size("v") == width), width


def reading_ratio(postings: DataFrame, queries: DataFrame, graph: CentreGraph, k: int, params: IndexParams) -> float:
    """The distance ratio at which lists hold ``params.recall`` of the true neighbours of a sample of the queries."""
    if params.least_lists >= len(graph.centres):
        return 1.0
    asked = queries.select("id", "v").orderBy(F.xxhash64("id", F.lit(7)), "id").limit(params.trial).collect()
    if not asked:
        return 1.0
    ids, q = np.array([r.id for r in asked]), np.array([r.v for r in asked], np.float32)
    most = k * params.replicas  # a vector has a row in each of its lists

    def scan(batches):
        score, vec, lists = np.zeros((len(q), 0)), np.zeros((len(q), 0), np.int64), np.zeros((len(q), 0), np.int32)
        for batch in batches:
            own = batch.column(1).to_numpy()
            new = _squares(q.astype(np.float64), _matrix(batch.column(2), q.shape[1]).astype(np.float64))
            new[ids[:, None] == own] = np.inf
            score = np.concatenate([score, new], 1)
            vec = np.concatenate([vec, np.broadcast_to(own, new.shape)], 1)
            lists = np.concatenate([lists, np.broadcast_to(batch.column(0).to_numpy(), new.shape)], 1)
            if score.shape[1] > most:
                best = np.argpartition(score, most - 1, axis=1)[:, :most]
                score, vec, lists = (np.take_along_axis(a, best, 1) for a in (score, vec, lists))
        row, at = np.nonzero(np.isfinite(score))
        yield pa.record_batch({"query": pa.array(row, pa.int32()), "id": pa.array(vec[row, at]), "list": pa.array(lists[row, at], pa.int32()),
                               "score": pa.array(score[row, at])})

    near = (postings.select("list", "id", "v").mapInArrow(scan, "query int, id long, list int, score double")
            .groupBy("query", "id").agg(F.min("score").alias("score"), F.collect_set("list").alias("lists")))
    rank = F.row_number().over(Window.partitionBy("query").orderBy("score", "id"))
    true = near.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "lists").collect()
    ratio, read = 1.0, np.zeros((len(q), len(graph.centres)), bool)
    while True:
        before, read[:] = read.sum(), False
        read[graph.search(q, ratio, params.least_lists)] = True
        held = sum(read[r.query, r.lists].any() for r in true)
        if held >= params.recall * len(true) or read.all():
            return ratio
        ratio *= 1.005 if read.sum() > before else 1.1


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, params: IndexParams = IndexParams()) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors found for each query but itself.

    ``vectors`` and ``queries`` come from ``usable_vectors`` (columns ``id`` and ``v``).
    ``score`` is the Euclidean distance in double precision.
    """
    spark = vectors.sparkSession
    n = vectors.count()
    lists = min(params.max_lists, max(1, n // params.list_size))
    share = min(1.0, max(params.sample, 8 * lists) / max(n, 1))
    drawn = vectors.where(F.abs(F.xxhash64("id", F.lit(5))) % 1_000_000_000 < int(1_000_000_000 * share)).select("v").toArrow()
    sample = _matrix(drawn.column("v"), len(drawn.column("v")[0])) if len(drawn) else ()
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double") if not n else \
            nearest_neighbours(vectors, queries, k, IndexParams(**{**params.__dict__, "sample": n}))
    width = sample.shape[1]
    graph = CentreGraph.build(balanced_centres(sample, min(lists, max(1, len(sample) // 8))))

    def lists_of(ratio: float, least: int, most: int | None = None):
        def run(batches):
            for batch in batches:
                row, centre = graph.search(_matrix(batch.column(1), width), ratio, least, most)
                yield pa.record_batch({"list": pa.array(centre, pa.int32()), "id": batch.column(0).take(pa.array(row)),
                                       "v": batch.column(1).take(pa.array(row))})
        return run

    schema = "list int, id long, v array<float>"
    postings = stored(vectors.select("id", "v").mapInArrow(lists_of(params.replica_ratio, 1, params.replicas), schema))
    ratio = reading_ratio(postings, queries, graph, k, params)
    asked = stored(queries.select("id", "v").mapInArrow(lists_of(ratio, params.least_lists), schema))
    # One row per list that is read: how many blocks its vectors and its queries fill.
    blocks = lambda df, name: df.groupBy("list").agg(F.ceil(F.count("*") / params.block).cast("int").alias(name))
    sizes = stored(blocks(postings, "blocks").join(blocks(asked, "ask_blocks"), "list"))
    own = lambda name: F.pmod(F.xxhash64("id"), name).cast("int")
    every = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    dealt = postings.join(sizes, "list").select("list", own("blocks").alias("block"), every("ask_blocks").alias("ask_block"), F.lit(False).alias("asks"), "id", "v")
    asked = asked.join(sizes, "list").select("list", every("blocks").alias("block"), own("ask_blocks").alias("ask_block"), F.lit(True).alias("asks"), "id", "v")

    def scan(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        ids, v = table.column("id").to_numpy(), _matrix(table.column("v"), width).astype(np.float64)
        q, qi, x, xi = v[asks], ids[asks], v[~asks], ids[~asks]
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for a in range(0, len(q) if len(x) else 0, 256):
            rough = _squares(q[a:a + 256], x)
            rough[qi[a:a + 256, None] == xi] = np.inf
            last = min(k, len(x)) - 1
            limit = np.partition(rough, last, axis=1)[:, last:last + 1]
            # A margin for rounding; the exact distances below decide.
            row, at = np.nonzero((rough <= limit * (1 + 1e-9) + 1e-9) & np.isfinite(rough))
            exact = np.sqrt(((q[a + row] - x[at]) ** 2).sum(1))
            order = np.lexsort((xi[at], exact, row))
            row, at, exact = row[order], at[order], exact[order]
            top = np.arange(len(row)) - np.searchsorted(row, row) < k
            out.append((qi[a + row[top]], xi[at[top]], exact[top]))
        cols = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table({"query_id": cols[0], "vec_id": cols[1], "score": cols[2]})

    found = dealt.unionByName(asked).groupBy("list", "block", "ask_block").applyInArrow(scan, "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
