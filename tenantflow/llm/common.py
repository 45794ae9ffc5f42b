"""Helpers shared by the text operators: stored intermediate tables and connected components."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantflow.session import checkpoint_dir


def shared_folder(spark: SparkSession) -> str:
    """A new folder for one run below the cluster's shared checkpoint folder."""
    root = checkpoint_dir(spark, fallback=lambda: tempfile.mkdtemp(prefix="llm-checkpoints-"))
    return f"{root.rstrip('/')}/llm-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    Later steps then neither repeat its work nor depend on the executors that did it.
    """
    path = shared_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession, rows: int = 500) -> None:
    """Bound the rows per Arrow batch, so that long texts don't fill a Python worker's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def wrapped(df: DataFrame, *own: str) -> DataFrame:
    """The columns ``own`` beside all others in a struct ``row``, so that no name clashes with an operator's."""
    others = [F.col(f"`{c}`") for c in df.columns if c not in own]
    return df.select(F.struct(F.lit(0).alias(""), *others).alias("row"), *own)


def unwrapped(df: DataFrame, columns: list[str], own: tuple[str, ...], new: tuple[str, ...] = ()) -> DataFrame:
    """Undo ``wrapped``: the first ``columns`` again, followed by ``new`` ones, which replace any of the same name."""
    first = [F.col(c) if c in own else F.col("row").getField(c).alias(c) for c in columns if c not in new]
    return df.select(*first, *new)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``wrapped`` documents, stored once with a number ``row_key`` of their own.

    Texts can then be told apart where rows share a doc_id or have none, and keep their number when a task runs again.
    """
    return stored(wrapped(docs, "doc_id", "text").withColumn("row_key", F.monotonically_increasing_id()))


def connected_components(edges: DataFrame, max_rounds: int = 50) -> DataFrame:
    """Label every node of an undirected graph with the smallest node of its component.

    ``edges`` has two columns ``a`` and ``b``; the result has ``node`` and ``component``.
    Each round hangs every node, and all its neighbours, below the smallest one nearby
    and stores the new edges. The number of rounds grows with the logarithm of the longest path.
    An aggregation feeds each join, so a node with very many neighbours stays one row per task.
    """
    cur = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    nodes = cur.select(F.col("a").alias("node")).union(cur.select("b")).distinct()
    state = lambda df: df.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
    before = state(cur)
    for _ in range(max_rounds):
        # Large star: neighbours above a node move to the smallest neighbour of that node.
        both = cur.union(cur.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # Small star: what lies below a node, and the node itself, moves to the smallest of them.
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(low.select("a", "m"))
        cur = stored(small.where("a <> b").distinct())
        after = state(cur)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"components still change after {max_rounds} rounds")
    return nodes.join(cur.select(F.col("a").alias("node"), F.col("b").alias("m")), "node", "left").select(
        "node", F.coalesce("m", "node").alias("component"))
