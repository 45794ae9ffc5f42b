"""Cross-site boilerplate removal: lines that many sites share are kept once.

How many distinct sites hold a line is estimated by one HyperLogLog sketch per line hash,
merged by Spark's aggregation. Only lines whose estimate is too close to the threshold to
decide get an exact distinct count. A boilerplate line stays in the document with the
smallest id that holds it and goes from all others, so no text leaves the corpus.

Null texts stay null. A null site counts as one site of its own. The number of sites alone
decides, however short a line is; only lines without any word always stay. Rows that share a
doc_id count as one document, and rows without a doc_id keep a line only if no document with an
id holds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantflow.llm.common import stored, unwrapped, wrapped


def _line_hash(line: Column) -> Column:
    """Hash of a line, alike for other spacing and case."""
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(line, r"\s+", " "))))


def boilerplate_lines(docs: DataFrame, site_col: str = "source", min_sites: int = 10, lg_k: int = 10) -> DataFrame:
    """Lines held by at least ``min_sites`` distinct sites: ``line`` (hash), ``sites``, ``keeper`` (doc_id)."""
    lines = (docs.select("doc_id", F.coalesce(F.col(site_col).cast("string"), F.lit("")).alias("site"),
                         F.explode(F.split("text", "\n")).alias("line"))
             .where(F.col("line").rlike(r"\S"))
             .select("doc_id", "site", _line_hash(F.col("line")).alias("line")))
    error = 4 * 1.04 / 2 ** (lg_k / 2)
    low, high = int(min_sites * (1 - error)) - 1, int(min_sites * (1 + error)) + 1
    # Tasks merge their sketches, so a line on very many documents is one row per task.
    spread = lines.groupBy("line").agg(F.min("doc_id").alias("keeper"), F.hll_sketch_estimate(F.hll_sketch_agg("site", lg_k)).alias("sites"))
    spread = stored(spread.where(F.col("sites") >= low))
    near = F.col("sites") <= high
    exact = (lines.join(spread.where(near).select("line"), "line", "left_semi")
             .groupBy("line", "site").agg(F.min("doc_id").alias("keeper"))
             .groupBy("line").agg(F.min("keeper").alias("keeper"), F.count("*").alias("sites")))
    return spread.where(~near).unionByName(exact).where(F.col("sites") >= min_sites)


def remove_boilerplate(docs: DataFrame, site_col: str = "source", min_sites: int = 10) -> DataFrame:
    """Take boilerplate lines out of ``text`` and add ``n_removed_lines``; every row stays."""
    found = stored(boilerplate_lines(docs, site_col, min_sites))
    lines = docs.select("doc_id", F.explode(F.split("text", "\n")).alias("line")).select(
        "doc_id", _line_hash(F.col("line")).alias("line"))
    gone = (lines.join(found, "line").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
            .groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line").alias("_gone")))
    joined = (wrapped(docs, "doc_id", "text").join(gone, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
              .withColumn("_lines", F.split("text", "\n")))
    kept = F.filter("_lines", lambda x: ~F.array_contains("_gone", _line_hash(x)))
    out = (joined.withColumn("_kept", F.when(F.col("_gone").isNull(), F.col("_lines")).otherwise(kept))
           .withColumns({"text": F.array_join("_kept", "\n"),
                         "n_removed_lines": F.coalesce(F.size("_lines") - F.size("_kept"), F.lit(0)).cast("long")}))
    return unwrapped(out, docs.columns, ("doc_id", "text"), ("n_removed_lines",))
