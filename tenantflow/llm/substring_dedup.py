"""Passage dedup: a passage that an earlier document already holds is cut out, with its offsets kept.

Texts are cut into units: lines, and within them sentences of at least ``min_words`` words (shorter
ones join the sentence before in their line). Around shorter lines, and lines that begin with a shorter
sentence, the shortest runs of whole lines with ``min_words`` words are units too; so every passage of
whole lines with that many words is covered, however short its lines. Units are normalised for case and
spacing and hashed. Of each digest the occurrence that ranks first (smallest doc_id, then place in the
text) stays; all others go. Units can overlap, but whatever goes has a copy further ahead that stays.

Passages copied into the middle of a line are found too, but for a part of their first sentence.
Null texts stay null. Every row is a document of its own, also when it shares its doc_id or has none: rows
without a doc_id rank last, and rows with equal ids in any one order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantflow.llm.common import small_batches, stored, unwrapped, with_row_keys
from tenantflow.llm.text_arrays import find_words, mix, powers, text_blocks

_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?")] = True


def _line_runs(anchors: np.ndarray, lines: np.ndarray, low: np.ndarray, high: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of the shortest runs of whole lines that begin, and that end, with each line of ``anchors``.

    ``lines`` has the first word of every line and the number of words; ``low`` and ``high`` bound the text of each word.
    """
    after = np.append(lines, np.iinfo(np.int64).max)[np.searchsorted(lines, anchors + min_words)]
    stop = lines[np.searchsorted(lines, anchors, "right")]
    before = np.append(-1, lines)[np.searchsorted(lines, stop - min_words, "right")]
    ahead, back = after <= high[anchors], before >= low[anchors]
    return np.append(anchors[ahead], before[back]), np.append(after[ahead], stop[back])


def text_units(data: np.ndarray, offsets: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """Text index, digest, number of words, and start and end (in characters of the text) of each unit of ``min_words`` or more."""
    w = find_words(data, offsets)
    n = len(w.start)
    if not n:
        return (np.zeros(0, np.int64),) * 5
    newline = np.concatenate([[0], np.cumsum(data == 10)])
    line = np.ones(n, bool)    # first word of a line
    line[1:] = (newline[w.start[1:]] > newline[w.end[:-1]]) | (w.text[1:] != w.text[:-1])
    first = line.copy()        # first word of a line or sentence
    first[1:] |= _ENDS[data[w.end[:-1] - 1]]
    begin = np.flatnonzero(first)
    # Short sentences join the one before, unless they begin a line.
    begin = begin[(np.diff(np.append(begin, n)) >= min_words) | line[begin]]
    end = np.append(begin[1:], n)
    short = line.copy()        # first word of a line that no long unit begins
    short[begin[end - begin >= min_words]] = False
    run_begin, run_end = _line_runs(np.flatnonzero(short), np.append(np.flatnonzero(line), n), w.first[w.text], w.first[w.text + 1], min_words)
    begin, end = np.append(begin, run_begin), np.append(end, run_end)
    begin, end = np.divmod(np.unique((begin * (n + 1) + end)[end - begin >= min_words]), n + 1)
    power, inverse = powers(n + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(w.hash * power[:n])])
    digest = mix((total[end] - total[begin]) * inverse[begin])
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    text = w.text[begin]
    stop = np.where(end == w.first[text + 1], offsets[text + 1], w.start[np.minimum(end, n - 1)])
    return text, digest.view(np.int64), end - begin, chars[w.start[begin]] - chars[offsets[text]], chars[stop] - chars[offsets[text]]


def repeated_spans(docs: DataFrame, min_words: int = 6) -> DataFrame:
    """``row`` and ``spans`` (array of ``start`` and ``end`` in characters, sorted) to remove.

    ``docs`` has ``doc_id``, ``text`` and a long ``row`` that no two rows share.
    """
    small_batches(docs.sparkSession)

    def run(batches):
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                text, digest, words, start, end = text_units(data, offsets, min_words)
                yield pa.record_batch({
                    "doc_id": batch.column(0).take(pa.array(row + text)),
                    "row": batch.column(2).take(pa.array(row + text)), "digest": pa.array(digest, pa.int64()),
                    "words": pa.array(words, pa.int32()), "start": pa.array(start, pa.int32()),
                    "end": pa.array(end, pa.int32())})

    units = stored(docs.select(F.col("doc_id").cast("long"), "text", "row").mapInArrow(
        run, "doc_id long, row long, digest long, words int, start int, end int"))
    rank = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row", "start")
    firsts = (units.groupBy("digest", "words").agg(F.count("*").alias("n"), F.min(rank).alias("first"))
              .where("n > 1").select("digest", "words", "first"))
    gone = units.join(firsts, ["digest", "words"]).where(rank != F.col("first")).select("row", "start", "end")
    # Overlapping units become one span.
    ahead = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    apart = gone.withColumn("apart", (F.col("start") >= F.coalesce(F.max("end").over(ahead), F.lit(0))).cast("int"))
    spans = (apart.withColumn("span", F.sum("apart").over(ahead.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
             .groupBy("row", "span").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    return spans.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` without the sorted, disjoint ``spans``."""
    start = F.struct(F.lit("").alias("kept"), F.lit(0).alias("at"))
    return F.aggregate(spans, start, lambda a, s: F.struct(
        F.concat(a["kept"], F.substring(text, a["at"] + 1, s["start"] - a["at"])).alias("kept"), s["end"].alias("at")),
        lambda a: F.concat(a["kept"], F.substring(text, a["at"] + 1, F.length(text))))


def remove_repeats(docs: DataFrame, min_words: int = 6) -> DataFrame:
    """Cut repeated passages out of ``text``; ``removed_spans`` has their places in the original text."""
    keyed = with_row_keys(docs)
    spans = repeated_spans(keyed.select("doc_id", "text", F.col("row_key").alias("row")), min_words).select(F.col("row").alias("_row"), F.col("spans").alias("_spans"))
    joined = keyed.join(spans, F.col("row_key") == F.col("_row"), "left")
    none = F.array().cast("array<struct<start:int,end:int>>")
    out = joined.withColumns({
        "text": F.when(F.col("_spans").isNull(), F.col("text")).otherwise(without_spans(F.col("text"), F.col("_spans"))),
        "removed_spans": F.coalesce("_spans", none)})
    return unwrapped(out, docs.columns, ("doc_id", "text"), ("removed_spans",))
