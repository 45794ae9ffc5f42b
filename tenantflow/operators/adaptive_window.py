"""Trailing frames whose width differs per row.

Spark window frames need literal bounds. A per-row width ``N`` (up to
``max_width``) is handled in two ways, both inside one ordered window per key:

* "does the frame hold a flagged row": compare the row number with the running
  maximum of flagged row numbers (``rn - last_flagged <= N``);
* "maximum over the frame": keep the maxima of the last 1, 2, 4, 8 ... rows, each made
  from two of the one before. Two of them, the second shifted back, cover a frame of any
  length; so a row costs a few values, not one per row of its frame.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def frame_holds(df: DataFrame, keys: Sequence[str], order: Sequence[str], flag: Column, width: Column,
                out: str) -> DataFrame:
    """``out`` is true when a row within the last ``width`` rows (and this one) meets ``flag``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = F.row_number().over(w)
    df = df.withColumn("_rn", rn)
    last = F.max(F.when(flag, F.col("_rn"))).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return df.withColumn(out, F.coalesce((F.col("_rn") - last) <= width, F.lit(False))).drop("_rn")


def frame_max(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, width: Column,
              widths: Sequence[int], out: str) -> DataFrame:
    """``out`` = max of ``value`` over this row and the ``width`` rows before it.

    ``widths`` lists the values that ``width`` can take; for others ``out`` is NULL.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    columns, maxima = df.columns, [value]
    for k in range(1, (max(widths) + 1).bit_length()):
        maxima.append(f"_max_{k}")
        df = df.withColumn(maxima[k], F.greatest(maxima[k - 1], F.lag(maxima[k - 1], 1 << (k - 1)).over(w)))
    picked = F.lit(None)
    for n in widths:
        k = (n + 1).bit_length() - 1
        shifted = F.lag(maxima[k], n + 1 - (1 << k)).over(w)
        picked = F.when(width == n, F.greatest(maxima[k], shifted)).otherwise(picked)
    return df.withColumn(out, picked).select(*columns, out)
