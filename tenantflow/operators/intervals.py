"""Change logs to validity intervals, and intervals to daily rows."""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(
    log: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    start: str,
    end: str = "dt_to",
    open_end: dt.date | None = None,
) -> DataFrame:
    """Turn a change log into half-open intervals ``[start, end)`` (SCD type 2).

    Rows of one key are ordered by ``order``; each row's interval ends where the
    next row's ``start`` begins. The last row ends at ``open_end`` (NULL if None).
    Rows that start on the same value as their successor get an empty interval.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c) for c in order])
    nxt = F.lead(F.col(start)).over(w)
    if open_end is not None:
        nxt = F.coalesce(nxt, F.lit(open_end))
    return log.withColumn(end, nxt)


def explode_days(
    df: DataFrame,
    start: Column,
    end_exclusive: Column,
    out: str = "dt",
) -> DataFrame:
    """One row per day of ``[start, end_exclusive)``; empty ranges give no row.

    The guard matters: ``sequence`` counts down when its start is after its end.
    """
    last = F.date_sub(end_exclusive, 1)
    return df.withColumn(
        out,
        F.explode(F.when(start <= last, F.sequence(start, last, F.expr("INTERVAL 1 DAY")))),
    )
