"""Window operators over ordered rows of a key: running sums and episodes."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ordered(keys: Sequence[str], order: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy(*order)


def running(keys: Sequence[str], order: Sequence[str]) -> Window:
    """Frame from the first row of the key up to the current row."""
    return ordered(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def running_before(keys: Sequence[str], order: Sequence[str]) -> Window:
    """Frame from the first row of the key up to the row before the current one."""
    return ordered(keys, order).rowsBetween(Window.unboundedPreceding, -1)


def episodes(df: DataFrame, keys: Sequence[str], order: Sequence[str], boundary: str,
             out: str = "episode") -> DataFrame:
    """Episode number: count of boundary rows strictly before the current row.

    The boundary row itself stays in the old episode.
    """
    return df.withColumn(
        out, F.coalesce(F.sum(F.col(boundary)).over(running_before(keys, order)), F.lit(0)).cast("int")
    )


def net_to_peak_day(df: DataFrame, keys: Sequence[str], period: str, order: str, delta: str,
                    up: str, down: str) -> DataFrame:
    """Book each period's net ``delta`` on its day of largest absolute move.

    The earliest day wins ties. A positive net goes to ``up``, a negative one to
    ``down``; every other row gets 0.
    """
    part = Window.partitionBy(*keys, period)
    net = F.sum(F.col(delta)).over(part)
    rank_w = part.orderBy(F.abs(F.col(delta)).desc(), F.col(order).asc())
    is_peak = F.row_number().over(rank_w) == 1
    return (
        df.withColumn("_net", net)
        .withColumn("_peak", is_peak)
        .withColumn(up, F.when(F.col("_peak") & (F.col("_net") > 0), F.col("_net")).otherwise(F.lit(0)).cast("bigint"))
        .withColumn(down, F.when(F.col("_peak") & (F.col("_net") < 0), F.col("_net")).otherwise(F.lit(0)).cast("bigint"))
        .drop("_net", "_peak")
    )
