"""Stock from flows: a live count per key and day from +1/-1 events."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantflow.operators.windows import running


def stock_from_flows(spine: DataFrame, flows: DataFrame, keys: Sequence[str], day: str,
                     inflow: str, outflow: str, out: str) -> DataFrame:
    """Running ``inflow - outflow`` reported on every row of ``spine``.

    ``flows`` holds one row per key and day with flows (already aggregated);
    other spine columns are kept.
    Flows before the spine starts count toward its first row; flows on days
    outside the spine count from the next spine day on. The result has the spine
    rows plus that day's own ``inflow`` and ``outflow`` (0 when none).
    """
    marked = spine.withColumn("_on_spine", F.lit(True))
    both = marked.join(flows, [*keys, day], "full")
    both = both.withColumn(inflow, F.coalesce(F.col(inflow), F.lit(0)).cast("bigint")).withColumn(
        outflow, F.coalesce(F.col(outflow), F.lit(0)).cast("bigint"))
    both = both.withColumn(out, F.sum(F.col(inflow) - F.col(outflow)).over(running(keys, [day])).cast("bigint"))
    return both.filter(F.col("_on_spine")).drop("_on_spine")
