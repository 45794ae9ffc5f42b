"""Tier bands: threshold lists to contiguous numeric bands, and band lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIER_SCHEMA = "array<struct<clients:double,monthly:double>>"


def tier_bands(thresholds: Column, top_limit: int) -> Column:
    """Array of ``struct(band_from, band_to, monthly)`` from ``[{clients, monthly}]``.

    Entries are sorted by threshold; each threshold is an inclusive upper bound
    and its band starts one above the previous threshold (0 for the first). A
    top band from the last threshold + 1 to ``top_limit`` repeats the last price.
    Works on whole arrays inside one expression, so no window or shuffle is needed.
    """
    arr = F.array_sort(F.transform(
        thresholds,
        lambda x: F.struct(x["clients"].cast("bigint").alias("clients"), x["monthly"].cast("bigint").alias("monthly")),
    ))
    n = F.size(arr)
    bands = F.transform(arr, lambda x, i: F.struct(
        F.when(i == 0, F.lit(0).cast("bigint")).otherwise(arr[i - 1]["clients"] + 1).alias("band_from"),
        x["clients"].alias("band_to"),
        x["monthly"].alias("monthly"),
    ))
    last = F.element_at(arr, -1)
    top = F.struct((last["clients"] + 1).alias("band_from"), F.lit(top_limit).cast("bigint").alias("band_to"),
                   last["monthly"].alias("monthly"))
    return F.when(n > 0, F.concat(bands, F.array(top)))


def band_price(df: DataFrame, bands_col: str, value: Column, out_prefix: str) -> DataFrame:
    """Pick the band containing ``value`` from an array column of bands."""
    hit = F.try_element_at(F.filter(F.col(bands_col), lambda b: (b["band_from"] <= value) & (value <= b["band_to"])), F.lit(1))
    return df.withColumn(f"{out_prefix}band", hit)
