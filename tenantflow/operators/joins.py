"""Join helpers that keep fact-side skew and NULL keys from piling into one task."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def left_lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str | None = None,
                spread: int = 256) -> DataFrame:
    """Left join a dimension on a nullable foreign key, in one pass over the facts.

    Fact rows whose key is NULL can never match, yet a plain outer join would
    hash all of them to one shuffle partition. The join gets a second key: 0 on
    every dimension row and on fact rows with a key, and a value from 1 to
    ``spread`` taken from a hash of the fact row where the key is NULL. Rows with
    a key meet their dimension row as before; NULL-key rows are spread over up
    to ``spread`` partitions and come out with NULL dimension columns. Spark
    broadcasts the dimension when its measured size allows, and AQE splits
    skewed partitions otherwise.
    """
    dim_key = dim_key or fact_key
    renamed = dim.withColumnRenamed(dim_key, "_lookup_key").withColumn("_lookup_spread", F.lit(0))
    atomic = [f.name for f in fact.schema.fields
              if not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))]
    spread_key = F.when(F.col(fact_key).isNull(),
                        F.pmod(F.xxhash64(*[F.col(c) for c in atomic]), F.lit(spread)) + 1).otherwise(F.lit(0))
    keyed = fact.withColumn("_fact_spread", spread_key.cast("long"))
    cond = (F.col(fact_key) == F.col("_lookup_key")) & (F.col("_fact_spread") == F.col("_lookup_spread"))
    return keyed.join(renamed, cond, "left").drop("_lookup_key", "_lookup_spread", "_fact_spread")


def join_days(days: DataFrame, other: DataFrame, how: str = "inner", on: Sequence[str] = ("tenant_key", "dt")) -> DataFrame:
    """Join two tables that have a row per key and day, without ever broadcasting one.

    Spark takes a table of days to be as small as the intervals or compressed files it comes from, and
    would send a thousand times as much through the driver. Keys and days are spread evenly, so both
    sides are shuffled and merged.
    """
    return days.join(other.hint("merge"), list(on), how)


def interval_join(points: DataFrame, intervals: DataFrame, keys: Sequence[str], day: str, start: str, end: str,
                  bin_days: int = 32) -> DataFrame:
    """Pairs of ``points`` and ``intervals`` with equal ``keys`` where ``day`` lies in ``[start, end)``.

    Intervals are cut into bins of ``bin_days`` days, and rows meet on key and bin. So a day is only
    compared with intervals that reach into its bin, not with all of its key, and a key with very many
    days spreads over its bins. Each pair comes once. Empty, reversed and null intervals match nothing.
    """
    def bin_of(c: Column) -> Column:
        return F.floor(F.unix_date(c) / bin_days)

    last = F.date_sub(F.col(end), 1)
    bins = F.when(F.col(start) <= last, F.sequence(bin_of(F.col(start)), bin_of(last)))
    cut = intervals.withColumn("_bin", F.explode(bins))
    held = join_days(points.withColumn("_bin", bin_of(F.col(day))), cut, on=[*keys, "_bin"])
    return held.where((F.col(day) >= F.col(start)) & (F.col(day) < F.col(end))).drop("_bin")


def distinct_flags(df: DataFrame, keys: Sequence[str], flags: dict[str, Column]) -> DataFrame:
    """One row per ``keys`` with each flag true if any of its rows has it.

    Used to reduce message or event rows to one row per recipient before
    counting distinct recipients per stage, instead of several DISTINCT
    aggregates that would multiply the rows.
    """
    return df.groupBy(*keys).agg(*[F.max(c.cast("int")).alias(n) for n, c in flags.items()])
