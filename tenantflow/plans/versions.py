"""Published versions of the daily ledger, and what changed between two of them.

A version is partitioned by month and, within a month, sorted by key range (tenants dealt out by hash). Two
levels of digests lie beside the rows: one per month and one per key range of a month. Comparing versions
starts from the months; only where their digests differ are the key ranges compared, and only the rows of
differing key ranges are read. Days without a late or corrected fact thus cost nothing.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantflow.config import DEFAULT, ReportConfig
from tenantflow.functions import month_start
from tenantflow.plans.ledger import LEDGER_COLUMNS, LEDGER_SCHEMA, ledger_rows
from tenantflow.sinks import output_root, write_replace
from tenantflow.sources import Tables

KEY = ("tenant_key", "dt")
RANGES = 64  # key ranges per month
SCHEMAS = {
    "rows": f"{LEDGER_SCHEMA}, key_range int, month date",
    "ranges": "key_range int, n bigint, digest bigint, month date",
    "months": "month date, n bigint, digest bigint",
}


def _read(spark: SparkSession, folder: str, level: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[level]).parquet(os.path.join(folder, level))


def write_version(ledger: DataFrame, folder: str) -> DataFrame:
    """Write ``ledger`` with its digests under a new ``folder`` and return it read back."""
    # A hash skips nulls, so where they are counts too.
    row = F.xxhash64(*LEDGER_COLUMNS, *[F.col(c).isNull() for c in LEDGER_COLUMNS])
    keyed = ledger.select(*LEDGER_COLUMNS, F.pmod(F.xxhash64("tenant_key"), F.lit(RANGES)).cast("int").alias("key_range"), month_start("dt").alias("month"))
    rows = write_replace(keyed.repartition("month", "key_range"), os.path.join(folder, "rows"), ["month"], ["key_range", *KEY])
    ranges = write_replace(rows.groupBy("month", "key_range").agg(F.count("*").alias("n"), F.bit_xor(row).alias("digest")), os.path.join(folder, "ranges"), ["month"])
    write_replace(ranges.groupBy("month").agg(F.sum("n").alias("n"), F.bit_xor(F.xxhash64("key_range", "n", "digest")).alias("digest")), os.path.join(folder, "months"))
    return rows


def publish_version(spark: SparkSession, base_dir: str, as_of: dt.date, folder: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Write the ledger of the days before ``as_of`` from what was known when that day began."""
    config = config.with_as_of(as_of)
    return write_version(ledger_rows(Tables(spark, base_dir, config, known_before=as_of)), folder)


def differing_ranges(spark: SparkSession, old: str, new: str) -> dict[dt.date, list[int]]:
    """Months with differences and their differing key ranges; at most ``RANGES`` numbers per month."""
    def differing(level: str, keys: list[str], where: Column) -> DataFrame:
        a, b = (_read(spark, folder, level).where(where) for folder in (old, new))
        b = b.select(*keys, F.col("n").alias("m"), F.col("digest").alias("other"))
        return a.join(b, keys, "full").where(~(F.col("n").eqNullSafe(F.col("m")) & F.col("digest").eqNullSafe(F.col("other"))))

    months = [r.month for r in differing("months", ["month"], F.lit(True)).select("month").collect()]
    found: dict[dt.date, list[int]] = {m: [] for m in months}
    if months:
        for r in differing("ranges", ["month", "key_range"], F.col("month").isin(months)).select("month", "key_range").collect():
            found[r.month].append(r.key_range)
    return found


def version_changes(spark: SparkSession, old: str, new: str) -> DataFrame:
    """Rows that only one version has, or whose columns differ, with the new values and some of the old ones."""
    wanted = F.lit(False)
    for month, ranges in differing_ranges(spark, old, new).items():
        wanted = wanted | ((F.col("month") == F.lit(month)) & F.col("key_range").isin(ranges))

    def rows(folder: str, name: str) -> DataFrame:
        table = _read(spark, folder, "rows").where(wanted)
        return table.select(*KEY, F.struct(*LEDGER_COLUMNS).alias(name))

    both = rows(old, "old").join(rows(new, "new"), list(KEY), "full").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.select(*KEY, change.alias("change"), *[F.col(f"new.{c}") for c in LEDGER_COLUMNS if c not in KEY],
                       F.col("old.daily_fee").alias("old_daily_fee"), F.col("old.balance").alias("old_balance"))


def apply_changes(version: DataFrame, changes: DataFrame) -> DataFrame:
    """Bring a copy of the old version up to date."""
    kept = version.select(*LEDGER_COLUMNS).join(changes.select(*KEY), list(KEY), "left_anti")
    return kept.unionByName(changes.where("change <> 'removed'").select(*LEDGER_COLUMNS))


def ledger_version_changes(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT,
                           old: dt.date = dt.date(2024, 12, 1), new: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """What late and corrected money changed between the ledgers published on two days."""
    folder = os.path.join(output_root(spark), f"ledger-versions-{uuid.uuid4().hex}")
    paths = {day: os.path.join(folder, f"as_of={day}") for day in (old, new)}
    for day, path in paths.items():
        publish_version(spark, base_dir, day, path, config)
    return write_replace(version_changes(spark, paths[old], paths[new]), os.path.join(folder, "changes"))
