"""Member ingestion, live member stock and growth figures.

Members are the largest dimension (one tenant may hold a tenth of them), so every
report here first reduces members to tenant x day flows with a partial
aggregation; only those flows meet the ledger.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantflow.config import DEFAULT, ReportConfig
from tenantflow.functions import business_date, since_business_day
from tenantflow.operators.stock import stock_from_flows
from tenantflow.plans.ledger import build_ledger
from tenantflow.sinks import output_root, write_replace
from tenantflow.sources import Tables, read_table

MEMBER_COLUMNS = ["member_id", "tenant_key", "created_at", "created_date", "deleted_at", "bad_deletion",
                  "tz_offset_hours", "issuer_shop_id"]


def validated_members(members: DataFrame, offset_hours: int = 3) -> DataFrame:
    """Members with deletion time and a flag for deletions stamped before creation."""
    deleted = F.coalesce(F.col("is_deleted"), F.lit(False))
    return members.select(
        "member_id", "tenant_key", "created_at",
        business_date("created_at", offset_hours).alias("created_date"),
        F.when(deleted, F.col("updated_at")).alias("deleted_at"),
        (deleted & (F.col("updated_at") < F.col("created_at"))).alias("bad_deletion"),
        "tz_offset_hours", "issuer_shop_id",
    )


def ingest_members(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT,
                   out_dir: str | None = None) -> DataFrame:
    """Load members with a declared schema, flag bad deletions and write two tables.

    ``<out>/members`` holds every member (bad rows included, flagged);
    ``<out>/members_quarantine`` holds the flagged rows for review. Returns the member
    table as written. Each run without ``out_dir`` gets a new folder, so earlier results stay readable.
    """
    out = out_dir or os.path.join(output_root(spark), f"ingest-{uuid.uuid4().hex}")
    rows = validated_members(read_table(spark, base_dir, "members"), config.day_offset_hours)
    table = write_replace(rows, os.path.join(out, "members"))
    write_replace(table.filter(F.col("bad_deletion")), os.path.join(out, "members_quarantine"))
    return table.select(*MEMBER_COLUMNS)


def member_flows(t: Tables) -> DataFrame:
    """Members created and deleted per tenant and business day (partial aggregation)."""
    def build() -> DataFrame:
        off = t.config.day_offset_hours
        m = t.members()
        created = m.select("tenant_key", business_date("created_at", off).alias("dt"),
                           F.lit(1).alias("created"), F.lit(0).alias("deleted"))
        deleted = m.filter(F.coalesce("is_deleted", F.lit(False))).select(
            "tenant_key", business_date("updated_at", off).alias("dt"), F.lit(0).alias("created"), F.lit(1).alias("deleted"))
        return created.unionByName(deleted).groupBy("tenant_key", "dt").agg(
            F.sum("created").cast("bigint").alias("created"), F.sum("deleted").cast("bigint").alias("deleted"))
    return t.memo("member_flows", build)


def build_member_stock(t: Tables) -> DataFrame:
    def build() -> DataFrame:
        days = build_ledger(t).select("tenant_key", "dt")
        return stock_from_flows(days, member_flows(t), ["tenant_key"], "dt", "created", "deleted", "members").select(
            "tenant_key", "dt", "members",
            F.col("created").alias("created_today"), F.col("deleted").alias("deleted_today"))
    return t.hub("member_stock", build)


def member_stock_daily(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Live member count per tenant on each ledger day, history before the ledger included."""
    return build_member_stock(Tables(spark, base_dir, config))


def member_count_quantiles(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT,
                           floor: int = 1000) -> DataFrame:
    """p20..p80 of peak member counts of tenants above ``floor`` members.

    The quantiles are exact (linear interpolation) over one row per tenant.
    """
    t = Tables(spark, base_dir, config)
    peaks = build_member_stock(t).groupBy("tenant_key").agg(F.max("members").alias("peak")).filter(
        F.col("peak") > floor)
    q = F.percentile(F.col("peak").cast("double"), F.array(*[F.lit(p) for p in (0.2, 0.4, 0.6, 0.8)]))
    agg = peaks.agg(F.count("*").alias("tenants"), q.alias("q"))
    return agg.select(
        F.col("tenants").cast("bigint").alias("tenants"),
        *[F.col("q")[i].alias(f"p{p}") for i, p in enumerate((20, 40, 60, 80))])


def member_growth_run_rate(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT,
                           days: int = 180) -> DataFrame:
    """30 x the mean daily number of new members over the trailing ``days`` days."""
    t = Tables(spark, base_dir, config)
    first, off = config.as_of - dt.timedelta(days=days), config.day_offset_hours
    recent = since_business_day("created_at", first, off) & ~since_business_day("created_at", config.as_of, off)
    new = t.members().filter(recent).groupBy("tenant_key").agg(
        F.count("*").alias("new_members"))
    out = t.tenant_keys().join(new, "tenant_key", "left").withColumn(
        "new_members", F.coalesce("new_members", F.lit(0)).cast("bigint"))
    return out.select("tenant_key", "new_members",
                      (F.lit(30.0) * F.col("new_members") / F.lit(float(days))).alias("run_rate"))
