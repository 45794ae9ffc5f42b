"""Scorecard, churn survey and account-manager reports built on the ledger marts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantflow.config import DEFAULT, ReportConfig
from tenantflow.functions import business_date, month_start
from tenantflow.operators.joins import join_days
from tenantflow.plans.launches import build_aov, build_fee_dynamics, build_launches, build_lifecycle_flags
from tenantflow.plans.ledger import build_active_managers, build_debt, build_ledger, build_realized_value, build_settings
from tenantflow.sources import Tables

KEY = ["tenant_key", "dt"]


def build_scorecard(t: Tables) -> DataFrame:
    def build() -> DataFrame:
        led = build_ledger(t).select("tenant_key", "dt", "status", "fee", "daily_fee", "balance",
                                     "account_manager", "sales_manager")
        dyn = build_fee_dynamics(t).select(*KEY, "fee_delta", "fee_up", "fee_down")
        debt = build_debt(t).select(*KEY, "debt")
        val = build_realized_value(t)
        flags = build_lifecycle_flags(t).select(*KEY, "pilot", "lost")
        starts = build_launches(t).select(*KEY, "fee_start_date")
        aov = build_aov(t)
        active = build_active_managers(t).select("account_manager", "dt", F.col("active_flag").alias("manager_active"))
        out = reduce(join_days, [led, dyn, debt, val, flags, starts])
        out = join_days(out, aov, "left").join(active, ["account_manager", "dt"], "left")
        return out.select("tenant_key", "dt", "status", "fee", "daily_fee", "balance", "account_manager",
                          "sales_manager", "fee_delta", "fee_up", "fee_down", "debt", "lt_on_date", "ltv_on_date",
                          "pilot", "lost", "fee_start_date", "aov", F.col("manager_active").cast("int"))
    return t.memo("scorecard", build)


def tenant_scorecard_daily(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Wide daily scorecard per tenant: ledger, fee moves, debt, value, flags, launch and managers."""
    return build_scorecard(Tables(spark, base_dir, config))


def latest_settings(t: Tables) -> DataFrame:
    """The newest settings version per tenant (filled versions win same-instant ties)."""
    s = build_settings(t)
    fields = ["account_manager", "sales_manager", "project_manager", "archive_reason", "archive_comment",
              "possible_come_back"]
    filled = sum(F.col(c).isNotNull().cast("int") for c in fields)
    order = F.struct(F.col("created_at"), filled, "archive_reason", "archive_comment")
    return s.groupBy("tenant_key").agg(F.max_by(F.struct(*fields), order).alias("s")).select(
        "tenant_key", *[F.col(f"s.{c}").alias(c) for c in fields])


def churn_reasons(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Stopped tenants with exit-survey answers and fee, paid days and revenue on the last paid day."""
    t = Tables(spark, base_dir, config)
    led = join_days(build_ledger(t), build_realized_value(t))
    paid = F.col("daily_fee") > 0
    per = led.groupBy("tenant_key").agg(
        F.max(F.when(paid, F.col("dt"))).alias("last_paid_day"),
        F.max_by(F.struct("fee", "lt_on_date", "ltv_on_date", "account_manager"), F.when(paid, F.col("dt"))).alias("lp"),
        F.min(F.when(F.col("status") == 3, F.col("dt"))).alias("first_archived"),
    )
    stopped = t.tenants().filter(F.col("status").isin(2, 3, 4)).select(
        "tenant_key", "status", business_date("discontinued_at", config.day_offset_hours).alias("discontinued_day"))
    out = stopped.join(per, "tenant_key", "left").join(latest_settings(t), "tenant_key", "left")
    return out.select(
        "tenant_key", "status",
        F.coalesce("discontinued_day", F.date_add("last_paid_day", 1), "first_archived").alias("loss_date"),
        "last_paid_day", "archive_reason", "archive_comment", "possible_come_back",
        F.col("lp.fee").cast("bigint").alias("fee_last"), F.col("lp.lt_on_date").cast("bigint").alias("lt_last"),
        F.col("lp.ltv_on_date").cast("decimal(18,2)").alias("ltv_last"),
        F.col("lp.account_manager").alias("account_manager"))


def account_manager_monthly(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT,
                            mover_threshold: int = 1000) -> DataFrame:
    """Month-end portfolio of each account manager: counts, fee, big movers and lost fee."""
    t = Tables(spark, base_dir, config)
    led = join_days(build_ledger(t).select("tenant_key", "dt", "status", "fee", "account_manager"),
                    build_lifecycle_flags(t).select(*KEY, "pilot"))
    led = join_days(led, build_fee_dynamics(t).select(*KEY, "fee_delta", "fee_down")).withColumn("month", month_start("dt"))
    per_tenant = led.groupBy("tenant_key", "month").agg(
        F.max_by(F.struct("status", "fee", "pilot", "account_manager"), "dt").alias("snap"),
        F.sum("fee_delta").alias("net_delta"),
        F.sum(F.when(F.col("status").isin(3, 4), F.col("fee_down")).otherwise(F.lit(0))).alias("lost"),
    ).filter(F.col("snap.account_manager").isNotNull())
    g = per_tenant.groupBy(F.col("snap.account_manager").alias("account_manager"), "month").agg(
        F.count(F.when(F.col("snap.status") == 1, 1)).cast("bigint").alias("active"),
        F.count(F.when(F.col("snap.status") == 5, 1)).cast("bigint").alias("ready"),
        F.count(F.when(F.col("snap.pilot") == 1, 1)).cast("bigint").alias("pilot"),
        F.sum("snap.fee").cast("bigint").alias("fee"),
        F.count(F.when(F.abs("net_delta") > mover_threshold, 1)).cast("bigint").alias("movers"),
        F.sum("lost").cast("bigint").alias("lost_fee"),
    )
    w = Window.partitionBy("account_manager").orderBy("month")
    return g.withColumn("prev_fee", F.coalesce(F.lag("fee").over(w), F.lit(0)).cast("bigint"))
