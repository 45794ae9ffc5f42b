"""Sales-side reports: referral payouts, commissions, the sales report and cohorts.

Payout rules are small parameter tables (see ``tenantflow.config``); they are
turned into DataFrames and joined by key, so Spark broadcasts them.
"""

from __future__ import annotations

from dataclasses import asdict
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantflow.config import (DEFAULT, DEFAULT_REFERRAL_RULES, DEFAULT_SALES_RULES, TELEMARKETING_PAID_FROM,
                               ReferralRule, ReportConfig, SalesBonusRule)
from tenantflow.functions import month_start
from tenantflow.operators.joins import join_days
from tenantflow.operators.windows import ordered, running
from tenantflow.plans.launches import build_launches, build_pilot_dates, build_time_to_launch
from tenantflow.plans.ledger import build_ledger, build_settings, build_settings_daily
from tenantflow.plans.lifetime import build_lifetime_value
from tenantflow.plans.pricing import build_legacy_prices
from tenantflow.sources import Tables

DEC = "decimal(38,8)"


def _rules(spark: SparkSession, rules: Sequence) -> DataFrame:
    return spark.createDataFrame([asdict(r) for r in rules])


def _lead_types(t: Tables) -> DataFrame:
    """Latest lead type and lead source of each tenant."""
    s = build_settings_daily(t)
    return s.groupBy("tenant_key").agg(F.max_by(F.struct("lead_type", "lead_source"), "dt").alias("l")).select(
        "tenant_key", "l.lead_type", "l.lead_source")


def build_referral_payouts(t: Tables, rules: Sequence[ReferralRule] = DEFAULT_REFERRAL_RULES) -> DataFrame:
    def build() -> DataFrame:
        partners = _lead_types(t).filter(F.col("lead_type") == "partner")
        first = build_pilot_dates(t).select("tenant_key", F.col("pilot_from").alias("start_dt"))
        led = build_ledger(t).select("tenant_key", "dt", "daily_fee").join(partners, "tenant_key").join(first, "tenant_key")
        led = led.filter(F.col("dt") >= F.col("start_dt"))
        m = led.groupBy("tenant_key", "lead_source", "start_dt", month_start("dt").alias("month")).agg(
            F.sum("daily_fee").alias("fee"))
        m = m.withColumn("month_no", (F.months_between("month", month_start("start_dt")).cast("int") + 1))
        r = _rules(t.spark, rules)
        j = m.join(F.broadcast(r), (F.col("month_no") >= F.col("month_from")) & (F.col("month_no") <= F.col("month_to")), "left")
        payout = (F.col("fee").cast(DEC) * (F.lit(1) - F.col("tax").cast(DEC)) * F.col("bonus").cast(DEC))
        # "Latest" is the month of the report's last day, the same for every row.
        j = j.withColumn("latest", F.trunc(F.date_sub(F.lit(t.config.as_of), 1), "month"))
        return j.select(
            "tenant_key", F.col("lead_source").alias("referrer"), "start_dt", "month", "month_no",
            F.col("fee").cast("decimal(18,2)").alias("fee"), "tax", "bonus",
            payout.cast("decimal(18,2)").alias("payout"),
            (F.col("month") == F.col("latest")).alias("latest_month"),
            (F.col("month") == F.add_months("latest", -1)).alias("prior_month"),
            (F.date_trunc("quarter", "month") == F.date_trunc("quarter", "latest")).alias("current_quarter"),
            (F.year("month") == F.year("latest")).alias("current_year"))
    return t.memo("referral_payouts", build)


def referral_payouts(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Monthly payout to referral partners of partner-led tenants, by month since launch."""
    return build_referral_payouts(Tables(spark, base_dir, config))


def sales_commissions_daily(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT,
                            rules: Sequence[SalesBonusRule] = DEFAULT_SALES_RULES) -> DataFrame:
    """Daily commission of the sales manager, sales lead and two telemarketing roles.

    Credit goes to the earliest assigned sales manager. The paid window runs from
    the later of pilot start and first paid day for ``days`` days from the first
    paid day. For partner leads the manager and lead rates apply to the fee net of
    the referral payout; telemarketing is paid for launches from
    ``TELEMARKETING_PAID_FROM`` on.
    """
    t = Tables(spark, base_dir, config)
    led = build_ledger(t).select("tenant_key", "dt", "daily_fee", "sales_manager")
    assigned = led.filter(F.col("sales_manager").isNotNull() & (F.col("sales_manager") != config.unassigned))
    credit = assigned.groupBy("tenant_key").agg(F.min_by("sales_manager", "dt").alias("credited_manager"))
    per = led.groupBy("tenant_key").agg(F.min(F.when(F.col("daily_fee") > 0, F.col("dt"))).alias("first_paid"))
    pil = build_pilot_dates(t).select("tenant_key", "pilot_from")
    r = F.broadcast(_rules(spark, rules))
    base = (led.join(per, "tenant_key").join(pil, "tenant_key", "left").join(_lead_types(t), "tenant_key", "left")
            .join(credit, "tenant_key", "left").join(r, "lead_type", "left"))
    base = base.withColumn("start_pay", F.greatest(F.col("first_paid"), F.coalesce("pilot_from", "first_paid")))
    base = base.withColumn("end_pay", F.date_add("first_paid", (F.col("days") - 1).cast("int")))
    ref = build_referral_payouts(t).select("tenant_key", "month", F.col("payout").alias("referral_payout"),
                                           F.col("tax").alias("ref_tax"), F.col("bonus").alias("ref_bonus"))
    base = base.withColumn("month", month_start("dt")).join(ref, ["tenant_key", "month"], "left")
    fee = F.col("daily_fee").cast(DEC)
    referral_share = fee * (F.lit(1) - F.col("ref_tax").cast(DEC)) * F.col("ref_bonus").cast(DEC)
    net = F.when(F.col("lead_type") == "partner", fee - referral_share).otherwise(fee)
    paid = (F.col("dt") >= F.col("start_pay")) & (F.col("dt") <= F.col("end_pay"))
    tm_ok = F.col("pilot_from") >= F.lit(TELEMARKETING_PAID_FROM).cast("date")
    zero = F.lit(0).cast(DEC)
    return base.select(
        "tenant_key", "dt", "lead_type", "credited_manager", "start_pay", "end_pay", "daily_fee",
        F.when(paid, net * F.col("manager_rate").cast(DEC)).otherwise(zero).cast(DEC).alias("manager_bonus"),
        F.when(paid, net * F.col("lead_rate").cast(DEC)).otherwise(zero).cast(DEC).alias("leader_bonus"),
        F.when(paid & tm_ok, fee * F.col("telemarketing_rate").cast(DEC)).otherwise(zero).cast(DEC).alias("tm_bonus"),
        F.when(paid & tm_ok, fee * F.col("telemarketing_lead_rate").cast(DEC)).otherwise(zero).cast(DEC).alias("tm_lead_bonus"),
    )


def build_sales_report(t: Tables) -> DataFrame:
    def build() -> DataFrame:
        key = ["tenant_key", "dt"]
        df = join_days(build_ledger(t).select(*key, "status", "fee", "sales_manager"),
                       build_launches(t).select(*key, "episode", "is_start", "fee_start"))
        for part in (build_legacy_prices(t).select(*key, "fee_value", "fee_value_forecast"),
                     build_lifetime_value(t).select(*key, "lt_on_date", "ltv_on_date"),
                     build_time_to_launch(t).select(*key, F.col("v_start_days").alias("onboarding_days"))):
            df = join_days(df, part, "left")
        df = df.join(_lead_types(t).select("tenant_key", "lead_type"), "tenant_key", "left")
        days = ordered(["tenant_key"], ["dt"])
        episode = Window.partitionBy("tenant_key", "episode")
        # A contract opens each episode; its fee is the episode's newest forecast, else its newest list price.
        newest = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("dt"))).over(episode) for c in ("fee_value_forecast", "fee_value")]
        df = df.withColumns({"contract": F.col("dt") == F.min("dt").over(episode), "price": F.coalesce(*newest),
                             "fee_before": F.lag("fee").over(days)})
        loss = F.coalesce((F.col("fee") == 0) & (F.col("fee_before") > 0) & F.col("status").isin(2, 3, 4), F.lit(False))
        last_paid = F.last(F.when(F.col("fee") > 0, F.col("fee")), ignorenulls=True).over(running(["tenant_key"], ["dt"]))
        return df.select(
            *key, "status", "sales_manager", "lead_type", "fee",
            F.col("contract").cast("int").alias("contract_flag"), F.when(F.col("contract"), F.col("price")).cast("bigint").alias("contract_fee"),
            F.col("is_start").cast("int").alias("launch_flag"), F.when(F.col("is_start"), F.col("fee_start")).cast("bigint").alias("launch_fee"),
            loss.cast("int").alias("loss_flag"), F.when(loss, F.col("fee_before")).cast("bigint").alias("loss_fee"),
            last_paid.cast("bigint").alias("last_paid_fee"), "onboarding_days", "lt_on_date", "ltv_on_date")
    return t.memo("sales_report", build)


def sales_manager_report(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Contract, launch and loss flags with their fees per tenant and day, one contract per launch episode."""
    return build_sales_report(Tables(spark, base_dir, config))


def sales_cohort(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Per tenant: first contract, first launch, first loss and lifetime totals."""
    t = Tables(spark, base_dir, config)
    r = build_sales_report(t)
    dt = F.col("dt")
    return r.groupBy("tenant_key").agg(
        F.min(F.when(F.col("contract_flag") == 1, dt)).alias("contract_day"),
        F.min_by("contract_fee", F.when(F.col("contract_flag") == 1, dt)).alias("contract_fee"),
        F.min(F.when(F.col("launch_flag") == 1, dt)).alias("first_launch"),
        F.min_by("launch_fee", F.when(F.col("launch_flag") == 1, dt)).alias("first_launch_fee"),
        F.min(F.when(F.col("loss_flag") == 1, dt)).alias("first_loss"),
        F.min_by("loss_fee", F.when(F.col("loss_flag") == 1, dt)).alias("first_loss_fee"),
        F.max_by("sales_manager", dt).alias("sales_manager"),
        F.max("lt_on_date").alias("paid_days"),
        F.max_by("ltv_on_date", dt).alias("revenue"),
    )


def lead_source_report(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Tenants, launches, live tenants, fee and revenue per sales manager, lead type and lead source, with all totals.

    A NULL label stands for all its values. Tenants are reduced to one row each first, so the totals of every
    level come from one aggregation of those rows.
    """
    t = Tables(spark, base_dir, config)
    labels = ["sales_manager", "lead_type", "lead_source"]
    # Each label is the latest one given, whatever the other two were by then.
    named = build_settings(t).groupBy("tenant_key").agg(*[
        F.max(F.when(F.col(c).isNotNull(), F.struct("created_at", c)))[c].alias(c) for c in labels])
    last = build_ledger(t).groupBy("tenant_key").agg(F.max_by(F.struct("status", "fee"), "dt").alias("last"), F.sum("daily_fee").alias("paid"))
    started = build_launches(t).where("is_start").select("tenant_key", F.lit(True).alias("started")).distinct()
    tenants = t.tenant_keys().join(named, "tenant_key", "left").join(last, "tenant_key", "left").join(started, "tenant_key", "left")
    live = F.col("last.status") == 1
    return tenants.fillna("Unknown", labels).cube(*labels).agg(
        F.count("*").alias("tenants"), F.count_if("started").alias("launched"), F.count_if(live).alias("live"),
        F.coalesce(F.sum(F.when(live, F.col("last.fee"))), F.lit(0)).cast("bigint").alias("fee"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        (F.count_if("started") / F.count("*")).alias("launch_rate"))
