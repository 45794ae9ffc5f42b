"""Launches, pilots, fee dynamics and onboarding time, all read off the ledger.

Two episode definitions exist because the business asks two questions:

* *launches* split a tenant's history where it leaves archive/deletion for a
  live or onboarding status; the launch of an episode is its first paid day in
  status 1 or 2;
* *time to launch* splits the history where a tenant enters archive/deletion;
  its onboarding clock counts days in statuses 0 and 5 outside the New Year
  break.

Every window here is partitioned by tenant over ledger rows (at most one row per
tenant and day), so partitions stay bounded by the calendar length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantflow.config import DEFAULT, ReportConfig
from tenantflow.functions import is_holiday, month_start, safe_ratio, status_name
from tenantflow.operators.joins import join_days
from tenantflow.operators.windows import episodes, net_to_peak_day, ordered, running
from tenantflow.plans.ledger import build_ledger
from tenantflow.sources import Tables


def build_launches(t: Tables) -> DataFrame:
    """Launch episode and launch day of every ledger row."""
    def build() -> DataFrame:
        cfg = t.config
        led = build_ledger(t).select("tenant_key", "dt", "status", "fee")
        prev = F.lag("status").over(ordered(["tenant_key"], ["dt"]))
        led = led.withColumn("boundary", (F.col("status").isin(0, 1, 5, 6) & prev.isin(3, 4)).cast("int"))
        led = episodes(led, ["tenant_key"], ["dt"], "boundary", "episode")
        paid_live = (F.col("fee") > 0) & F.col("status").isin(1, 2)
        ep = Window.partitionBy("tenant_key", "episode")
        first_day = F.min(F.when(paid_live, F.col("dt"))).over(ep)
        first_fee = F.min_by(F.col("fee"), F.when(paid_live, F.col("dt"))).over(ep)
        led = (
            led.withColumn("fee_start_date", F.coalesce(first_day, F.lit(cfg.open_end)))
            .withColumn("fee_start", F.coalesce(first_fee, F.lit(0)).cast("bigint"))
            .withColumn("is_start", F.col("dt") == F.col("fee_start_date"))
        )
        return led.select("tenant_key", "dt", "episode", "fee_start_date", "fee_start", "is_start")
    return t.hub("launches", build)


def tenant_launches(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Episode number and launch day of each tenant episode on every ledger day."""
    return build_launches(Tables(spark, base_dir, config))


def build_pilot_dates(t: Tables) -> DataFrame:
    cfg = t.config
    return t.memo("pilot_dates", lambda: (
        build_launches(t).filter(F.col("is_start"))
        .groupBy("tenant_key").agg(F.min("dt").alias("pilot_from"))
        .withColumn("pilot_to", F.date_add("pilot_from", cfg.pilot_days - 1))
    ))


def pilot_dates(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """First launch day of each tenant and the last day of its pilot."""
    return build_pilot_dates(Tables(spark, base_dir, config))


def _launch_days(t: Tables) -> DataFrame:
    return build_launches(t).filter(F.col("is_start")).select("tenant_key", "dt")


def build_fee_dynamics(t: Tables) -> DataFrame:
    def build() -> DataFrame:
        led = build_ledger(t).select("tenant_key", "dt", "status", "fee")
        led = join_days(led, build_launches(t).select("tenant_key", "dt", "is_start"))
        w = ordered(["tenant_key"], ["dt"])
        delta_all = (F.col("fee") - F.coalesce(F.lag("fee").over(w), F.lit(0))).cast("bigint")
        counted = ~F.col("is_start") & ~F.col("status").isin(0, 5, 6)
        df = (
            led.withColumn("fee_delta_all", delta_all)
            .withColumn("fee_delta", F.when(counted, F.col("fee_delta_all")).otherwise(F.lit(0)).cast("bigint"))
            .withColumn("fee_up", F.greatest("fee_delta", F.lit(0)).cast("bigint"))
            .withColumn("fee_down", F.least("fee_delta", F.lit(0)).cast("bigint"))
            .withColumn("month", month_start("dt"))
        )
        df = net_to_peak_day(df, ["tenant_key"], "month", "dt", "fee_delta", "month_net_up", "month_net_down")
        return df.select("tenant_key", "dt", "status", "fee", "fee_delta_all", "fee_delta", "fee_up", "fee_down",
                         "month_net_up", "month_net_down")
    return t.hub("fee_dynamics", build)


def fee_dynamics_daily(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Day-on-day monthly-fee change, its up and down parts, and the month's net on its biggest move."""
    return build_fee_dynamics(Tables(spark, base_dir, config)).select(
        "tenant_key", "dt", "fee_delta_all", "fee_delta", "fee_up", "fee_down", "month_net_up", "month_net_down")


def build_aov(t: Tables) -> DataFrame:
    return t.memo("aov", lambda: (
        join_days(build_ledger(t).filter((F.col("status") == 1) & (F.col("fee") > 0)), _launch_days(t), "left_anti")
        .select("tenant_key", "dt", F.col("fee").cast("bigint").alias("aov"))
    ))


def average_order_value_daily(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Monthly fee on active paid days other than launch days."""
    return build_aov(Tables(spark, base_dir, config))


def build_onboarding_clock(t: Tables) -> DataFrame:
    """Ledger rows with the time-to-launch episode and its onboarding day count."""
    def build() -> DataFrame:
        led = build_ledger(t).select("tenant_key", "dt", "status")
        w = ordered(["tenant_key"], ["dt"])
        prev = F.lag("status").over(w)
        led = led.withColumn("prev_status", prev).withColumn(
            "boundary", (F.col("status").isin(3, 4) & ~prev.isin(3, 4)).cast("int"))
        led = episodes(led, ["tenant_key"], ["dt"], "boundary", "episode")
        counts = (F.col("status").isin(0, 5) & ~is_holiday(F.col("dt"))).cast("int")
        return led.withColumn("days_on_int", F.sum(counts).over(running(["tenant_key", "episode"], ["dt"])).cast("int"))
    return t.memo("onboarding_clock", build)


def build_time_to_launch(t: Tables) -> DataFrame:
    def build() -> DataFrame:
        clk = build_onboarding_clock(t)
        onb = F.col("status").isin(0, 5, 6).cast("int")
        ep = Window.partitionBy("tenant_key", "episode")
        later = F.sum(onb).over(ep) - F.sum(onb).over(running(["tenant_key", "episode"], ["dt"]))
        rep = clk.withColumn("later_onboarding", later).filter(
            (F.col("status") == 1) & F.col("prev_status").isin(0, 5, 6) & (F.col("later_onboarding") == 0))
        return rep.groupBy("tenant_key", "episode").agg(
            F.max("dt").alias("dt"), F.max_by("days_on_int", "dt").cast("int").alias("v_start_days"))
    return t.memo("time_to_launch", build)


def time_to_launch(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Onboarding days (holidays excluded) before the last activation of each episode."""
    return build_time_to_launch(Tables(spark, base_dir, config))


def launch_sla_daily(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Running onboarding-day count per tenant, shown up to the first launch."""
    t = Tables(spark, base_dir, config)
    first = build_pilot_dates(t).select("tenant_key", F.col("pilot_from").alias("launch_day"))
    led = build_ledger(t).select("tenant_key", "dt", "status").join(first, "tenant_key", "left")
    led = led.withColumn("launch_day", F.coalesce("launch_day", F.lit(config.open_end)))
    counts = F.col("status").isin(0, 5).cast("int")
    led = led.withColumn("v_start_days", F.sum(counts).over(running(["tenant_key"], ["dt"])).cast("int"))
    return led.filter(F.col("dt") <= F.col("launch_day")).select(
        "tenant_key", "dt", "status", status_name("status").alias("status_name"), "v_start_days",
        F.when(F.col("dt") == F.col("launch_day"), 1).otherwise(0).cast("int").alias("start_flag"))


def build_lifecycle_flags(t: Tables) -> DataFrame:
    def build() -> DataFrame:
        led = build_ledger(t).select("tenant_key", "dt", "status").join(build_pilot_dates(t), "tenant_key", "left")
        s = F.col("status")
        ind = {
            "integration": s == 0,
            "integration_active": s == 5,
            "pilot": (s == 1) & (F.col("dt") >= F.col("pilot_from")) & (F.col("dt") <= F.col("pilot_to")),
            "stopped": s == 2,
            "lost": s.isin(3, 4),
            "total": s == 1,
        }
        for name, cond in ind.items():
            led = led.withColumn(name, F.when(cond, 1).otherwise(0).cast("int"))
        w = ordered(["tenant_key"], ["dt"])
        for name in ["integration", "integration_active", "pilot", "stopped", "lost"]:
            led = led.withColumn(
                f"{name}_in",
                F.when((F.col(name) == 1) & (F.coalesce(F.lag(name).over(w), F.lit(0)) == 0), 1).otherwise(0).cast("int"))
        return led.select("tenant_key", "dt", *ind.keys(), *[f"{n}_in" for n in list(ind)[:5]])
    return t.hub("lifecycle_flags", build)


def lifecycle_flags_daily(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Daily lifecycle indicators with entry flags."""
    return build_lifecycle_flags(Tables(spark, base_dir, config))


def bonus_amount(fee, days) -> "F.Column":
    """Launch bonus: round(0.1 F + (66 - n) * 0.1 * F * 12 / 365 * c), half up.

    c is 1.5 up to 55 onboarding days, 1 up to 65, else 0. The value is computed as
    one exact fraction over 7300 so that halves round the same way everywhere.
    """
    c2 = F.when(days <= 55, 3).when(days <= 65, 2).otherwise(0)
    num = fee.cast("decimal(38,0)") * 730 + (F.lit(66) - days) * fee.cast("decimal(38,0)") * 12 * c2
    return F.round(num / F.lit(7300), 0).cast("bigint")


def build_launch_bonus(t: Tables) -> DataFrame:
    def build() -> DataFrame:
        starts = build_launches(t).filter(F.col("is_start")).select("tenant_key", "fee_start_date", "fee_start")
        pilots = build_pilot_dates(t).select("tenant_key", F.date_add("pilot_to", 1).alias("after_pilot"))
        fee_after = build_ledger(t).select("tenant_key", F.col("dt").alias("after_pilot"), F.col("fee").alias("fee_after"))
        clock = build_onboarding_clock(t).select("tenant_key", F.col("dt").alias("fee_start_date"), "episode")
        ttl = build_time_to_launch(t).select("tenant_key", "episode", "v_start_days")
        df = (
            join_days(join_days(starts.join(pilots, "tenant_key", "left"), fee_after, "left", ["tenant_key", "after_pilot"]),
                      clock, "left", ["tenant_key", "fee_start_date"])
            .join(ttl, ["tenant_key", "episode"], "left")
        )
        f = F.coalesce(F.col("fee_after"), F.col("fee_start")).cast("bigint")
        n = F.coalesce(F.col("v_start_days"), F.lit(0)).cast("int")
        return df.select("tenant_key", "fee_start_date", f.alias("launch_fee"), n.alias("onboarding_days"),
                         bonus_amount(f, n).alias("bonus"))
    return t.memo("launch_bonus", build)


def launch_bonus(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Launch bonus of each real launch from its launch fee and onboarding days."""
    return build_launch_bonus(Tables(spark, base_dir, config))


def conversion_monthly(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Share of onboarding tenants that launched in the month, on every ledger day.

    Per-month figures are computed by one aggregation over at most a row per
    tenant and month, then joined back to the (small) list of days.
    """
    t = Tables(spark, base_dir, config)
    led = build_ledger(t).select("tenant_key", "dt", "status").withColumn("month", month_start("dt"))
    starts = build_launches(t).filter(F.col("is_start")).select("tenant_key", month_start("dt").alias("month"))
    onboarding = led.filter(F.col("status").isin(0, 5)).groupBy("month").agg(
        F.countDistinct("tenant_key").alias("onboarding"))
    started = starts.groupBy("month").agg(F.countDistinct("tenant_key").alias("started"))
    days = led.select("dt", "month").distinct()
    out = days.join(started, "month", "left").join(onboarding, "month", "left")
    out = out.withColumn("started", F.coalesce("started", F.lit(0)).cast("bigint")).withColumn(
        "onboarding", F.coalesce("onboarding", F.lit(0)).cast("bigint"))
    return out.select("dt", "month", "started", "onboarding", safe_ratio("started", "onboarding").alias("cr"))


def tenant_first_milestones(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """First paid day, launch, suspension and loss per tenant, with the fee on each."""
    t = Tables(spark, base_dir, config)
    led = join_days(build_ledger(t), build_launches(t).select("tenant_key", "dt", "is_start"))
    paid, start = F.col("daily_fee") > 0, F.col("is_start")
    susp, lost = F.col("status") == 2, F.col("status").isin(3, 4)
    dt = F.col("dt")
    return led.groupBy("tenant_key").agg(
        F.min(F.when(paid, dt)).alias("first_paid"),
        F.min_by("fee", F.when(paid, dt)).cast("bigint").alias("fee_first_paid"),
        F.min(F.when(start, dt)).alias("first_launch"),
        F.min_by("fee", F.when(start, dt)).cast("bigint").alias("fee_first_launch"),
        F.min(F.when(susp, dt)).alias("first_suspended"),
        F.min(F.when(lost, dt)).alias("first_lost"),
        F.min_by("fee", F.when(lost, dt)).cast("bigint").alias("fee_first_lost"),
        F.sum("daily_fee").cast("decimal(18,2)").alias("total_revenue"),
    )
