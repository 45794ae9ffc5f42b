"""The tenant ledger and the reports read straight off it.

The ledger is the hub of the subscription reports: one row per tenant and business
day on which a status interval covers the day and onboarding has started, with
the day's subscription charge, its monthly equivalent, deposits, the running
balance and the responsible managers.

Scale notes: the ledger has one row per tenant and day, so its windows are
partitioned by tenant and each partition holds at most one row per calendar day.
Charges and deposits are reduced to tenant x day before they meet the ledger,
so no fact row is ever shuffled next to a window.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantflow.config import DEFAULT, ReportConfig
from tenantflow.functions import json_bool, json_str, business_date, monthly_fee
from tenantflow.operators.intervals import explode_days, validity_intervals
from tenantflow.operators.joins import join_days
from tenantflow.operators.windows import running
from tenantflow.sinks import output_root, write_sorted_by_month
from tenantflow.sources import Tables

LEDGER_COLUMNS = [
    "tenant_key", "dt", "status", "daily_fee", "fee", "deposit", "balance",
    "account_manager", "sales_manager", "project_manager",
]
LEDGER_SCHEMA = (
    "tenant_key string, dt date, status int, daily_fee decimal(18,2), fee bigint, deposit decimal(18,2), "
    "balance decimal(18,2), account_manager string, sales_manager string, project_manager string"
)


# -- settings ------------------------------------------------------------------

def parsed_settings(log: DataFrame) -> DataFrame:
    """The fields of each settings version, typed."""
    s = F.col("settings")
    started = json_str(s, "$.integrationStartedAt")
    return log.select(
        "tenant_key",
        "created_at",
        json_str(s, "$.accountManager.username").alias("account_manager"),
        json_str(s, "$.salesManager").alias("sales_manager"),
        json_str(s, "$.projectManager").alias("project_manager"),
        json_str(s, "$.leadType").alias("lead_type"),
        json_str(s, "$.leadSource").alias("lead_source"),
        F.try_to_timestamp(F.concat(started, F.lit(" +0000")),
                           F.lit("yyyy-MM-dd HH:mm:ss Z")).alias("integration_started_at"),
        json_str(s, "$.archiveReason").alias("archive_reason"),
        json_str(s, "$.archiveComment").alias("archive_comment"),
        json_bool(s, "$.possibleComeBack").alias("possible_come_back"),
    )


def build_settings(t: Tables) -> DataFrame:
    """Settings versions of the reported tenants."""
    return t.memo("settings", lambda: parsed_settings(t.settings_log()))


def parse_tenant_settings(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Settings history of all tenants, test tenants included, parsed into typed columns; one row per distinct version."""
    return parsed_settings(Tables(spark, base_dir, config).raw("tenant_settings_log").distinct())


# -- status intervals -------------------------------------------------------------

def build_status_intervals(t: Tables) -> DataFrame:
    """Status log to half-open business-day intervals ``[dt_from, dt_to)``.

    Rows are ordered by ``(created_at, status)``; a status superseded on its own
    day keeps an empty interval, and the newest row stays open (``open_end``).
    """
    def build() -> DataFrame:
        cfg = t.config
        log = t.status_log().withColumn("dt_from", business_date("created_at", cfg.day_offset_hours))
        nxt = validity_intervals(log, ["tenant_key"], ["created_at", "status"], "dt_from", "dt_to", cfg.open_end)
        return nxt.select("tenant_key", "status", "created_at", "dt_from", "dt_to")
    return t.memo("status_intervals", build)


def tenant_status_intervals(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Validity intervals of each tenant's statuses, in business days."""
    return build_status_intervals(Tables(spark, base_dir, config))


# -- managers ----------------------------------------------------------------------

def build_settings_daily(t: Tables) -> DataFrame:
    """The settings version in force on each business day, with names and lead fields.

    A version holds from its business day to the day before the next version's day;
    on a day with several versions the latest wins. Days before a tenant's first
    version have no row.
    """
    def build() -> DataFrame:
        cfg = t.config
        versions = build_settings(t).withColumn("day", business_date("created_at", cfg.day_offset_hours))
        # Latest version of the day wins. Distinct versions stamped with the same
        # instant are ordered by how many names they carry, then by the names,
        # so an empty document never hides a filled one and reruns agree.
        names = ("account_manager", "sales_manager", "project_manager")
        filled = sum(F.col(c).isNotNull().cast("int") for c in names)
        order = F.struct(F.col("created_at"), filled, *names)
        per_day = versions.groupBy("tenant_key", "day").agg(
            F.max_by(F.struct(*names, "lead_type", "lead_source"), order).alias("m"))
        w = Window.partitionBy("tenant_key").orderBy("day")
        spans = per_day.withColumn("day_to", F.coalesce(F.lead("day").over(w), F.lit(cfg.as_of)))
        spans = spans.withColumn("day_to", F.least(F.col("day_to"), F.lit(cfg.as_of)))
        days = explode_days(spans, F.col("day"), F.col("day_to"))
        return days.select("tenant_key", "dt", "m.*")
    return t.memo("settings_daily", build)


def build_managers(t: Tables) -> DataFrame:
    """Account, sales and project manager of each tenant on each business day.

    Days before ``manager_history_start`` and empty names read 'Unassigned'.
    """
    def build() -> DataFrame:
        cfg = t.config
        early = F.col("dt") < F.lit(cfg.manager_history_start)

        def name(field: str):
            return F.when(early, F.lit(cfg.unassigned)).otherwise(F.coalesce(F.col(field), F.lit(cfg.unassigned)))

        return build_settings_daily(t).select(
            "tenant_key", "dt",
            name("account_manager").alias("account_manager"),
            name("sales_manager").alias("sales_manager"),
            name("project_manager").alias("project_manager"),
        )
    return t.memo("managers", build)


def tenant_managers_daily(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Managers of each tenant per business day, from the settings history."""
    return build_managers(Tables(spark, base_dir, config))


# -- calendar -----------------------------------------------------------------------

def build_calendar(t: Tables) -> DataFrame:
    """Every tenant on every business day from its creation day to ``as_of - 1``."""
    cfg = t.config
    base = t.tenants().select("tenant_key", business_date("created_at", cfg.day_offset_hours).alias("created_day"))
    days = explode_days(base, F.col("created_day"), F.lit(cfg.as_of))
    return days.select("tenant_key", "dt", F.datediff("dt", "created_day").alias("day_index"))


def tenant_calendar(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Tenant x day spine from each tenant's creation day to the day before ``as_of``."""
    return build_calendar(Tables(spark, base_dir, config))


# -- ledger -------------------------------------------------------------------------

def daily_subscription_charges(t: Tables) -> DataFrame:
    """Operation-0 charges summed per tenant and business day (partial aggregation first)."""
    cfg = t.config
    return t.memo("daily_charges", lambda: (
        t.charges().filter((F.col("operation") == 0) & t.wanted("billed_at"))
        .groupBy("tenant_key", business_date("billed_at", cfg.day_offset_hours).alias("dt"))
        .agg(F.sum("billing_amount").alias("daily_fee"))
    ))


def daily_deposits(t: Tables) -> DataFrame:
    cfg = t.config
    return t.memo("daily_deposits", lambda: (
        t.deposits().filter(t.wanted("created_at"))
        .groupBy("tenant_key", business_date("created_at", cfg.day_offset_hours).alias("dt"))
        .agg(F.sum("amount").alias("deposit"))
    ))


def ledger_start_days(t: Tables) -> DataFrame:
    """First reportable day per tenant: onboarding start, else the creation day."""
    cfg = t.config
    started = build_settings(t).groupBy("tenant_key").agg(
        F.min("integration_started_at").alias("started_at"))
    return (
        t.tenants().select("tenant_key", "created_at")
        .join(started, "tenant_key", "left")
        .select("tenant_key", business_date(F.coalesce("started_at", "created_at"), cfg.day_offset_hours)
                .alias("start_day"))
    )


def ledger_rows(t: Tables, resume: DataFrame | None = None) -> DataFrame:
    """The ledger as a plan.

    ``resume`` (``tenant_key``, ``resume_day``, ``opening``) limits it to its tenants from their day on;
    the balances then go on from ``opening``.
    """
    cfg = t.config
    iv = build_status_intervals(t).join(ledger_start_days(t), "tenant_key")
    first, keep = [F.col("dt_from"), F.col("start_day")], ["tenant_key", "status"]
    if resume is not None:
        iv, first, keep = iv.join(resume, "tenant_key"), [*first, F.col("resume_day")], [*keep, "opening"]
    days = explode_days(iv, F.greatest(*first), F.least(F.col("dt_to"), F.lit(cfg.as_of)))
    zero = F.lit(0).cast("decimal(18,2)")
    led = join_days(days.select("dt", *keep), daily_subscription_charges(t), "left")
    led = (
        join_days(led, daily_deposits(t), "left")
        .withColumn("daily_fee", F.coalesce("daily_fee", zero).cast("decimal(18,2)"))
        .withColumn("deposit", F.coalesce("deposit", zero).cast("decimal(18,2)"))
        .withColumn("fee", monthly_fee("daily_fee"))
    )
    balance = F.sum(F.col("deposit") - F.col("daily_fee")).over(running(["tenant_key"], ["dt"]))
    led = led.withColumn("balance", (balance if resume is None else balance + F.col("opening")).cast("decimal(18,2)"))
    return join_days(led, build_managers(t), "left").select(*LEDGER_COLUMNS)


def build_ledger(t: Tables) -> DataFrame:
    """The daily ledger (see module docstring)."""
    return t.hub("ledger", lambda: ledger_rows(t), published="tenant_ledger_daily")


def tenant_ledger_daily(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Daily ledger per tenant: status, charge, monthly fee, deposits, balance, managers.

    Written as a table partitioned by month, in a new folder for each run, so an earlier
    result stays readable. With ``config.hub_dir`` the published ledger is returned.
    """
    ledger = build_ledger(Tables(spark, base_dir, config))
    if config.hub_dir:
        return ledger
    path = os.path.join(output_root(spark), "ledger", f"as_of={config.as_of}-{uuid.uuid4().hex}")
    return write_sorted_by_month(ledger, path).select(*LEDGER_COLUMNS)


# -- reports on the ledger ------------------------------------------------------------

def revenue_daily(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Subscription revenue per day, account manager and status (NULL manager is a group)."""
    led = build_ledger(Tables(spark, base_dir, config))
    return led.groupBy("dt", "account_manager", "status").agg(
        F.sum("daily_fee").cast("decimal(18,2)").alias("revenue"),
        F.countDistinct("tenant_key").alias("tenants"),
    )


def build_debt(t: Tables) -> DataFrame:
    led = build_ledger(t)
    zero = F.lit(0).cast("decimal(18,2)")
    return led.select(
        "tenant_key", "dt", "status",
        F.when((F.col("balance") < 0) & ~F.col("status").isin(3, 4), -F.col("balance"))
        .otherwise(zero).cast("decimal(18,2)").alias("debt"),
        F.when(F.col("status") == 1, F.col("fee")).otherwise(F.lit(0)).cast("bigint").alias("active_fee"),
    )


def tenant_debt_daily(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Debt (negative balance outside archive and deletion) and active monthly fee."""
    return build_debt(Tables(spark, base_dir, config))


def build_active_managers(t: Tables) -> DataFrame:
    return t.memo("active_managers", lambda: (
        build_ledger(t).filter(F.col("account_manager").isNotNull())
        .groupBy("account_manager", "dt").agg(F.sum("fee").cast("bigint").alias("fee"))
        .withColumn("active_flag", F.when(F.col("fee") > 0, 1).otherwise(0).cast("int"))
    ))


def active_managers_daily(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Portfolio monthly fee per account manager and day, and whether it is above zero."""
    return build_active_managers(Tables(spark, base_dir, config))


def tenant_balance_check(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Reconcile the closing ledger balance with in-range deposits minus charges.

    The deposits and charges are summed independently of the running window, so a
    mistake in the ledger's balance shows up as a non-zero difference.
    """
    t = Tables(spark, base_dir, config)
    led = build_ledger(t)
    days = led.select("tenant_key", "dt")
    dep = join_days(daily_deposits(t), days, "left_semi").groupBy("tenant_key").agg(
        F.sum("deposit").alias("deposits_in_range"))
    chg = join_days(daily_subscription_charges(t), days, "left_semi").groupBy("tenant_key").agg(
        F.sum("daily_fee").alias("charges_in_range"))
    closing = led.groupBy("tenant_key").agg(
        F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"),
        F.max_by("balance", "dt").alias("closing_balance"))
    zero = F.lit(0).cast("decimal(18,2)")
    out = (
        closing.join(dep, "tenant_key", "left").join(chg, "tenant_key", "left")
        .withColumn("deposits_in_range", F.coalesce("deposits_in_range", zero).cast("decimal(18,2)"))
        .withColumn("charges_in_range", F.coalesce("charges_in_range", zero).cast("decimal(18,2)"))
        .withColumn("closing_balance", F.col("closing_balance").cast("decimal(18,2)"))
    )
    out = out.withColumn(
        "difference",
        (F.col("closing_balance") - (F.col("deposits_in_range") - F.col("charges_in_range"))).cast("decimal(18,2)"))
    return out.select("tenant_key", "first_dt", "last_dt", "closing_balance", "deposits_in_range",
                      "charges_in_range", "difference", (F.col("difference") == 0).alias("ok"))


def build_realized_value(t: Tables) -> DataFrame:
    def build() -> DataFrame:
        w = running(["tenant_key"], ["dt"])
        return build_ledger(t).select(
            "tenant_key", "dt",
            F.sum(F.when(F.col("daily_fee") > 0, 1).otherwise(0)).over(w).cast("bigint").alias("lt_on_date"),
            F.sum("daily_fee").over(w).cast("decimal(18,2)").alias("ltv_on_date"),
        )
    return t.memo("realized_value", build)


def tenant_realized_value(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Paid days and revenue to date per tenant and day."""
    return build_realized_value(Tables(spark, base_dir, config))


def status_transitions(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Each status change between consecutive ledger days, classified by kind."""
    led = build_ledger(Tables(spark, base_dir, config))
    w = Window.partitionBy("tenant_key").orderBy("dt")
    ch = led.select("tenant_key", "dt", F.lag("status").over(w).alias("from_status"),
                    F.col("status").alias("to_status"))
    ch = ch.filter(F.col("from_status").isNotNull() & (F.col("from_status") != F.col("to_status")))
    f, to = F.col("from_status"), F.col("to_status")
    kind = (
        F.when(f.isin(1, 2) & to.isin(3, 4), "churn")
        .when(f.isin(3, 4) & to.isin(1, 2), "win_back")
        .when((f == 1) & (to == 2), "suspend")
        .when((f == 2) & (to == 1), "resume")
        .when((f == 1) & to.isin(0, 5, 6), "to_integration")
        .when(f.isin(0, 5, 6) & (to == 1), "from_integration")
        .otherwise("other")
    )
    return ch.withColumn("kind", kind)
