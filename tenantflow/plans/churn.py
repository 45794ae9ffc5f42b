"""How likely each active tenant is to be lost within 90 days, judged once a month.

A tenant's signs are those that account managers look at: money owed, a suspension lately, no sales, no staff at work.
Its risk is the share of tenants with the same signs that were lost, among all earlier months whose outcome was known
by that day. Rare combinations of signs lean on the share of all tenants. A risk never rests on later rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantflow.config import DEFAULT, ReportConfig
from tenantflow.functions import business_date
from tenantflow.operators.joins import join_days
from tenantflow.operators.windows import running
from tenantflow.plans.ledger import build_ledger
from tenantflow.sources import Tables

HORIZON = 90         # days within which a loss counts, and within which a suspension is recent
QUIET = 30           # days without sales or staff actions that are a sign
FIRST_MONTH = dt.date(2022, 1, 1)
PRIOR_LOSS, PRIOR_ROWS = 0.03, 30   # the share assumed before there is any outcome, and how many rows it counts for
CELL_ROWS = 300      # rows of its own at which a combination of signs counts as much as all tenants


def monthly_signs(t: Tables) -> DataFrame:
    """Active tenants on the first day of each month with their ``signs`` and whether they were then ``lost``."""
    offset = t.config.day_offset_hours
    key = ["tenant_key", "dt"]
    active_days = lambda rows, name: rows.select("tenant_key", business_date("created_at", offset).alias("dt")).distinct().withColumn(name, F.lit(True))
    days = join_days(build_ledger(t).select(*key, "status", "balance", "daily_fee"), active_days(t.purchases(), "sale"), "left")
    days = join_days(days, active_days(t.operator_audit(), "staff"), "left")
    so_far = running(["tenant_key"], ["dt"])
    later = Window.partitionBy("tenant_key").orderBy("dt").rowsBetween(1, Window.unboundedFollowing)

    def since(what: Column) -> Column:
        return F.coalesce(F.datediff("dt", F.max(F.when(what, F.col("dt"))).over(so_far)), F.lit(9999))

    signs = [F.col("balance") < -QUIET * F.col("daily_fee"), since(F.col("status") == 2) <= HORIZON, since(F.col("sale")) > QUIET, since(F.col("staff")) > QUIET]
    lost = F.coalesce(F.datediff(F.min(F.when(F.col("status").isin(3, 4), F.col("dt"))).over(later), "dt") <= HORIZON, F.lit(False))
    known = F.date_add("dt", HORIZON) < F.lit(t.config.as_of)
    code = sum(F.when(sign, 1 << i).otherwise(0) for i, sign in enumerate(signs))
    return days.select(*key, "status", code.alias("signs"), F.when(known, lost).alias("lost")).where(
        (F.dayofmonth("dt") == 1) & (F.col("dt") >= F.lit(FIRST_MONTH)) & (F.col("status") == 1)).drop("status")


def tenant_churn_risk(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Risk of being lost within 90 days for every active tenant on the first of each month, and what happened."""
    t = Tables(spark, base_dir, config)
    rows = t.hub("monthly_signs", lambda: monthly_signs(t))
    # A row per month and combination of signs, so these windows are small however many tenants there are.
    counts = rows.groupBy("dt", "signs").agg(F.count("lost").alias("n"), F.count_if("lost").alias("gone"))
    by_day = lambda *keys: Window.partitionBy(*keys).orderBy(F.unix_date("dt")).rangeBetween(Window.unboundedPreceding, -HORIZON)
    past = lambda c, *keys: F.coalesce(F.sum(c).over(by_day(*keys)), F.lit(0))
    overall = (past("gone", F.lit(0)) + PRIOR_LOSS * PRIOR_ROWS) / (past("n", F.lit(0)) + PRIOR_ROWS)
    risk = (past("gone", "signs") + CELL_ROWS * F.col("overall")) / (past("n", "signs") + CELL_ROWS)
    rates = counts.withColumn("overall", overall).select("dt", "signs", risk.alias("risk"))
    return rows.join(rates, ["dt", "signs"]).select("tenant_key", "dt", "risk", "lost")
