"""Target groups: each tenant's segment labels next to its daily economics.

Analysts slice the subscription business by the tenants' industry, point-of-sale
software and size. ``target_group_daily`` gives one row per ledger day and
(industry, software) pair of the tenant; ``target_group_industry_daily`` gives
one row per ledger day and industry, with the software labels listed. Tenants
without labels keep their days with NULL labels.

Day measures: subscription charge and monthly fee, the fee's up and down moves,
lifetime value to date and expected, onboarding days on the launch day, purchase
revenue, orders, and the cost side (discounts plus what the platform spent). All
measures are NULL on days in integration, preparing launch or returned to sales.

Segment: "website only" when every software label of the tenant is the web site,
"Kazakhstan" for tenants whose country is KZ, else the revenue segment.

Plan: purchases and charges are reduced to tenant x day before they meet the
ledger; the ledger-derived inputs are all keyed by (tenant, day), and the label
fan-out (a few labels per tenant) happens last, after every join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantflow.config import DEFAULT, ReportConfig
from tenantflow.functions import business_date
from tenantflow.operators.joins import join_days
from tenantflow.plans.commerce import build_tenant_segments
from tenantflow.plans.launches import build_fee_dynamics, build_time_to_launch
from tenantflow.plans.ledger import build_ledger
from tenantflow.plans.lifetime import build_lifetime_value
from tenantflow.sources import Tables

MONEY = "decimal(18,2)"
ONBOARDING_LIKE = (0, 5, 6)
WEBSITE = "website"
KAZAKHSTAN = "KZ"


def _labels(extra_fields, field: str):
    arr = F.from_json(F.get_json_object(extra_fields, f"$.{field}"), "array<string>")
    return F.array_distinct(F.filter(F.transform(F.coalesce(arr, F.array()), lambda x: F.trim(x)),
                                     lambda x: x != ""))


def _software_name(sw):
    # Latin and Cyrillic spellings of the 1C product are one label.
    return F.when(F.lower(sw).isin("1c", "1с"), F.lit("1C")).otherwise(sw)


def software_labels(extra_fields):
    """The point-of-sale software named in a tenant's extra fields."""
    return F.transform(_labels(extra_fields, "posSoftware"), _software_name)


def tenant_labels(t: Tables) -> DataFrame:
    """Per tenant: name, industry and software label arrays, and the segment label."""
    ten = t.tenants().select(
        "tenant_key", "name", "default_country",
        _labels(F.col("extra_fields"), "industry").alias("industries"),
        software_labels(F.col("extra_fields")).alias("software"))
    seg = build_tenant_segments(t).select("tenant_key", "revenue_segment", "ticket_segment")
    web_only = (F.size("software") > 0) & F.forall("software", lambda x: F.lower(x) == WEBSITE)
    segment = (F.when(web_only, F.lit("website only"))
               .when(F.upper(F.trim("default_country")) == KAZAKHSTAN, F.lit("Kazakhstan"))
               .otherwise(F.col("revenue_segment")))
    return ten.join(seg, "tenant_key", "left").select(
        "tenant_key", "name", "industries", F.array_sort("software").alias("software"),
        segment.alias("segment"), "ticket_segment")


def _day_measures(t: Tables) -> DataFrame:
    off = t.config.day_offset_hours
    key = ["tenant_key", "dt"]
    zero = F.lit(0).cast(MONEY)
    sales = t.purchases().groupBy("tenant_key", business_date("created_at", off).alias("dt")).agg(
        F.sum(F.coalesce("paid_amount", zero)).alias("revenue"),
        F.sum(F.coalesce("offer_discount", zero) + F.coalesce("promo_code_discount", zero)
              + F.coalesce("bonuses_discount", zero)).alias("discount"),
        F.count("paid_amount").alias("orders"))
    platform = t.charges().groupBy("tenant_key", business_date("billed_at", off).alias("dt")).agg(
        F.sum(F.coalesce("stat_amount", zero)).alias("platform_cost"))
    led = build_ledger(t).select(*key, "status", "daily_fee", "fee")
    dyn = build_fee_dynamics(t).select(*key, "fee_up", "fee_down")
    ltv = build_lifetime_value(t).select(*key, "ltv_on_date", "ltv")
    ttl = build_time_to_launch(t).select(*key, F.col("v_start_days").alias("onboarding_days"))
    df = led
    for part in (dyn, ltv, ttl, sales, platform):
        df = join_days(df, part, "left")
    live = ~F.col("status").isin(*ONBOARDING_LIKE)

    def on_live(c, name):
        return F.when(live, c).alias(name)

    return df.select(
        *key, "status",
        on_live(F.col("daily_fee"), "daily_fee"), on_live(F.col("fee"), "fee"),
        on_live(F.col("fee_up"), "fee_up"), on_live(F.col("fee_down"), "fee_down"),
        on_live(F.col("ltv"), "ltv"), on_live(F.col("ltv_on_date"), "ltv_on_date"),
        on_live(F.col("onboarding_days"), "onboarding_days"),
        on_live(F.coalesce("revenue", zero).cast(MONEY), "revenue"),
        on_live((F.coalesce("discount", zero) + F.coalesce("platform_cost", zero)).cast(MONEY), "cost"),
        on_live(F.coalesce("orders", F.lit(0)).cast("bigint"), "orders"))


MEASURES = ["status", "daily_fee", "fee", "fee_up", "fee_down", "ltv", "ltv_on_date", "onboarding_days",
            "revenue", "cost", "orders"]


def target_group_daily(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Per tenant, ledger day, industry and software: segment labels and the day's economics."""
    t = Tables(spark, base_dir, config)
    df = _day_measures(t).join(tenant_labels(t), "tenant_key", "left")
    return df.select(
        "tenant_key", "name", F.explode_outer("industries").alias("industry"), "software", "segment",
        "ticket_segment", "dt", *MEASURES,
    ).select("tenant_key", "name", "industry", F.explode_outer("software").alias("software"), "segment",
             "ticket_segment", "dt", *MEASURES)


def target_group_industry_daily(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Per tenant, ledger day and industry: segment labels, software list and the day's economics."""
    t = Tables(spark, base_dir, config)
    df = _day_measures(t).join(tenant_labels(t), "tenant_key", "left")
    return df.select(
        "tenant_key", "name", F.explode_outer("industries").alias("industry"),
        F.array_join("software", ", ").alias("software"), "segment", "ticket_segment", "dt", *MEASURES)
