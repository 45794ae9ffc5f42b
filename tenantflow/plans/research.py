"""Research marts: monthly purchase and mailing rows per tenant, and the mechanics report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantflow.config import DEFAULT, ReportConfig
from tenantflow.functions import capped_rate, json_bool, business_date, month_start
from tenantflow.operators.joins import distinct_flags
from tenantflow.plans import commerce, messaging
from tenantflow.plans.ledger import build_ledger
from tenantflow.sources import Tables

PAID_MODULES = {"rfm": "rfm", "email_editor": "emailEditor", "discount_offer": "discountOffer", "gift_cards": "giftCards"}


def _tenant_profile(t: Tables) -> DataFrame:
    seg = commerce.build_tenant_segments(t).select("tenant_key", "revenue_segment", "ticket_segment",
                                                                    "industries")
    cashback = F.expr("try_cast(get_json_object(settings, '$.cashbackFactor') AS DOUBLE)")
    mods = F.concat_ws(", ", *[F.when(json_bool("features", f"$.{k}"), F.lit(n)) for n, k in PAID_MODULES.items()])
    prof = t.tenants().select("tenant_key", cashback.alias("cashback_level"), mods.alias("paid_modules"))
    return prof.join(seg, "tenant_key", "left")


def research_report(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Monthly purchase rows and mailing rows per tenant with cashback level, segments,
    paid modules and capped funnel rates; the two row types share one table."""
    t = Tables(spark, base_dir, config)
    t.keep_purchases()
    off = config.day_offset_hours
    purchases = commerce.build_purchase_mix(t).withColumn("row_type", F.lit("purchases"))
    mailings = t.mailings().select("mailing_id", "type", "trigger_type")
    sends = t.mailing_sends().filter(F.col("created_at").isNotNull()).withColumn(
        "month", month_start(business_date("created_at", off)))
    per = distinct_flags(sends, ["tenant_key", "mailing_id", "month", "member_id"], {
        "sent": F.lit(True), "delivered": F.coalesce("delivered", F.lit(False)),
        "opened": F.col("opened_at").isNotNull()})
    buyers = (t.purchases().filter(F.col("mailing_id").isNotNull() & (F.col("paid_amount") > 0)
                                   & F.col("member_id").isNotNull())
              .select("mailing_id", "member_id", month_start(business_date("created_at", off)).alias("month"))
              .distinct().withColumn("bought", F.lit(1)))
    per = per.join(buyers, ["mailing_id", "member_id", "month"], "left")
    funnel = per.groupBy("tenant_key", "mailing_id", "month").agg(
        F.sum("sent").cast("bigint").alias("sent"), F.sum("delivered").cast("bigint").alias("delivered"),
        F.sum("opened").cast("bigint").alias("opened"), F.coalesce(F.sum("bought"), F.lit(0)).cast("bigint").alias("buyers"))
    funnel = funnel.join(mailings, "mailing_id", "left")
    kind = (F.when(F.col("type") == 0, F.lit("trigger")).when(F.col("trigger_type") == 15, F.lit("mass"))
            .otherwise(F.lit("personal")))
    mail_rows = funnel.select(
        "tenant_key", "month", F.concat(F.lit("mailing_"), kind).alias("row_type"), "mailing_id", "sent", "delivered",
        "opened", "buyers",
        capped_rate("delivered", "sent").alias("delivery_rate"), capped_rate("opened", "delivered").alias("open_rate"),
        capped_rate("buyers", "opened").alias("buy_from_open_rate"), capped_rate("buyers", "sent").alias("buy_rate"))
    rows = purchases.unionByName(mail_rows, allowMissingColumns=True)
    return rows.join(_tenant_profile(t), "tenant_key", "left")


def mechanics_report(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """All campaign mechanics (mailings, offers, promo codes, referrals, gift cards) in one table with
    each tenant's latest status, account manager and revenue segment."""
    t = Tables(spark, base_dir, config)
    t.keep_purchases()
    cols = ["tenant_key", "mechanic", "mechanic_id", "title", "orders", "revenue"]
    m = messaging.build_mailings(t).select(
        "tenant_key", F.lit("mailing").alias("mechanic"), F.col("mailing_id").alias("mechanic_id"),
        F.col("name").alias("title"), "orders", "revenue", "sent", "cost")
    o = commerce.build_offers(t).select(
        "tenant_key", F.lit("offer").alias("mechanic"), F.col("offer_id").alias("mechanic_id"),
        F.when(F.col("offer_id").isNull(), F.lit("Untitled")).otherwise(F.col("offer_id").cast("string")).alias("title"),
        "orders", "revenue", "discount", "last_sale")
    p = commerce.build_codes(t, [0, 1]).select(
        "tenant_key", F.lit("promo_code").alias("mechanic"), F.col("promo_code_id").alias("mechanic_id"),
        F.col("code").alias("title"), "orders", "revenue", "discount", "last_sale")
    r = commerce.build_codes(t, [2]).select(
        "tenant_key", F.lit("referral").alias("mechanic"), F.col("promo_code_id").alias("mechanic_id"),
        F.col("code").alias("title"), "orders", "revenue", "discount", "last_sale")
    g = commerce.build_gift_cards(t).select(
        "tenant_key", F.lit("gift_card").alias("mechanic"), F.col("gift_card_id").alias("mechanic_id"),
        F.col("name").alias("title"), "orders", "revenue", "discount", "last_sale")
    allm = m
    for part in (o, p, r, g):
        allm = allm.unionByName(part, allowMissingColumns=True)
    latest = build_ledger(t).groupBy("tenant_key").agg(
        F.max_by(F.struct("status", "account_manager"), "dt").alias("l"))
    seg = commerce.build_tenant_segments(t).select("tenant_key", "revenue_segment")
    out = allm.join(latest, "tenant_key", "left").join(seg, "tenant_key", "left")
    return out.select(*cols, "sent", "cost", "discount", "last_sale", F.col("l.status").alias("tenant_status"),
                      F.col("l.account_manager").alias("account_manager"), "revenue_segment")
