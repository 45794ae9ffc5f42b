"""Legacy per-member price lists: bands and the price they give each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantflow.config import DEFAULT, ReportConfig
from tenantflow.functions import business_date
from tenantflow.operators.bands import TIER_SCHEMA, band_price, tier_bands
from tenantflow.operators.intervals import explode_days
from tenantflow.operators.joins import join_days
from tenantflow.plans.members import build_member_stock
from tenantflow.sources import Tables


def price_versions(log: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Valid price-list versions with their bands and validity ``[valid_from, valid_to)``.

    A list takes effect the business day after it was created and holds until the
    next valid list takes effect; null or empty lists are ignored.
    """
    parsed = log.select(
        "tenant_key", "created_at",
        F.from_json("price_per_client", TIER_SCHEMA).alias("tiers"),
    ).filter(F.col("tiers").isNotNull() & (F.size("tiers") > 0))
    parsed = parsed.withColumn("bands", tier_bands(F.col("tiers"), cfg.top_band_limit)).withColumn(
        "valid_from", F.date_add(business_date("created_at", cfg.day_offset_hours), 1))
    w = Window.partitionBy("tenant_key").orderBy("created_at")
    return parsed.withColumn("valid_to", F.lead("valid_from").over(w)).drop("tiers")


def build_price_versions(t: Tables) -> DataFrame:
    """Price-list versions of the reported tenants."""
    return t.memo("price_versions", lambda: price_versions(t.price_log(), t.config))


def price_list_bands(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Every valid price-list version, of test tenants too, flattened into contiguous member-count bands."""
    v = price_versions(Tables(spark, base_dir, config).raw("tenant_price_log").distinct(), config)
    return v.select("tenant_key", "created_at", "valid_from", "valid_to", F.inline("bands"))


def expected_members():
    """The member count a tenant was expected to reach when it signed, from its extra fields."""
    return F.expr("try_cast(get_json_object(extra_fields, '$.expectedClientsCount') AS BIGINT)")


def build_legacy_prices(t: Tables) -> DataFrame:
    def build() -> DataFrame:
        cfg = t.config
        stock = build_member_stock(t).select("tenant_key", "dt", "members")
        versions = build_price_versions(t)
        end = F.least(F.coalesce(F.col("valid_to"), F.lit(cfg.as_of)), F.lit(cfg.as_of))
        covered = explode_days(versions.select("tenant_key", "valid_from", "valid_to", "bands"), F.col("valid_from"), end)
        covered = covered.select("tenant_key", "dt", "bands")
        with_list = stock.join(versions.select("tenant_key").distinct(), "tenant_key", "left_semi")
        without_list = stock.join(versions.select("tenant_key").distinct(), "tenant_key", "left_anti")
        forecast = t.tenants().select("tenant_key", expected_members().alias("forecast_members"))
        priced = join_days(with_list, covered)
        priced = band_price(priced, "bands", F.col("members"), "m_").join(forecast, "tenant_key", "left")
        priced = band_price(priced, "bands", F.col("forecast_members"), "f_")
        priced = priced.select(
            "tenant_key", "dt", "members",
            F.col("m_band.band_from").alias("band_from"), F.col("m_band.band_to").alias("band_to"),
            F.col("m_band.monthly").alias("fee_value"), "forecast_members",
            F.col("f_band.monthly").alias("fee_value_forecast"))
        unpriced = without_list.join(forecast, "tenant_key", "left").select(
            "tenant_key", "dt", "members", F.lit(None).cast("bigint").alias("band_from"),
            F.lit(None).cast("bigint").alias("band_to"), F.lit(None).cast("bigint").alias("fee_value"),
            "forecast_members", F.lit(None).cast("bigint").alias("fee_value_forecast"))
        return priced.unionByName(unpriced)
    return t.hub("legacy_prices", build)


def legacy_tier_price_daily(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """Daily legacy price for actual and forecast member counts."""
    return build_legacy_prices(Tables(spark, base_dir, config))
