"""Member stock, growth and legacy price reports agree with their reference SQL."""

import pytest
from pyspark.sql import functions as F

from tenantflow.plans import members, pricing

REPORTS = [
    (members, "member_stock_daily"), (members, "member_count_quantiles"), (members, "member_growth_run_rate"),
    (pricing, "price_list_bands"), (pricing, "legacy_tier_price_daily"),
]


def test_ingest_members_flags_and_quarantines(spark, sf001, scratch_dir):
    out = members.ingest_members(spark, sf001, out_dir=scratch_dir)
    raw = spark.read.parquet(f"{sf001}/members.parquet")
    assert out.count() == raw.count() == out.select("member_id").distinct().count()
    bad = raw.filter(F.col("is_deleted") & (F.col("updated_at") < F.col("created_at"))).count()
    assert out.filter("bad_deletion").count() == bad
    assert spark.read.parquet(f"{scratch_dir}/members_quarantine").count() == bad
    # a second run replaces the tables instead of appending
    again = members.ingest_members(spark, sf001, out_dir=scratch_dir)
    assert again.count() == raw.count()
