"""Portfolio, sales and research reports: shape, keys and rule cases."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from tenantflow.plans import research, sales


def test_referral_payout_rule(spark):
    # partner-led tenants are rare in the smaller sets, so this uses sf0.1
    from tests.conftest import data_dir
    p = sales.referral_payouts(spark, data_dir("sf0.1"))
    assert p.count() > 0 and p.count() == p.select("tenant_key", "month").distinct().count()
    for r in p.filter(F.col("tax").isNotNull()).collect():
        expected = decimal.Decimal(r.fee) * (1 - decimal.Decimal(str(r.tax))) * decimal.Decimal(str(r.bonus))
        assert abs(r.payout - expected) <= decimal.Decimal("0.01")


def test_research_report_row_types(spark, sf001):
    df = research.research_report(spark, sf001)
    kinds = {r[0] for r in df.select("row_type").distinct().collect()}
    assert "purchases" in kinds and any(k.startswith("mailing_") for k in kinds)
    bad = df.filter((F.col("delivery_rate") > 1) | (F.col("open_rate") > 1) | (F.col("buy_rate") > 1))
    assert bad.count() == 0


@pytest.mark.parametrize("report", [research.mechanics_report, research.research_report])
def test_parts_of_a_report_share_one_scan_of_the_purchases(spark, sf001, report):
    assert not [f for f in report(spark, sf001).inputFiles() if "purchases" in f]
