"""Retention, member scores, last-touch attribution and the shared purchase table."""

import datetime as dt
import decimal
import os

import pytest
from tenantflow.plans import attribution


def test_last_touch_looks_back_over_period_borders(spark):
    def at(day, hour=12):
        return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)

    sends = spark.createDataFrame(
        [("t", 1, 10, at(1)), ("t", 1, 11, at(1)), ("t", 1, 11, at(1)), ("t", 1, 12, at(20)), ("u", 1, 13, at(7))],
        "tenant_key string, member_id long, mailing_id long, created_at timestamp")
    bought = [(1, at(1)), (2, at(1, 11)), (3, at(8)), (4, at(8, 13)), (5, at(20)), (6, at(26))]
    purchases = spark.createDataFrame([(i, "t", 1, d, decimal.Decimal(5), None) for i, d in bought],
                                      "purchase_id long, tenant_key string, member_id long, created_at timestamp, paid_amount decimal(18,2), mailing_id long")
    got = {r.purchase_id: r.touch for r in attribution.last_touches(purchases, sends, 7).collect()}
    assert got == {1: 11, 2: None, 3: 11, 4: None, 5: 12, 6: 12}
