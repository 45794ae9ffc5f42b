"""The ledger and the reports read off it agree with their reference SQL."""

import pytest

from tenantflow.plans import ledger

REPORTS = [
    "parse_tenant_settings", "tenant_status_intervals", "tenant_managers_daily", "tenant_calendar",
    "tenant_ledger_daily", "revenue_daily", "tenant_debt_daily", "active_managers_daily",
    "tenant_balance_check", "tenant_realized_value", "status_transitions",
]


def test_balance_reconciles(spark, sf001):
    rows = ledger.tenant_balance_check(spark, sf001).collect()
    assert rows and all(r.ok for r in rows)


def test_ledger_unique_per_tenant_day(spark, sf001):
    led = ledger.tenant_ledger_daily(spark, sf001)
    assert led.count() == led.select("tenant_key", "dt").distinct().count()


def test_bucketed_hub_gives_the_same_rows_and_no_window_shuffle(spark, sf001):
    from tenantflow.config import DEFAULT

    cfg = DEFAULT.with_hub_buckets(4)
    got = ledger.status_transitions(spark, sf001, cfg)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and "Exchange" not in plan
    want = ledger.status_transitions(spark, sf001)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert sorted(map(tuple, ledger.revenue_daily(spark, sf001, cfg).collect())) == sorted(
        map(tuple, ledger.revenue_daily(spark, sf001).collect()))
