"""A small made-up table set with a test tenant: reports leave it out, parsed logs keep it."""

import datetime as dt

from tenantflow.plans import ledger, pricing
from tenantflow.sources.tables import SCHEMAS

DAY = dt.datetime(2016, 5, 1, 12, tzinfo=dt.timezone.utc)


def _tables(spark, folder):
    rows = {
        "tenants": [(k, k, 1, DAY, None, None, k == "test", "{}", None, "{}", None, None, None) for k in ("real", "test")],
        "tenant_status_log": [(k, DAY, 1) for k in ("real", "test")],
        "tenant_settings_log": [(k, DAY, '{"salesManager": "\\tAnna \\n"}') for k in ("real", "test", "test")],
        "tenant_price_log": [(k, DAY, '[{"clients": 5000, "monthly": 6000}, {"clients": 1000, "monthly": 3000}]', None) for k in ("real", "test")],
        "charges": [], "deposits": [],
    }
    for name, table in rows.items():
        spark.createDataFrame(table, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_test_tenant_is_left_out_of_reports_only(spark, scratch_dir):
    base = _tables(spark, scratch_dir)
    parsed = ledger.parse_tenant_settings(spark, base).collect()
    assert sorted((r.tenant_key, r.sales_manager) for r in parsed) == [("real", "Anna"), ("test", "Anna")]
    bands = pricing.price_list_bands(spark, base).where("tenant_key = 'test'").orderBy("band_from").collect()
    assert [(r.band_from, r.band_to, r.monthly) for r in bands] == [(0, 1000, 3000), (1001, 5000, 6000), (5001, 999999999, 6000)]
    led = ledger.tenant_ledger_daily(spark, base)
    first = led.groupBy("tenant_key").agg({"dt": "min"}).collect()
    assert [tuple(r) for r in first] == [("real", dt.date(2016, 5, 1))]
    ledger.tenant_ledger_daily(spark, base)
    assert led.count() > 0   # an earlier result still reads after a second run
