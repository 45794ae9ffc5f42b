"""Target groups: label fan-out, onboarding blanks and day revenue against pandas."""

from __future__ import annotations

import decimal
import json
import os

import pandas as pd

from tenantflow.plans import ledger, segments


def _raw(base: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(base, f"{name}.parquet"), dtype_backend="numpy_nullable")


def _labels(doc, field):
    vals = (json.loads(doc) if doc else {}).get(field) or []
    return sorted({v.strip() for v in vals if v and v.strip()})


def test_fan_out_blanks_and_revenue(spark, sf001):
    got = segments.target_group_daily(spark, sf001).toPandas()
    by_industry = segments.target_group_industry_daily(spark, sf001).toPandas()
    led = ledger.tenant_ledger_daily(spark, sf001).select("tenant_key", "dt", "status").toPandas()
    tenants = _raw(sf001, "tenants").set_index("tenant_key")
    n_ind = {k: max(1, len(_labels(tenants.extra_fields[k], "industry"))) for k in tenants.index}
    n_sw = {k: max(1, len(_labels(tenants.extra_fields[k], "posSoftware"))) for k in tenants.index}
    assert len(got) == sum(n_ind[k] * n_sw[k] for k in led.tenant_key)
    assert len(by_industry) == sum(n_ind[k] for k in led.tenant_key)

    onboarding = got[got.status.isin([0, 5, 6])]
    assert len(onboarding) > 0
    for col in ("daily_fee", "fee", "revenue", "cost", "orders", "ltv"):
        assert onboarding[col].isna().all(), col

    p = _raw(sf001, "purchases").drop_duplicates("purchase_id")
    own_time = p.created_at.dt.tz_convert("UTC").dt.tz_localize(None) + pd.Timedelta(hours=3)
    paid = p.paid_amount.astype(object).where(p.paid_amount.notna(), decimal.Decimal(0)).astype(float)
    want = paid.groupby([p.tenant_key, own_time.dt.date]).sum()
    day = by_industry.drop_duplicates(["tenant_key", "dt"])
    day = day[~day.status.isin([0, 5, 6])]
    for r in day.itertuples():
        assert abs(float(r.revenue) - want.get((r.tenant_key, r.dt), 0.0)) < 1e-6
