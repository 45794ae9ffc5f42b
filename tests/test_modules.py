"""Module economics: fee allocation against a brute force, facts against pandas, invariants."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pandas as pd
import pytest

from tenantflow.plans import modules
from tenantflow.sources import Tables

WEIGHTS = {"loyalty": 0.80, "tools_offers": 0.07, "mailings_automatic": 0.05, "mailings_manual": 0.05,
           "other_wallet": 0.04, "other_lead_form": 0.03, "tools_gift_cards": 0.01}
CHANNELS = ("sms", "push", "email", "viber")


def brute_force_fees(daily_fee: float, active: dict, usage: dict, revenue: dict) -> dict:
    """The allocation rule written out plainly for one tenant-day."""
    act = {k: 1 if usage.get(k, 0) > 0 else active.get(k, 0) for k in modules.KEYS}
    auto, manual = revenue.get("mailings_automatic", 0.0), revenue.get("mailings_manual", 0.0)
    coeff = {}
    for k, w in WEIGHTS.items():
        share = 1.0
        if k in ("mailings_automatic", "mailings_manual"):
            share = 0.5 if auto + manual == 0 else revenue.get(k, 0.0) / (auto + manual)
        coeff[k] = w * act[k] * share
    total = sum(coeff.values())
    fees = {k: 0.0 for k in modules.KEYS}
    for k, c in coeff.items():
        fees[k] = daily_fee * c / total if total else 0.0
    for kind in ("automatic", "manual"):
        chans = [f"mailings_{kind}_{c}" for c in CHANNELS]
        rev = sum(revenue.get(c, 0.0) for c in chans)
        low = {c: act[c] * (revenue.get(c, 0.0) / rev if rev > 0 else 0.25) for c in chans}
        low_total = sum(low.values())
        for c in chans:
            fees[c] = fees[f"mailings_{kind}"] * low[c] / low_total if low_total else 0.0
    return fees


# Made-up tenant-days for the test: no mailing revenue, negative revenue from a
# return, a channel with usage but no feature, a NULL charge, nothing active.
CASES = [
    ("t1", dt.date(2024, 1, 1), 100.0,
     {"mailings_automatic_email": 1, "tools_offers": 1},
     {"mailings_automatic_push": 3},
     {"mailings_automatic": 40.0, "mailings_manual": 10.0, "mailings_automatic_sms": 30.0,
      "mailings_automatic_push": 10.0}),
    ("t1", dt.date(2024, 1, 2), 100.0, {}, {}, {}),
    ("t2", dt.date(2024, 1, 1), 33.33,
     {"tools_gift_cards": 1, "mailings_manual_viber": 1},
     {"other_wallet": 1},
     {"mailings_automatic": -20.0, "mailings_manual": 60.0, "mailings_manual_viber": -5.0}),
    ("t3", dt.date(2024, 1, 1), None, {}, {"analytics": 2}, {"loyalty": 12.5}),
    ("t4", dt.date(2024, 1, 1), 50.0, {}, {}, {"tools_offers": 7.0}),
]
ALWAYS_ON = ["loyalty", "analytics", "clients", "mailings_automatic", "mailings_manual",
             "mailings_automatic_sms", "mailings_manual_sms", "tools_promo_codes", "tools_referrals"]
# Tenants whose settings switch nothing on by default (t4 has no active node at all).
BARE = {"t2", "t4"}


def _active(tenant: str, active: dict) -> dict:
    return {k: 1 if (k in ALWAYS_ON and tenant not in BARE) or active.get(k, 0) else 0 for k in modules.KEYS}


def _case_frame(spark):
    rows = []
    for tenant, day, fee, active, usage, revenue in CASES:
        row = {"tenant_key": tenant, "dt": day,
               "daily_fee": None if fee is None else decimal.Decimal(str(fee))}
        flags = _active(tenant, active)
        for k in modules.KEYS:
            row[f"active_{k}"] = flags[k]
            row[f"usage_{k}"] = usage.get(k)
            row[f"revenue_{k}"] = None if k not in revenue else decimal.Decimal(str(revenue[k]))
        rows.append(row)
    cols = ["tenant_key", "dt", "daily_fee"] + [f"{m}_{k}" for k in modules.KEYS for m in ("active", "usage", "revenue")]
    schema = ", ".join(["tenant_key string", "dt date", "daily_fee decimal(18,2)"]
                       + [f"active_{k} int, usage_{k} bigint, revenue_{k} decimal(18,2)" for k in modules.KEYS])
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)


def test_allocation_matches_brute_force(spark):
    got = modules.allocate_module_fees(_case_frame(spark)).toPandas()
    assert len(got) == len(CASES) * len(modules.KEYS)
    for tenant, day, fee, active, usage, revenue in CASES:
        want = brute_force_fees(fee or 0.0, _active(tenant, active), usage, revenue)
        rows = got[(got.tenant_key == tenant) & (got.dt == day)]
        for n in modules.CATALOGUE:
            sel = rows[(rows.module == n.module)
                       & (rows.sub_module.isna() if n.sub_module is None else rows.sub_module == n.sub_module)
                       & (rows.channel.isna() if n.channel is None else rows.channel == n.channel)]
            assert len(sel) == 1
            assert sel.fee.iloc[0] == pytest.approx(want[n.key], abs=1e-9), (tenant, day, n.key)


def test_running_totals_follow_days(spark):
    got = modules.allocate_module_fees(_case_frame(spark)).toPandas()
    loy = got[(got.tenant_key == "t1") & (got.module == "loyalty")].sort_values("dt")
    assert list(loy.fee_to_date) == pytest.approx(list(loy.fee.cumsum()))
    assert list(loy.paid_days_to_date) == [1, 2]


@pytest.fixture(scope="module")
def economics(spark, sf001):
    return modules.module_economics_daily(spark, sf001).toPandas()


def test_top_level_fees_add_up_to_the_daily_charge(economics):
    top = economics[economics.channel.isna()].groupby(["tenant_key", "dt"]).agg(
        fee=("fee", "sum"), daily=("daily_fee", "first"), nodes=("module", "size"))
    assert (top.nodes == 13).all()
    assert (top.fee - top.daily.astype(float)).abs().max() < 1e-6


def test_channels_split_their_kind(economics):
    e = economics[economics.sub_module.isin(["automatic", "manual"])]
    parent = e[e.channel.isna()].set_index(["tenant_key", "dt", "sub_module"]).fee
    chans = e[e.channel.notna()].groupby(["tenant_key", "dt", "sub_module"]).fee.sum()
    # Where no active channel carries weight (all revenue on inactive channels), none takes a share.
    split = chans[chans.abs() > 1e-9]
    assert len(split) > 0
    assert ((split - parent.loc[split.index]).abs() < 1e-6).all()


def _raw(base: str, name: str) -> pd.DataFrame:
    # Nullable integer columns stay exact 64-bit integers (ids do not fit a float).
    return pd.read_parquet(os.path.join(base, f"{name}.parquet"), dtype_backend="numpy_nullable")


def _send_day(ts: pd.Series) -> pd.Series:
    return (ts.dt.tz_convert("UTC").dt.tz_localize(None) + pd.Timedelta(hours=3)).dt.date


def test_usage_facts_match_pandas(spark, sf001):
    got = modules.usage_facts(Tables(spark, sf001)).toPandas().set_index(["tenant_key", "dt"])
    tenants = _raw(sf001, "tenants")
    real = set(tenants.loc[~tenants.is_test.fillna(False), "tenant_key"])
    a = _raw(sf001, "operator_audit")
    a = a[a.tenant_key.isin(real)]
    a = a[~a.operation.str.lower().str.contains("delete")]
    roles = a.operator_roles.str.lower()
    a = a[roles.str.contains("role_cashier") | roles.str.contains("role_admin") | roles.str.contains("role_client_manager")]
    a = a.assign(dt=_send_day(a.created_at))
    a = a[a.dt >= dt.date(2023, 4, 1)]
    m = _raw(sf001, "mailings")[["mailing_id", "type", "is_deleted", "channels"]]
    m = m.assign(live=~m.is_deleted.astype(bool))
    am = a[a.entity == "MailingBrand"].merge(m, left_on="entity_id", right_on="mailing_id", how="left")
    checks = {
        "loyalty": a[a.entity.isin(["Client", "Shop", "Purchase", "Report"])],
        "analytics": a[a.entity == "Dashboard"],
        "tools_gift_cards": a[a.entity.isin(["GiftCard", "GiftCardInstance"])],
        "mailings_manual": am[((am.type == 1) & am.live.fillna(False).astype(bool)) | am.entity_id.isna()],
        "mailings_automatic_sms": am[(am.type == 0) & am.live.fillna(False).astype(bool)
                                     & am.channels.fillna("").str.contains('"sms": true')],
    }
    for key, rows in checks.items():
        want = rows.groupby(["tenant_key", "dt"]).size()
        have = got[f"usage_{key}"]
        have = have[have > 0]
        assert want.sort_index().to_dict() == have.sort_index().to_dict(), key


def test_purchase_facts_match_pandas(spark, sf001):
    got = modules.purchase_facts(Tables(spark, sf001)).toPandas().set_index(["tenant_key", "dt"])
    tenants = _raw(sf001, "tenants")
    real = set(tenants.loc[~tenants.is_test.fillna(False), "tenant_key"])
    p = _raw(sf001, "purchases").drop_duplicates("purchase_id")
    p = p[p.tenant_key.isin(real)].assign(dt=lambda d: _send_day(d.created_at))
    p = p[p.dt >= dt.date(2023, 4, 1)]
    codes = _raw(sf001, "promo_codes")[["promo_code_id", "code_type"]]
    p = p.merge(codes, on="promo_code_id", how="left")
    p["paid"] = p.paid_amount.astype(object).where(p.paid_amount.notna(), decimal.Decimal(0)).astype(float)
    has_offer = p.offer_lines.map(lambda x: x is not None and len(x) > 0)
    checks = {
        "loyalty": p[p.mailing_id.isna() & ~has_offer & p.code_type.isna()],
        "tools_offers": p[has_offer],
        "tools_referrals": p[p.code_type == 2],
    }
    for key, rows in checks.items():
        want = rows.groupby(["tenant_key", "dt"]).paid.sum()
        have = got[f"revenue_{key}"].dropna().astype(float)
        assert set(want.index) == set(have.index), key
        assert (want.sort_index() - have.sort_index()).abs().max() < 1e-6, key
