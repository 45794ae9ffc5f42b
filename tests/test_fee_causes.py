"""Fee changes of one made-up tenant with known causes, and days joined to intervals against brute force."""

import datetime as dt
import decimal
import random

import pytest

from tenantflow.operators.joins import interval_join
from tenantflow.sources import Tables
from tenantflow.sources.tables import SCHEMAS


def test_interval_join_matches_brute_force(spark):
    rng, day = random.Random(1), lambda i: dt.date(2023, 1, 1) + dt.timedelta(days=i)
    days = [(rng.choice("ab"), day(rng.randrange(400)), i) for i in range(300)] + [("a", None, 999), (None, day(3), 998)]
    spans = [(rng.choice("abc"), day(s := rng.randrange(400)), day(s + rng.randrange(-3, 150)), i) for i in range(60)] + [("a", None, day(9), 99), ("a", day(9), None, 98)]
    got = interval_join(spark.createDataFrame(days, "k string, d date, i int"), spark.createDataFrame(spans, "k string, s date, e date, j int"), ["k"], "d", "s", "e", 10)
    want = [(i, j) for k, d, i in days for q, s, e, j in spans if k == q and None not in (k, d, s, e) and s <= d < e]
    assert sorted((r.i, r.j) for r in got.collect()) == sorted(want)


def at(month, day, hour=12):
    return dt.datetime(2024, month, day, hour, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("causes"))
    # A daily charge of 12 is a monthly fee of 365.
    fees = {at(2, 1): 12, at(4, 1): 36, at(5, 1): 24, at(6, 1): 36, at(7, 1): 24, at(7, 2): 36, at(8, 1): 48, at(9, 1): 60}
    charges, day, daily = [], at(2, 1), 0
    while day < at(10, 1):
        daily = fees.get(day, daily)
        charges.append(("t", day, 0, decimal.Decimal(daily), None, None, day))
        day += dt.timedelta(days=1)
    tiers = lambda monthly: f'[{{"clients": 100, "monthly": {monthly}}}]'
    options = lambda **prices: "[" + ", ".join(f'{{"name": "{n}", "monthly": {p}}}' for n, p in prices.items()) + "]"
    rows = {
        "tenants": [("t", "t", 1, at(1, 1), None, None, False, "{}", "{}", "{}", None, None, None)],
        "tenant_status_log": [("t", at(1, 1), 0), ("t", at(2, 1), 1)],
        "charges": charges,
        "tenant_price_log": [("t", at(1, 2), tiers(365), options(rfm=0)),
                             ("t", at(3, 31, 9), tiers(365), options(rfm=0, cards=500, mail=230)),  # two modules on
                             ("t", at(4, 30, 10), tiers(365), options(rfm=0, mail=365)),            # one off, one dearer
                             ("t", at(5, 31, 11), tiers(730), options(rfm=0, mail=365))],           # the tier price corrected
        "members": [(i, "t", at(1, 5) if i < 3 else at(7, 31), at(7, 31), False, None, None) for i in range(6)],
    }
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([r[:len(schema)] for r in rows.get(name, [])], schema).write.parquet(f"{folder}/{name}.parquet")
    return Tables(spark, folder)
