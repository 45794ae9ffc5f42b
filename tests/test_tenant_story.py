"""One made-up tenant that launches, is suspended, resumes, leaves and launches again."""

import datetime as dt
import decimal

import pytest

from tenantflow.plans import  sales
from tenantflow.sources.tables import SCHEMAS


def at(month, day):
    return dt.datetime(2024, month, day, 12, tzinfo=dt.timezone.utc)


def charged(first, last, amount):
    days = (last - first).days + 1
    return [("t", first + dt.timedelta(days=i), 0, decimal.Decimal(amount), None, None, first) for i in range(days)]


@pytest.fixture(scope="module")
def story(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("story"))
    statuses = [(1, 1, 0), (1, 11, 1), (3, 1, 2), (3, 10, 1), (4, 1, 3), (5, 1, 0), (5, 20, 1)]
    rows = {
        "tenants": [("t", "t", 1, at(1, 1), None, None, False, "{}", '{"posSoftware": ["1c"]}', None, None, None, None)],
        "tenant_status_log": [("t", at(m, d), s) for m, d, s in statuses],
        # billing goes on for four days after the suspension
        "charges": charged(at(1, 11), at(3, 4), "10.00") + charged(at(3, 10), at(3, 31), "10.00") + charged(at(5, 20), at(12, 31), "20.00"),
        "members": [(i, "t", at(1 if i < 3 else 4, 5), None, False, None, None) for i in range(5)],
    }
    for name, schema in SCHEMAS.items():
        table = [r[:len(schema)] for r in rows.get(name, [])]
        spark.createDataFrame(table, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_each_episode_has_one_contract(spark, story):
    got = sales.sales_manager_report(spark, story).where("contract_flag = 1").orderBy("dt").collect()
    assert [r.dt for r in got] == [dt.date(2024, 1, 1), dt.date(2024, 5, 2)]
