"""Gift cards and tariff plans of one made-up tenant in the reports that show them."""

import datetime as dt
import decimal

import pytest

from tenantflow.plans import modules, research
from tenantflow.sources.tables import SCHEMAS

D = decimal.Decimal


def at(month, day):
    return dt.datetime(2024, month, day, 12, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("cards"))
    price = lambda i, low, high, amount: (i, at(1, 1), low, high, D(amount), None, None, None)
    term = lambda i, module, *prices: dict(component_id=i, tariff_id=4, module=module, valid_from=dt.date(2024, 1, 1), created_at=at(1, 1), prices=list(prices))
    bought = lambda i, paid, off: dict(purchase_id=i, tenant_key="t", created_at=at(3, 5), paid_amount=D(paid), offer_discount=D(off), offer_lines=[], loaded_at=at(3, 5))
    rows = {
        "tenants": [dict(tenant_key=k, name=k, status=1, created_at=at(1, 1), is_test=False, settings="{}", extra_fields="{}", features="{}") for k in "tu"],
        "tenant_status_log": [dict(tenant_key=k, created_at=at(1, 1), status=1) for k in "tu"],
        "charges": [dict(tenant_key="t", billed_at=at(2, 1), operation=0, billing_amount=D(12), loaded_at=at(2, 1))],
        "members": [dict(member_id=i, tenant_key="t", created_at=at(1, 2), updated_at=at(1, 2), is_deleted=False) for i in range(3)],
        "tenant_price_log": [dict(tenant_key="u", created_at=at(1, 1), price_per_client='[{"clients": 9, "monthly": 50}, {"clients": 20, "monthly": 80}]')],
        "tenant_tariffs": [dict(tenant_key="t", tariff_id=4, tariff_name="Grow", valid_from=dt.date(2024, 1, 1), created_at=at(1, 1))],
        # A day at 12 is 365 a month. The wallet's tier ends before the platform's.
        "tariff_components": [term(1, "platform", price(1, 0, 100, 24), price(2, 101, None, 48)), term(2, "wallet", price(3, 0, 10, 12), price(4, 11, None, 36))],
        "purchases": [bought(1, 100, 7), bought(2, 40, 1), bought(3, 5, 0)],
        "gift_cards": [dict(gift_card_id=i, tenant_key="t", name=f" Card {i} ", created_at=at(1, 1), is_deleted=False) for i in (8, 9)],
        "gift_card_uses": [dict(tenant_key="t", gift_card_id=g, purchase_id=p) for g, p in [(8, 1), (8, 1), (9, 1), (8, 2)]],
    }
    for name, schema in SCHEMAS.items():
        table = [tuple(r.get(f) for f in schema.fieldNames()) for r in rows.get(name, [])]
        spark.createDataFrame(table, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def test_gift_cards_earn_their_purchases_once(spark, folder):
    nodes = modules.module_economics_daily(spark, folder).where("sub_module = 'gift_cards' and revenue > 0").collect()
    assert [(r.tenant_key, r.dt, r.revenue, r.discount) for r in nodes] == [("t", dt.date(2024, 3, 5), D(140), D(8))]


def test_mechanics_list_gift_cards(spark, folder):
    cards = research.mechanics_report(spark, folder).where("mechanic = 'gift_card'").orderBy("mechanic_id").collect()
    assert [(r.mechanic_id, r.title, r.orders, r.revenue) for r in cards] == [(8, "Card 8", 2, D(140)), (9, "Card 9", 1, D(100))]
