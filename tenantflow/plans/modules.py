"""Module economics: what each product module of a tenant earns and costs each day.

The product catalogue has 21 nodes on three levels: a module, an optional
sub-module and an optional messaging channel. For every ledger day since
2023-04-01 and every node the report gives

* ``activation``: 1 when the node is always on, its feature is enabled or set up
  for the tenant, or staff used it that day;
* ``usage``: back-office actions on the node that day (deletions excluded; only
  cashiers, admins and client managers count);
* ``revenue`` and ``discount``: purchases of the day credited in full to every node
  that touched them (paid amount; offer, promo-code and bonus discounts);
* ``messaging_cost``: what the platform paid for the node's messages that day;
* ``fee``: the day's subscription charge allocated over the active nodes, and its
  running total ``fee_to_date`` and paid-day count ``paid_days_to_date``.

Fee allocation. Six top-level nodes take a share of the daily charge: loyalty
0.80, offers 0.07, mailings 0.05, wallet 0.04, lead form 0.03 and gift cards
0.01. A share counts only while the node is active and the shares are
renormalized over the active ones, so the rows without a channel always add up
to the daily charge. The mailing share is split between automatic and manual
mailings by their attributed revenue (half each when there is none). Within a
mailing kind, the active channels split the kind's fee by their revenue (equally
when none has revenue), so channel rows repeat money already counted on their
parent row.

Plan shape. Purchases, charges and audit rows are each reduced once to one row
per tenant and day with a conditional sum per node (partial aggregation runs
before the shuffle, so a tenant holding a large share of the rows adds only one
row per day and task). The three are joined to the ledger on (tenant, day), the
allocation is computed within that row, and only the final result is exploded
to one row per node; no shuffle ever moves the 21-fold grid. The running totals
use one window partitioned by tenant, which holds at most one row per day.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantflow.config import DEFAULT, ReportConfig
from tenantflow.functions import json_bool, business_date, since_business_day
from tenantflow.operators.joins import join_days, left_lookup
from tenantflow.operators.windows import running
from tenantflow.plans.ledger import build_ledger
from tenantflow.sources import Tables

MONEY = "decimal(18,2)"
REPORT_START = dt.date(2023, 4, 1)
CART_TRIGGERS = (8, 9, 10, 11)      # abandoned-cart mailing triggers
STAFF_ROLES = ("role_cashier", "role_admin", "role_client_manager")
MAILING_KINDS = {"automatic": 0, "manual": 1}   # mailing type code of each kind
CHANNELS = ("sms", "push", "email", "viber")


@dataclass(frozen=True)
class Node:
    """One catalogue node; ``weight`` is its share of the daily charge (0: none)."""

    module: str
    sub_module: str | None = None
    channel: str | None = None
    weight: float = 0.0

    @property
    def key(self) -> str:
        return "_".join(p for p in (self.module, self.sub_module, self.channel) if p)


def _catalogue() -> list[Node]:
    nodes = [Node("loyalty", weight=0.80), Node("analytics"), Node("clients")]
    for kind in MAILING_KINDS:
        nodes.append(Node("mailings", kind, weight=0.05))
        nodes += [Node("mailings", kind, ch) for ch in CHANNELS]
    nodes.append(Node("mailings", "abandoned_cart"))
    nodes += [Node("tools", "offers", weight=0.07), Node("tools", "promo_codes"), Node("tools", "referrals"),
              Node("tools", "gift_cards", weight=0.01)]
    nodes += [Node("other", "lead_form", weight=0.03), Node("other", "wallet", weight=0.04), Node("other", "rfm")]
    return nodes


CATALOGUE: list[Node] = _catalogue()
KEYS: list[str] = [n.key for n in CATALOGUE]
MEASURES = ("usage", "revenue", "discount", "cost")


def _zero() -> Column:
    return F.lit(0).cast(MONEY)


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


# -- dimensions ---------------------------------------------------------------------

def mailing_attributes(t: Tables) -> DataFrame:
    """Per mailing: kind code, abandoned-cart trigger, channel flags, RFM targeting, deletion."""
    m = t.mailings()
    conditions = F.lower(F.get_json_object("recipients", "$.filters.conditions"))
    return m.select(
        "tenant_key", "mailing_id", F.col("type").alias("m_type"),
        _flag(F.col("trigger_type").isin(*CART_TRIGGERS)).alias("m_cart"),
        *[_flag(json_bool("channels", f"$.{ch}")).alias(f"m_{ch}") for ch in CHANNELS],
        _flag(conditions.contains("rfmsegments")).alias("m_rfm"),
        _flag(F.col("is_deleted")).alias("m_deleted"),
    )


def static_activation(t: Tables) -> DataFrame:
    """Per tenant, 1/0 for every node by its settings alone (usage can switch a node on later)."""
    ten = t.tenants()
    cart_tenants = (t.mailings().filter(~_flag(F.col("is_deleted")) & F.col("trigger_type").isin(*CART_TRIGGERS))
                    .select("tenant_key").distinct().withColumn("has_cart", F.lit(True)))
    base = ten.select(
        "tenant_key",
        _flag(json_bool("features", "$.rfm")).alias("f_rfm"),
        _flag(json_bool("features", "$.emailEditor")).alias("f_email"),
        _flag(json_bool("features", "$.discountOffer")).alias("f_offers"),
        _flag(json_bool("features", "$.giftCards")).alias("f_gift_cards"),
        _flag(json_bool("settings", "$.viberEnabled")).alias("f_viber"),
    ).join(cart_tenants, "tenant_key", "left")
    on = F.lit(True)
    rules: dict[str, Column] = {
        "loyalty": on, "analytics": on, "clients": on,
        "mailings_abandoned_cart": _flag(F.col("has_cart")),
        "tools_offers": F.col("f_offers"), "tools_promo_codes": on, "tools_referrals": on,
        "tools_gift_cards": F.col("f_gift_cards"),
        # Sign-up forms and wallet cards are not in the inputs: both stay off.
        "other_lead_form": F.lit(False), "other_wallet": F.lit(False),
        "other_rfm": F.col("f_rfm"),
    }
    for kind in MAILING_KINDS:
        rules[f"mailings_{kind}"] = on
        rules[f"mailings_{kind}_sms"] = on
        rules[f"mailings_{kind}_push"] = F.lit(False)
        rules[f"mailings_{kind}_email"] = F.col("f_email")
        rules[f"mailings_{kind}_viber"] = F.col("f_viber")
    return base.select("tenant_key", *[rules[k].cast("int").alias(f"active_{k}") for k in KEYS])


# -- facts: one row per tenant and day ---------------------------------------------

def _mailing_rules(kind_col: str, with_parent_nulls: Column | None = None) -> dict[str, Column]:
    """Node conditions on a row joined to its mailing (columns ``m_*``)."""
    live = ~F.col("m_deleted") if with_parent_nulls is not None else F.lit(True)
    rules: dict[str, Column] = {}
    for kind, code in MAILING_KINDS.items():
        is_kind = F.col(kind_col) == code
        if with_parent_nulls is None:   # purchases and charges: carts are their own node
            rules[f"mailings_{kind}"] = is_kind & ~F.col("m_cart")
        else:                           # audit: an action with no mailing id counts for both kinds
            rules[f"mailings_{kind}"] = (is_kind & live) | with_parent_nulls
        for ch in CHANNELS:
            cond = is_kind & F.col(f"m_{ch}") & live
            if ch == "email" and with_parent_nulls is None:
                cond = cond & ~F.col("m_cart")
            rules[f"mailings_{kind}_{ch}"] = cond
    rules["mailings_abandoned_cart"] = F.col("m_cart") & live
    rules["other_rfm"] = F.col("m_rfm") & live
    return rules


def purchase_facts(t: Tables, since: dt.date = REPORT_START) -> DataFrame:
    """Revenue and discount per tenant, day and node (a purchase counts under every node it touched)."""
    off = t.config.day_offset_hours
    p = t.purchases().filter(since_business_day("created_at", since, off)).select(
        "tenant_key", business_date("created_at", off).alias("dt"), "purchase_id", "mailing_id", "promo_code_id",
        (F.size("offer_lines") > 0).alias("has_offer"),
        F.coalesce("paid_amount", _zero()).alias("paid"),
        (F.coalesce("offer_discount", _zero()) + F.coalesce("promo_code_discount", _zero())
         + F.coalesce("bonuses_discount", _zero())).alias("disc"),
    )
    p = left_lookup(p, mailing_attributes(t).drop("tenant_key"), "mailing_id")
    p = left_lookup(p, t.promo_codes().select("promo_code_id", F.col("promo_code_id").alias("code_id"),
                                              "code_type"), "promo_code_id")
    # A purchase can take several cards; it counts once.
    with_card = t.raw("gift_card_uses").select("purchase_id", F.lit(True).alias("has_card")).distinct()
    p = p.join(with_card, "purchase_id", "left")
    rules = {k: _flag(c) for k, c in _mailing_rules("m_type").items()}
    rules.update({
        "tools_gift_cards": _flag(F.col("has_card")),
        "loyalty": F.col("mailing_id").isNull() & ~F.col("has_offer") & F.col("code_id").isNull(),
        "tools_offers": F.col("has_offer"),
        "tools_promo_codes": _flag(F.col("code_type").isin(0, 1)),
        "tools_referrals": _flag(F.col("code_type") == 2),
    })
    aggs = []
    for k, cond in rules.items():
        aggs += [F.sum(F.when(cond, F.col("paid"))).alias(f"revenue_{k}"),
                 F.sum(F.when(cond, F.col("disc"))).alias(f"discount_{k}")]
    return p.groupBy("tenant_key", "dt").agg(*aggs)


def messaging_cost_facts(t: Tables, since: dt.date = REPORT_START) -> DataFrame:
    """Platform messaging cost per tenant, day and node, from charges tied to a mailing."""
    off = t.config.day_offset_hours
    c = t.charges().filter((F.col("operation") > 0) & F.col("mailing_id").isNotNull()
                           & since_business_day("billed_at", since, off))
    c = c.select("tenant_key", "mailing_id", business_date("billed_at", off).alias("dt"),
                 F.coalesce("stat_amount", _zero()).alias("cost"))
    c = c.join(mailing_attributes(t), ["tenant_key", "mailing_id"], "left")
    rules = _mailing_rules("m_type")
    return c.groupBy("tenant_key", "dt").agg(
        *[F.sum(F.when(_flag(cond), F.col("cost"))).alias(f"cost_{k}") for k, cond in rules.items()])


def usage_facts(t: Tables, since: dt.date = REPORT_START) -> DataFrame:
    """Back-office actions per tenant, day and node in one pass over the audit log."""
    off = t.config.day_offset_hours
    roles = F.lower("operator_roles")
    a = t.operator_audit().filter(
        ~F.lower("operation").contains("delete")
        & F.greatest(*[roles.contains(r) for r in STAFF_ROLES])
        & since_business_day("created_at", since, off)
    ).select("tenant_key", business_date("created_at", off).alias("dt"), "entity", "entity_id")
    # Mailing and promo-code actions look up their entity; for other rows the
    # reference is NULL and the lookup passes them through (one scan of the log).
    a = a.withColumn("mailing_ref", F.when(F.col("entity") == "MailingBrand", F.col("entity_id")))
    a = a.withColumn("code_ref", F.when(F.col("entity") == "Promocode", F.col("entity_id")))
    rows = left_lookup(a, mailing_attributes(t).drop("tenant_key"), "mailing_ref", "mailing_id")
    codes = t.promo_codes().select("promo_code_id", "code_type", _flag(F.col("is_deleted")).alias("c_deleted"))
    rows = left_lookup(rows, codes, "code_ref", "promo_code_id")
    entity, no_id = F.col("entity"), F.col("entity_id").isNull()
    is_mailing, is_code = entity == "MailingBrand", entity == "Promocode"
    rules = {k: is_mailing & c for k, c in _mailing_rules("m_type", with_parent_nulls=no_id).items()}
    live_code = ~F.col("c_deleted")
    rules.update({
        "loyalty": entity.isin("Client", "Shop", "Purchase", "Report"),
        "analytics": entity == "Dashboard",
        "clients": entity.isin("Client", "Import", "Segment"),
        "tools_offers": entity == "Offer",
        "tools_promo_codes": is_code & ((F.col("code_type").isin(0, 1) & live_code) | no_id),
        "tools_referrals": is_code & (F.col("code_type") == 2) & live_code,
        "tools_gift_cards": entity.isin("GiftCard", "GiftCardInstance"),
    })
    return rows.groupBy("tenant_key", "dt").agg(
        *[F.count(F.when(_flag(cond), 1)).alias(f"usage_{k}") for k, cond in rules.items()])


# -- allocation ---------------------------------------------------------------------

def _measure(k: str, m: str) -> Column:
    if m == "usage":
        return F.coalesce(F.col(f"{m}_{k}"), F.lit(0)).cast("bigint")
    return F.coalesce(F.col(f"{m}_{k}"), _zero()).cast(MONEY)


def allocate_module_fees(days: DataFrame) -> DataFrame:
    """Allocate each day's charge over the catalogue and explode to one row per node.

    ``days`` has one row per tenant and day with ``daily_fee`` and, per node key
    ``k``, ``active_k`` (activation by settings), ``usage_k``, ``revenue_k``,
    ``discount_k`` and ``cost_k``; missing measure columns count as 0 and NULLs
    as 0. Other columns (status, manager, ...) are carried to every node row.
    """
    for k in KEYS:
        for m in MEASURES:
            if f"{m}_{k}" not in days.columns:
                days = days.withColumn(f"{m}_{k}", F.lit(None).cast("bigint" if m == "usage" else MONEY))
    carried = [c for c in days.columns
               if c not in ("daily_fee",) and not any(c.startswith(f"{p}_") for p in ("active", *MEASURES))]
    act = {k: F.when(_measure(k, "usage") > 0, F.lit(1)).otherwise(F.coalesce(F.col(f"active_{k}"), F.lit(0)))
           for k in KEYS}
    rev = {k: _measure(k, "revenue").cast("double") for k in KEYS}

    # Top-level coefficients: weight x activation, the mailing weight split by kind revenue.
    kinds = [f"mailings_{kind}" for kind in MAILING_KINDS]
    kinds_rev = sum((rev[k] for k in kinds), F.lit(0.0))
    coeff: dict[str, Column] = {}
    for n in CATALOGUE:
        if n.weight and n.channel is None:
            share = F.lit(1.0)
            if n.key in kinds:
                share = F.when(kinds_rev == 0, F.lit(1.0 / len(kinds))).otherwise(rev[n.key] / kinds_rev)
            coeff[n.key] = F.lit(n.weight) * act[n.key] * share
    total = sum(coeff.values(), F.lit(0.0))
    fee = F.col("daily_fee").cast("double")
    alloc = {k: F.coalesce(fee * c / F.when(total != 0, total), F.lit(0.0)) for k, c in coeff.items()}
    # Channels split their kind's fee by revenue (0.25 each while none has revenue), active ones only.
    for kind in MAILING_KINDS:
        parent = f"mailings_{kind}"
        chans = [f"{parent}_{ch}" for ch in CHANNELS]
        chan_rev = sum((rev[c] for c in chans), F.lit(0.0))
        low = {c: act[c] * F.when(chan_rev > 0, rev[c] / chan_rev).otherwise(F.lit(1.0 / len(CHANNELS)))
               for c in chans}
        low_total = sum(low.values(), F.lit(0.0))
        for c in chans:
            alloc[c] = F.coalesce(alloc[parent] * low[c] / F.when(low_total != 0, low_total), F.lit(0.0))
    wide = days.select(
        *carried, F.col("daily_fee"),
        *[F.struct(F.lit(n.module).alias("module"), F.lit(n.sub_module).cast("string").alias("sub_module"),
                   F.lit(n.channel).cast("string").alias("channel"), act[n.key].alias("activation"),
                   _measure(n.key, "usage").alias("usage"), _measure(n.key, "revenue").alias("revenue"),
                   _measure(n.key, "discount").alias("discount"), _measure(n.key, "cost").alias("messaging_cost"),
                   alloc.get(n.key, F.lit(0.0)).alias("fee")).alias(f"n_{i}")
          for i, n in enumerate(CATALOGUE)],
    )
    # Running totals per node before exploding: one window by tenant, one row per day.
    w = running(["tenant_key"], ["dt"])
    wide = wide.select(
        *carried, F.col("daily_fee"),
        *[F.struct(F.col(f"n_{i}.*"), F.sum(f"n_{i}.fee").over(w).alias("fee_to_date"),
                   F.count(F.when(F.col(f"n_{i}.fee") > 0, 1)).over(w).alias("paid_days_to_date")).alias(f"n_{i}")
          for i in range(len(CATALOGUE))],
    )
    nodes = F.explode(F.array(*[F.col(f"n_{i}") for i in range(len(CATALOGUE))])).alias("node")
    return wide.select(*carried, "daily_fee", nodes).select(*carried, "daily_fee", "node.*")


def module_economics_daily(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT,
                           since: dt.date = REPORT_START) -> DataFrame:
    """Per tenant, ledger day since ``since`` and catalogue node: activation, usage, money and fee."""
    t = Tables(spark, base_dir, config)
    led = build_ledger(t).filter(F.col("dt") >= F.lit(since)).select(
        "tenant_key", "dt", "status", "account_manager", "daily_fee")
    # The day-keyed joins share one partitioning; the tenant-keyed join comes last so
    # its partitioning (when not broadcast) also serves the running-total window.
    days = led
    for facts in (usage_facts, purchase_facts, messaging_cost_facts):
        days = join_days(days, facts(t, since), "left")
    return allocate_module_fees(days.join(static_activation(t), "tenant_key", "left"))
