"""Checks of the source tables before a nightly build: repeated rows, and references that lead nowhere.

Each table is reduced to one row per referenced value and tenant before it meets the table it refers to, so a
value that very many rows share is looked up once.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantflow.config import DEFAULT, ReportConfig
from tenantflow.sinks import output_root, write_replace
from tenantflow.sources import Tables
from tenantflow.sources.tables import SCHEMAS


@dataclass(frozen=True)
class Reference:
    table: str
    column: str
    target: str
    key: str
    own: bool = True  # whether the target has to belong to the same tenant


REFERENCES = [
    *[Reference(name, "tenant_key", "tenants", "tenant_key", own=False) for name in SCHEMAS if name != "tenants"],
    *[Reference(name, "member_id", "members", "member_id") for name in ("purchases", "mailing_sends")],
    *[Reference(name, "mailing_id", "mailings", "mailing_id") for name in ("purchases", "mailing_sends", "charges")],
    *[Reference(name, "promo_code_id", "promo_codes", "promo_code_id") for name in ("purchases", "mailings")],
    Reference("gift_card_uses", "gift_card_id", "gift_cards", "gift_card_id"),
    Reference("gift_card_uses", "purchase_id", "purchases", "purchase_id"),
    Reference("tenant_tariffs", "tariff_id", "tariff_components", "tariff_id", own=False),
]


def _counted(t: Tables, name: str) -> DataFrame:
    """Different rows of a table, arrival time aside, and how often each is there."""
    def build() -> DataFrame:
        columns = [c for c in SCHEMAS[name].fieldNames() if c != "loaded_at"]
        return t.raw(name).groupBy(*columns).agg(F.count("*").alias("_times"))
    return t.memo(f"counted:{name}", build)


def referenced(t: Tables, ref: Reference) -> DataFrame:
    """``value``, ``tenant``, the number of rows with both, and whether the target is there at all and for that tenant."""
    values = _counted(t, ref.table).where(F.col(ref.column).isNotNull()).groupBy(F.col(ref.column).alias("value"), F.col("tenant_key").alias("tenant")).agg(F.count("*").alias("n"))
    target = t.raw(ref.target).select(F.col(ref.key).alias("value"), (F.col("tenant_key") if ref.own else F.lit(None)).alias("holder")).where("value is not null").distinct()
    same = F.col("holder").eqNullSafe(F.col("tenant")) if ref.own else F.lit(True)
    found = values.join(target.withColumn("held", F.lit(True)), "value", "left").groupBy("value", "tenant", "n").agg(
        F.coalesce(F.max("held"), F.lit(False)).alias("held"), F.max(F.coalesce(F.col("held") & same, F.lit(False))).alias("fits"))
    return found


def check_reference(t: Tables, ref: Reference) -> DataFrame:
    total = _counted(t, ref.table).agg(F.count("*").alias("rows"), F.coalesce(F.sum(F.col("_times") - 1), F.lit(0)).alias("copies"))
    n = lambda cond: F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0))
    found = referenced(t, ref).agg(n(F.lit(True)).alias("filled"), n(~F.col("held")).alias("missing"), n(F.col("held") & ~F.col("fits")).alias("foreign"))
    one = lambda df: df.withColumn("_one", F.lit(1))  # both sides have a single row
    return one(total).join(one(found), "_one").select(F.lit(ref.table).alias("table_name"), F.lit(ref.column).alias("column_name"), "rows", "copies", "filled", "missing", "foreign")


def check_sources(spark: SparkSession, base_dir: str, config: ReportConfig = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """One row per reference with its faults. Faulty rows are set aside in ``<out>/quarantine/<table>.<column>``."""
    t = Tables(spark, base_dir, config)
    out = out_dir or os.path.join(output_root(spark), f"source-checks-{uuid.uuid4().hex}")
    report = write_replace(reduce(DataFrame.unionByName, [check_reference(t, r) for r in REFERENCES]), os.path.join(out, "report"))
    faulty = {(r.table_name, r.column_name) for r in report.where("missing + foreign > 0").collect()}  # a row per reference
    for ref in REFERENCES:
        if (ref.table, ref.column) in faulty:
            bad = referenced(t, ref).where("not fits").select(F.col("value").alias("_value"), F.col("tenant").alias("_tenant"))
            rows = _counted(t, ref.table).drop("_times")
            broken = rows.join(bad, (rows[ref.column] == F.col("_value")) & rows["tenant_key"].eqNullSafe(F.col("_tenant")), "left_semi")
            write_replace(broken, os.path.join(out, "quarantine", f"{ref.table}.{ref.column}"))
    return report
