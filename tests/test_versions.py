"""Changes between ledger versions."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from tenantflow.config import ReportConfig
from tenantflow.plans import versions
from tenantflow.plans.ledger import LEDGER_COLUMNS, ledger_rows
from tenantflow.sources import Tables


def rows(df):
    return sorted(map(repr, df.select(*LEDGER_COLUMNS).collect()))


def test_changes_turn_the_old_version_into_the_new_one(spark, sf001, scratch_dir):
    days = {"old": dt.date(2024, 11, 15), "new": dt.date(2024, 12, 1)}
    published = {name: versions.publish_version(spark, sf001, day, f"{scratch_dir}/{name}") for name, day in days.items()}
    changes = versions.version_changes(spark, f"{scratch_dir}/old", f"{scratch_dir}/new")
    old, new = ({(r.tenant_key, r.dt): r for r in df.select(*LEDGER_COLUMNS).collect()} for df in published.values())
    got = {(r.tenant_key, r.dt): r for r in changes.collect()}
    assert got.keys() == {k for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
    assert {r.change for r in got.values()} == {"added", "changed"}
    assert all(r.old_balance == (old[k].balance if k in old else None) and r.balance == new[k].balance for k, r in got.items())
    assert rows(versions.apply_changes(published["old"], changes)) == rows(published["new"])
    assert versions.version_changes(spark, f"{scratch_dir}/new", f"{scratch_dir}/new").count() == 0


def test_only_differing_ranges_are_read(spark, sf0001, scratch_dir):
    ledger = ledger_rows(Tables(spark, sf0001, ReportConfig(as_of=dt.date(2021, 9, 1)))).persist()
    one = ledger.where("dt = '2021-07-09'").orderBy("tenant_key").first()
    hit = (F.col("tenant_key") == one.tenant_key) & (F.col("dt") == one.dt)
    # A name moves to the next column; nothing else differs.
    for folder, names in {"a": {"account_manager": "x", "sales_manager": None}, "b": {"account_manager": None, "sales_manager": "x"}}.items():
        edited = {c: F.when(hit, F.lit(v)).otherwise(F.col(c)) for c, v in names.items()}
        versions.write_version(ledger.withColumns(edited), f"{scratch_dir}/{folder}")
    found = versions.differing_ranges(spark, f"{scratch_dir}/a", f"{scratch_dir}/b")
    assert [(m, len(r)) for m, r in found.items()] == [(dt.date(2021, 7, 1), 1)]
    for path in glob.glob(f"{scratch_dir}/?/rows/month=*/*.parquet"):
        if "month=2021-07-01" not in path:
            os.remove(f"{os.path.dirname(path)}/.{os.path.basename(path)}.crc")
            with open(path, "wb") as f:  # deliberately broken: reading it would fail
                f.write(b"no table")
    [row] = versions.version_changes(spark, f"{scratch_dir}/a", f"{scratch_dir}/b").collect()
    assert (row.tenant_key, row.dt, row.change, row.account_manager, row.sales_manager) == (one.tenant_key, one.dt, "changed", None, "x")
