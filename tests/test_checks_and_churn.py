"""Source checks against SQL, and churn risk against the outcomes."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tenantflow.config import ReportConfig
from tenantflow.plans import churn
from tenantflow.plans.source_checks import REFERENCES, check_sources
from tests.conftest import data_dir


def expected(folder, ref):
    table = lambda name: f"read_parquet('{folder}/{name}.parquet')"
    columns = duckdb.sql(f"DESCRIBE SELECT * FROM {table(ref.table)}").fetchall()
    rest = "* EXCLUDE (loaded_at)" if "loaded_at" in {c[0] for c in columns} else "*"
    inside = f"r.{ref.column} IN (SELECT {ref.key} FROM {table(ref.target)} WHERE {ref.key} IS NOT NULL)"
    own = f"EXISTS (SELECT 1 FROM {table(ref.target)} t WHERE t.{ref.key} = r.{ref.column} AND t.tenant_key = r.tenant_key)" if ref.own else inside
    return duckdb.sql(f"""
        WITH r AS (SELECT DISTINCT {rest} FROM {table(ref.table)})
        SELECT '{ref.table}', '{ref.column}', count(*), (SELECT count(*) FROM {table(ref.table)}) - count(*), count({ref.column}),
               count(*) FILTER ({ref.column} IS NOT NULL AND NOT ({inside})), count(*) FILTER ({inside} AND NOT ({own})) FROM r""").fetchall()[0]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_source_checks_match_sql(spark, scratch_dir, tables):
    folder = data_dir(tables)
    if not os.path.isdir(folder):
        pytest.skip("these tables are not next to the samples")
    got = {r[:2]: tuple(r) for r in map(tuple, check_sources(spark, folder, out_dir=scratch_dir).collect())}
    for ref in REFERENCES:
        want = expected(folder, ref)
        assert got[ref.table, ref.column] == want
        set_aside = os.path.join(scratch_dir, "quarantine", f"{ref.table}.{ref.column}")
        assert (spark.read.parquet(set_aside).count() if os.path.isdir(set_aside) else 0) == want[5] + want[6]


def test_risk_is_as_good_as_the_share_known_afterwards(spark):
    rows = churn.tenant_churn_risk(spark, data_dir("sf0.1"))
    assert rows.where("risk is null or risk < 0 or risk > 1").count() == 0
    known = rows.where("lost is not null and dt >= '2023-01-01'")
    share = known.agg(F.avg(F.col("lost").cast("int"))).first()[0]
    error, plain = known.agg(F.avg(F.pow(F.col("risk") - F.col("lost").cast("int"), 2)), F.avg(F.pow(F.lit(share) - F.col("lost").cast("int"), 2))).first()
    assert 0 < share < 1 and error <= 1.05 * plain


def test_later_rows_do_not_change_a_risk(spark, sf001):
    early = churn.tenant_churn_risk(spark, sf001, ReportConfig(as_of=dt.date(2024, 3, 2)))
    both = early.withColumnRenamed("risk", "then").join(churn.tenant_churn_risk(spark, sf001), ["tenant_key", "dt"], "left")
    assert both.count() > 0 and both.where("risk is null or abs(risk - then) > 1e-12").count() == 0
