"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "tenants", "tenant_status_log", "tenant_settings_log", "tenant_price_log", "charges", "deposits",
    "members", "promo_codes", "purchases", "mailings", "mailing_sends", "operator_audit",
    "gift_card_uses", "tenant_tariffs",
]


class Result:
    """Rows and column names of a DuckDB statement, values as exact Python objects."""

    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows

    def toPandas(self) -> pd.DataFrame:
        return pd.DataFrame(self.rows, columns=self.columns)


def run_reference_sql(sql: str, base_dir: str) -> "Result":
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return Result(cols, cur.fetchall())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(records, date_cols: set[int]) -> list[tuple]:
    out = []
    for rec in records:
        vals = [_norm(v) for v in rec]
        for i in date_cols:
            if vals[i] is not None:
                vals[i] = str(vals[i])[:10]
        out.append(tuple(vals))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(spark_df, expected: "Result", max_report: int = 5) -> None:
    assert list(spark_df.columns) == list(expected.columns), (list(spark_df.columns), list(expected.columns))
    date_cols = {i for i, f in enumerate(spark_df.schema.fields) if f.dataType.typeName() == "date"}
    g = _rows([tuple(r) for r in spark_df.collect()], date_cols)
    e = _rows(expected.rows, date_cols)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    bad = [(x, y) for x, y in zip(g, e) if not all(_close(a, b) for a, b in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:max_report]}"
