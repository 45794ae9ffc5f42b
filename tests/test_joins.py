"""The NULL-safe lookup join keeps every fact row once, under both join strategies."""

import pytest

from tenantflow.operators.joins import left_lookup


@pytest.mark.parametrize("broadcast_limit", ["10485760", "-1"])
def test_left_lookup_keeps_every_fact_row(spark, broadcast_limit):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    try:
        # Made-up rows: NULL keys, a key with no dimension row, a key used twice.
        fact = spark.createDataFrame([(1, 10, [1]), (2, None, []), (3, 10, None), (4, 99, [2]), (5, None, None)],
                                     "id long, k long, tags array<long>")
        dim = spark.createDataFrame([(10, "a"), (11, "b")], "k long, v string")
        got = sorted((r.id, r.k, r.v) for r in left_lookup(fact, dim, "k").collect())
        assert got == [(1, 10, "a"), (2, None, None), (3, 10, "a"), (4, 99, None), (5, None, None)]
        other = dim.withColumnRenamed("k", "code")
        assert sorted(r.v or "-" for r in left_lookup(fact, other, "k", "code").collect()) == ["-", "-", "-", "a", "a"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
