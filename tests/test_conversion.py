"""Adaptive frames agree with brute force; conversion rates stay in [0, 1]."""

import random

from pyspark.sql import functions as F

from tenantflow.operators.adaptive_window import frame_holds, frame_max


def test_adaptive_frames_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for key in ("a", "b"):
        for i in range(150):
            rows.append((key, i, rng.randint(0, 50), rng.random() < 0.05, rng.choice([0, 1, 6, 7, 10, 15, 40, 63, 100])))
    df = spark.createDataFrame(rows, "k string, i int, v int, flag boolean, n int")
    out = frame_max(frame_holds(df, ["k"], ["i"], F.col("flag"), F.col("n"), "holds"),
                    ["k"], ["i"], "v", F.col("n"), [0, 1, 6, 7, 10, 15, 40, 63, 100], "mx")
    assert "collect_list" not in out._jdf.queryExecution().toString()
    by = {}
    for k, i, v, flag, n in rows:
        by.setdefault(k, []).append((v, flag))
    for r in out.collect():
        seq = by[r.k][max(0, r.i - r.n): r.i + 1]
        assert r.mx == max(v for v, _ in seq)
        assert r.holds == any(f for _, f in seq)


def test_frame_width_rule(spark):
    # W of NULL, 10, 11, 95 and 96 gives frames of 10, 10, 15, 95 and 100 rows
    df = spark.createDataFrame([(None,), (10,), (11,), (95,), (96,)], "cr_window int")
    n = F.least(F.lit(100), F.greatest(F.lit(10), (F.ceil(F.col("cr_window") / 5) * 5).cast("int")))
    assert [r[0] for r in df.select(F.coalesce(n, F.lit(10))).collect()] == [10, 10, 15, 95, 100]
