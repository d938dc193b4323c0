import random

import numpy as np
from pyspark.sql import functions as F

from churnwise.functions.numeric import exact_sum, r
from churnwise.functions.ranking import number_rows


def test_round_half_even_on_scaled_value(spark):
    rng = random.Random(7)
    values = [rng.uniform(0, 100) * rng.choice([25, 30, 44.99, 54.99]) / 100 for _ in range(2000)]
    values += [17.545, 0.125, 2.675, 70.18 / 100 * 25]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [row[0] for row in df.select(r("x", 2)).collect()]
    assert got == [float(np.round(v, 2)) for v in values]


def test_exact_sum_ignores_partitioning(spark):
    vals = [(0.1 * i + 0.07,) for i in range(1000)]
    a = spark.createDataFrame(vals, "x double").repartition(7).agg(exact_sum("x", 2)).first()[0]
    b = spark.createDataFrame(vals, "x double").repartition(1).agg(exact_sum("x", 2)).first()[0]
    assert a == b


def test_number_rows_matches_row_number_with_a_hot_group(spark):
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        g = "hot" if i % 3 else f"g{rng.randint(0, 20)}"  # a third of rows in other groups, the rest in one
        rows.append((g, rng.randint(0, 50) * 1.0, f"m{i:05d}"))
    df = spark.createDataFrame(rows, "g string, v double, k string").repartition(5)
    got = number_rows(df, [F.col("v").desc(), F.col("k")], ["g"], name="rk", num_partitions=6).collect()
    pdf = {(x.g, x.k): x.rk for x in got}
    by_group = {}
    for g, v, k in rows:
        by_group.setdefault(g, []).append((-v, k))
    for g, items in by_group.items():
        for pos, (_, k) in enumerate(sorted(items), start=1):
            assert pdf[(g, k)] == pos


def test_number_rows_without_groups(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(500)], "a int, b int")
    got = number_rows(df, [F.col("a"), F.col("b")], (), name="n", dtype="bigint").orderBy("n").collect()
    expect = sorted((a, b) for a, b in [(i % 7, i) for i in range(500)])
    assert [(x.a, x.b) for x in got] == expect
    assert [x.n for x in got] == list(range(1, 501))


def test_numbered_rows_stay_where_they_are(spark):
    rows = spark.range(100).selectExpr("id % 3 AS club")
    numbered = number_rows(rows, ["club"], ["club"])
    assert "BuildLeft" not in numbered._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, numbered.collect())) == sorted((i % 3, i // 3 + 1) for i in range(100))
