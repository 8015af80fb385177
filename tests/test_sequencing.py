"""Two-level running totals equal the one-level window on skewed keys."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tradeledger.operators.sequencing import (
    document_number, in_ranges, number_rows, party_code, running_last, running_sum, seq_ranges)


def _frame(spark, n=3000, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = 1 if rng.random() < 0.4 else rng.randint(2, 30)   # one hot key
        value = rng.choice([None, rng.randint(-50, 50)]) if rng.random() < 0.1 else rng.randint(-50, 50)
        rows.append((key, rng.randint(0, 10_000_000), i, value))
    return spark.createDataFrame(rows, "k long, seq long, id long, v long")


def test_running_sum_matches_window(spark):
    df = _frame(spark)
    w = Window.partitionBy("k").orderBy("seq", "id").rowsBetween(Window.unboundedPreceding, 0)
    expected = {r["id"]: r["s"] for r in df.withColumn("s", F.coalesce(F.sum("v").over(w), F.lit(0))).collect()}
    for rows in (30, 700, 5000):
        ranges = seq_ranges(df, rows=rows)
        got = {r["id"]: r["s"] for r in running_sum(df.union(df), ["k"], ["seq", "id"], "v", "s", ranges=ranges,
                                                    copies_of="id").collect()}
        assert got == expected


def test_one_far_off_number_leaves_the_rest_spread(spark):
    df = spark.range(1000).selectExpr("id + 170000000000000000 AS seq").union(spark.sql("SELECT 9000000000000000000L"))
    sizes = [r["count"] for r in in_ranges(df, seq_ranges(df, rows=100)).groupBy("_bucket").count().collect()]
    assert len(sizes) >= 9 and max(sizes) <= 200


def test_running_last_matches_window(spark):
    df = _frame(spark)
    w = Window.partitionBy("k").orderBy("seq", "id").rowsBetween(Window.unboundedPreceding, -1)
    expected = {r["id"]: r["l"] for r in df.withColumn("l", F.last("v", ignorenulls=True).over(w)).collect()}
    got = {r["id"]: r["l"] for r in running_last(df, ["k"], ["seq", "id"], "v", "l", ranges=seq_ranges(df, rows=200),
                                                 inclusive=False).collect()}
    assert got == expected


def test_numbering_is_gap_free_and_padded(spark):
    df = spark.createDataFrame([(s, s) for s in (5, 1, 9, 3)], "seq long, request_id long")
    got = {r["request_id"]: r["n"] for r in number_rows(df, ["seq", "request_id"], "n", start=9997).collect()}
    assert got == {1: 9998, 3: 9999, 5: 10000, 9: 10001}
    row = spark.range(1).select(document_number("SAL", F.lit(2024), F.lit(10000)).alias("a"),
                                document_number("PUR", F.lit(2024), F.lit(7)).alias("b"),
                                party_code("BUY", F.lit(12)).alias("c")).first()
    assert (row["a"], row["b"], row["c"]) == ("SAL-2024-10000", "PUR-2024-0007", "BUY-0012")
