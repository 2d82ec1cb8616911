from decimal import Decimal

from pyspark.sql import functions as F

from storelens.functions.buckets import NULL_FIRST, NULL_LAST, delivery_bucket, delivery_bucket_sort
from storelens.functions.numeric import blank_add, blank_sub, growth, ratio, round_ratio, truncated_quotient
from storelens.functions.text import sentence_case


def test_sentence_case(spark):
    df = spark.createDataFrame([(" fEMALE ",), ("prefer NOT to say",), ("",), (None,), ("élan",)], "g string")
    got = [r[0] for r in df.select(sentence_case("g")).collect()]
    assert got == ["Female", "Prefer not to say", "", None, "Élan"]


def test_delivery_buckets_share_one_edge_list(spark):
    days = [2, 3, 4, 5, 7, 8, 10, 11, None, 0, -1]
    df = spark.createDataFrame([(x,) for x in days], "days int")
    rows = df.select(
        delivery_bucket("days", NULL_FIRST),
        delivery_bucket_sort("days", NULL_FIRST),
        delivery_bucket("days", NULL_LAST),
        delivery_bucket_sort("days", NULL_LAST),
    ).collect()
    assert [r[1] for r in rows] == [1, 2, 2, 3, 3, 4, 4, 5, 1, 1, 1]
    assert [r[3] for r in rows] == [1, 2, 2, 3, 3, 4, 4, 5, 5, 1, 1]
    labels = {1: "0-2 days", 2: "3-4 days", 3: "5-7 days", 4: "8-10 days", 5: "11+ days"}
    assert all(labels[r[1]] == r[0] and labels[r[3]] == r[2] for r in rows)


def test_round_ratio_is_exact_half_away_from_zero(spark):
    rows = [
        (Decimal("1.005"), Decimal("1.00")),  # 1.005 -> 1.01, which rounding a double gets wrong
        (Decimal("-1.005"), Decimal("1.00")),
        (Decimal("1.00"), Decimal("3.00")),
        (Decimal("2.00"), Decimal("3.00")),
        (Decimal("5.00"), Decimal("0.00")),
        (Decimal("5.00"), None),
    ]
    df = spark.createDataFrame(rows, "n decimal(18,3), d decimal(18,2)")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), 2, scale=3)).collect()]
    assert got == [1.01, -1.01, 0.33, 0.67, None, None]
    pct = df.select(round_ratio(F.col("n"), F.col("d"), 1, factor=100, scale=3, as_decimal=True)).collect()
    assert [r[0] for r in pct][:4] == [Decimal("100.5"), Decimal("-100.5"), Decimal("33.3"), Decimal("66.7")]


def test_blank_arithmetic_and_growth(spark):
    df = spark.createDataFrame(
        [(10, None), (None, None), (None, 4), (6, 4), (None, 0)], "a int, b int"
    )
    rows = df.select(
        blank_add(F.col("a"), F.col("b")),
        blank_sub(F.col("a"), F.col("b")),
        growth(F.col("a"), F.col("b")),
        ratio(F.col("a"), F.col("b")),
    ).collect()
    assert [r[0] for r in rows] == [10, None, 4, 10, 0]
    assert [r[1] for r in rows] == [10, None, -4, 2, 0]
    assert [r[2] for r in rows] == [None, None, -1.0, 0.5, None]
    assert [r[3] for r in rows] == [None, None, None, 1.5, None]


def test_truncated_quotient_rounds_toward_zero(spark):
    df = spark.createDataFrame([(3, 2), (-3, 2), (5, 5), (1, 0), (None, 2)], "n long, d long")
    assert [r[0] for r in df.select(truncated_quotient(F.col("n"), F.col("d"))).collect()] == [1, -1, 1, None, None]
