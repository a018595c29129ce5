"""Column helpers and operators on small rows built here, odd values included."""

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from ovenflow.functions.money import count_percent, mean_amount, percent_of, ratio_amount
from ovenflow.functions.sentiment import with_sentiment
from ovenflow.functions.text import standardize_country, trim_spaces
from ovenflow.operators.ranking import dense_rank_desc


def test_country_rule(spark):
    raw = ["US", " u.s. ", "United States", "usa", "USA ", "U.S.A.", "UK", "the netherlands", " japan", None, "", "\tUS"]
    df = spark.createDataFrame([(r,) for r in raw], "c string")
    got = [r.s for r in df.select(standardize_country("c").alias("s")).collect()]
    assert got == ["USA", "USA", "USA", "USA", "USA", "U.s.a.", "Uk", "The Netherlands", "Japan", None, "", "\tus"]


def test_trim_removes_spaces_only(spark):
    df = spark.createDataFrame([(" a ",), ("\ta\t",), (" a",), (None,)], "s string")
    assert [r.t for r in df.select(trim_spaces("s").alias("t")).collect()] == ["a", "\ta\t", " a", None]


def test_sentiment_labels(spark):
    # Made-up review texts for the test.
    cases = {
        " Great bread ": "positive",
        "Not good": "negative",
        "Fresh buns, slow service": "mixed",
        "Opens at nine": "neutral",
        "12345": None,
        "!!!": None,
        "\t": None,
        "😞": None,
        "The buns were not fresh at all.": "negative",
        "Service un peu lent.": "negative",
        "Pão muito fresco e saboroso.": "positive",
        "店員さんが親切でした.": "positive",
        "Das Brot war leider trocken.": "negative",
    }
    df = spark.createDataFrame([(k,) for k in cases], "review string")
    got = {r.review: r.sentiment for r in with_sentiment(df, "review").collect()}
    assert got == cases


def _half_up(x: Decimal, places: str) -> Decimal:
    return x.quantize(Decimal(places), ROUND_HALF_UP)


def test_money_rounding_is_exact(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(2000):
        n = rng.randint(1, 60)
        total = Decimal(rng.randint(0, 10**9)) / 100
        whole = total + Decimal(rng.randint(0, 10**7)) / 100
        rows.append((total, n, whole))
    rows += [(Decimal("0.05"), 2, Decimal("0.10")), (Decimal("0.00"), 1, Decimal("0.00"))]
    df = spark.createDataFrame(rows, "t decimal(20,2), n bigint, w decimal(20,2)")
    out = df.select(
        "t", "n", "w",
        mean_amount(F.col("t"), F.col("n")).alias("m"),
        ratio_amount(F.col("t"), F.col("n")).alias("r"),
        percent_of(F.col("t"), F.col("w")).alias("p"),
        count_percent(F.col("n"), F.lit(7)).alias("c"),
    ).collect()
    for r in out:
        assert r.m == _half_up(_half_up(r.t / r.n, "0.000001"), "0.01")
        assert r.r == _half_up(r.t / r.n, "0.01")
        assert r.p == (_half_up(100 * r.t / r.w, "0.01") if r.w > 0 else None)
        assert r.c == _half_up(Decimal(100 * r.n) / 7, "0.01")


def test_distributed_dense_rank_equals_window_rank(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, *range(40)])) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, v long").repartition(7)
    ours = {r.id: r.rk for r in dense_rank_desc(df, "v", "rk").collect()}
    window = {
        r.id: r.rk
        for r in df.withColumn("rk", F.dense_rank().over(Window.orderBy(F.col("v").desc_nulls_last()))).collect()
    }
    assert ours == window
