"""What is shuffled with the sales on their way to silver."""

from pyspark.sql import functions as F

from ovenflow.plans import silver
from ovenflow.session import RECOMMENDED_CONF
from ovenflow.streaming.refresh import bronze_schema
from ovenflow.streaming.writer import side_by_side


def test_sales_meet_their_customers_before_they_grow(spark):
    """Calendar columns and franchise attributes are not shuffled with the sales."""
    empty = {name: spark.createDataFrame([], bronze_schema(name)) for name in ("transactions", "customers")}
    shuffled = silver.sales_with_customers(empty["transactions"], silver.conform_customers(empty["customers"]))
    assert not [c for c in shuffled.columns if c.startswith(("transaction_year", "transaction_month", "transaction_day", "franchise_")) and c != "franchise_id"]


def test_recommended_sessions_compress_what_they_shuffle_well():
    assert RECOMMENDED_CONF["spark.io.compression.codec"] == "zstd"


def _shuffled_bytes(df) -> int:
    """What the shuffles of a finished plan wrote."""
    df.write.format("noop").mode("overwrite").save()
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().finalPhysicalPlan()
    found, todo = 0, [plan]
    while todo:
        node = todo.pop()
        if node.getClass().getSimpleName() == "ShuffleQueryStageExec":
            node = node.plan()
            found += node.metrics().apply("shuffleBytesWritten").value()
        todo += [node.children().apply(i) for i in range(node.children().size())]
    return found


def test_alike_sales_are_shuffled_side_by_side(spark):
    """A join above leaves them so, and they take less space than in order of arrival."""
    # Made-up sales of a few products to many customers.
    sales = spark.range(0, 60_000, 1, 2).select(
        (F.col("id") * 7919 % 60_000).alias("customer_id"), F.concat(F.lit("a tart with fruit no. "), F.hash("id") % 8).alias("product"), (F.hash("product") % 5).alias("quantity")
    )
    customers = spark.range(60_000).select(F.col("id").alias("customer_id"), F.lit("F").alias("gender")).hint("merge")
    before = sales.join(customers, "customer_id", "left")
    after = side_by_side(sales, ("product", "quantity")).join(customers, "customer_id", "left")
    assert _shuffled_bytes(after) < 0.9 * _shuffled_bytes(before)
    assert after.exceptAll(before).isEmpty() and before.exceptAll(after).isEmpty()
