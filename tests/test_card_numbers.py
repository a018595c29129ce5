"""Card numbers that reached a table are counted by row."""

from ovenflow.plans import audits


def test_a_row_with_two_card_numbers_counts_once(spark):
    # Made-up card numbers.
    sales = spark.createDataFrame([("1111222233334444",), ("5555666677778888",), (None,)], "cardNumber string")
    shops = spark.createDataFrame([("1111222233334444", "5555666677778888"), ("1111222233334444", None), ("Sixteen letters.", "x")], "city string, name string")
    tables = {("silver", "franchises"): shops, ("gold", "sales_by_product"): shops.where("name = 'x'"), ("bronze", "transactions"): sales}
    found = {r.table_name: r.card_values for r in audits.card_number_exclusion(tables, sales).collect()}
    assert found == {"franchises": 2, "sales_by_product": 0}
