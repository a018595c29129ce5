"""Declared schemas of the five raw source tables.

Streaming file sources need a schema up front, and declaring it for batch reads too
keeps both paths identical and skips schema inference on large inputs.
"""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SALES_TRANSACTIONS = _schema(
    ("transactionID", LongType()),
    ("customerID", LongType()),
    ("franchiseID", LongType()),
    ("dateTime", TimestampType()),
    ("product", StringType()),
    ("quantity", LongType()),
    ("unitPrice", DoubleType()),
    ("totalPrice", DoubleType()),
    ("paymentMethod", StringType()),
    ("cardNumber", StringType()),
)

SALES_FRANCHISES = _schema(
    ("franchiseID", LongType()),
    ("supplierID", LongType()),
    ("name", StringType()),
    ("city", StringType()),
    ("district", StringType()),
    ("zipcode", StringType()),
    ("country", StringType()),
    ("size", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
)

SALES_CUSTOMERS = _schema(
    ("customerID", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("email_address", StringType()),
    ("phone_number", StringType()),
    ("address", StringType()),
    ("city", StringType()),
    ("state", StringType()),
    ("country", StringType()),
    ("continent", StringType()),
    ("postal_zip_code", LongType()),
    ("gender", StringType()),
)

MEDIA_CUSTOMER_REVIEWS = _schema(
    ("new_id", LongType()),
    ("franchiseID", LongType()),
    ("review", StringType()),
    ("review_date", TimestampType()),
)

SALES_SUPPLIERS = _schema(
    ("supplierID", LongType()),
    ("name", StringType()),
    ("ingredient", StringType()),
    ("continent", StringType()),
    ("city", StringType()),
    ("district", StringType()),
    ("size", StringType()),
    ("longitude", DoubleType()),
    ("latitude", DoubleType()),
    ("approved", StringType()),
)

SOURCE_SCHEMAS: dict[str, StructType] = {
    "sales_transactions": SALES_TRANSACTIONS,
    "sales_franchises": SALES_FRANCHISES,
    "sales_customers": SALES_CUSTOMERS,
    "media_customer_reviews": MEDIA_CUSTOMER_REVIEWS,
    "sales_suppliers": SALES_SUPPLIERS,
}
