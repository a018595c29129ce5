"""Silver: typed, cleaned and conformed tables.

Each ``project_*`` function gives the projected rows the quality rules see; the silver
table is that projection with the drop rules applied (``conform_*``). The functions
accept batch and streaming DataFrames alike.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ovenflow.functions.calendar import utc_date, weekday_name, year_month
from ovenflow.functions.money import to_money
from ovenflow.functions.learned_sentiment import SentimentModel, fit_sentiment, load_model, people_labels
from ovenflow.functions.sentiment import Lexicon, with_sentiment
from ovenflow.functions.text import standardize_country, trim_spaces
from ovenflow.sources.raw import Sources
from ovenflow.sources.tables import shared_scratch_root
from ovenflow.operators.quality import (
    CUSTOMER_RULES,
    FRANCHISE_RULES,
    REVIEW_RULES,
    TRANSACTION_RULES,
    enforce,
)

# Silver transactions are stored clustered by sale date and franchise; the sale time
# spreads a busy franchise-day over several files.
TRANSACTION_CLUSTER_KEYS = ("transaction_date", "franchise_id")
TRANSACTION_CLUSTER_TIEBREAK = ("transaction_ts",)


def project_customers(bronze: DataFrame) -> DataFrame:
    first = trim_spaces("first_name")
    last = trim_spaces("last_name")
    return bronze.select(
        F.col("customerID").cast("bigint").alias("customer_id"),
        first.alias("first_name"),
        last.alias("last_name"),
        F.concat_ws(" ", first, last).alias("customer_name"),
        F.lower(trim_spaces("email_address")).alias("email_address"),
        trim_spaces("phone_number").alias("phone_number"),
        trim_spaces("city").alias("city"),
        trim_spaces("state").alias("state"),
        standardize_country("country").alias("country"),
        trim_spaces("continent").alias("continent"),
        F.col("postal_zip_code").cast("string").alias("postal_zip_code"),
        trim_spaces("gender").alias("gender"),
        F.col("_ingested_at"),
    )


def conform_customers(bronze: DataFrame) -> DataFrame:
    """Silver customers: one row per bronze row with a key; repeats are kept."""
    return enforce(project_customers(bronze), CUSTOMER_RULES)


def project_franchises(bronze: DataFrame) -> DataFrame:
    return bronze.select(
        F.col("franchiseID").cast("bigint").alias("franchise_id"),
        F.col("supplierID").cast("bigint").alias("supplier_id"),
        trim_spaces("name").alias("franchise_name"),
        trim_spaces("city").alias("city"),
        trim_spaces("district").alias("district"),
        F.col("zipcode").cast("string").alias("zipcode"),
        standardize_country("country").alias("country"),
        trim_spaces("size").alias("franchise_size"),
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        F.col("_ingested_at"),
    )


def conform_franchises(bronze: DataFrame) -> DataFrame:
    """Silver franchises: one row per bronze row with a key; repeats are kept."""
    return enforce(project_franchises(bronze), FRANCHISE_RULES)


def franchise_attributes(franchises: DataFrame) -> DataFrame:
    """The franchise columns copied onto each sale."""
    return franchises.select(
        "franchise_id",
        "franchise_name",
        F.col("city").alias("franchise_city"),
        F.col("country").alias("franchise_country"),
        F.col("latitude").alias("franchise_latitude"),
        F.col("longitude").alias("franchise_longitude"),
    )


def customer_attributes(customers: DataFrame) -> DataFrame:
    """The customer columns copied onto each sale."""
    return customers.select(
        "customer_id",
        "customer_name",
        F.col("country").alias("customer_country"),
        F.col("gender").alias("customer_gender"),
    )


TRANSACTION_COLUMNS = (
    "transaction_id", "customer_id", "franchise_id", "transaction_ts", "transaction_date",
    "transaction_year", "transaction_month", "transaction_day", "transaction_year_month",
    "transaction_day_of_week", "product", "quantity", "unit_price", "total_price",
    "payment_method", "franchise_name", "franchise_city", "franchise_country",
    "franchise_latitude", "franchise_longitude", "customer_name", "customer_country",
    "customer_gender", "_ingested_at",
)


def type_transactions(bronze: DataFrame) -> DataFrame:
    """Typed and cleaned sales without what follows from their date; the card number is left out on purpose."""
    ts_type = bronze.schema["dateTime"].dataType
    sale_date = utc_date(F.col("dateTime"), ts_type)
    return bronze.select(
        F.col("transactionID").cast("bigint").alias("transaction_id"),
        F.col("customerID").cast("bigint").alias("customer_id"),
        F.col("franchiseID").cast("bigint").alias("franchise_id"),
        F.col("dateTime").alias("transaction_ts"),
        sale_date.alias("transaction_date"),
        F.col("product"),
        F.col("quantity"),
        F.col("unitPrice"),
        F.col("totalPrice"),
        F.col("paymentMethod"),
        F.col("_ingested_at"),
    ).select(
        "transaction_id",
        "customer_id",
        "franchise_id",
        "transaction_ts",
        "transaction_date",
        trim_spaces("product").alias("product"),
        F.col("quantity").cast("int").alias("quantity"),
        to_money(F.col("unitPrice")).alias("unit_price"),
        to_money(F.col("totalPrice")).alias("total_price"),
        F.lower(trim_spaces("paymentMethod")).alias("payment_method"),
        "_ingested_at",
    )


def sales_with_customers(bronze: DataFrame, customers: DataFrame) -> DataFrame:
    """Typed sales with their customer's attributes: the part of silver sales that has to be shuffled."""
    return with_customers(type_transactions(bronze), customers)


def with_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Adds the customer attributes to typed sales."""
    return sales.join(customer_attributes(customers), "customer_id", "left")


def completed_sales(sales: DataFrame, franchises: DataFrame) -> DataFrame:
    """Adds the franchise attributes and the calendar columns to :func:`sales_with_customers`."""
    day = F.col("transaction_date")
    return sales.join(franchise_attributes(franchises), "franchise_id", "left").withColumns({
        "transaction_year": F.year(day),
        "transaction_month": F.month(day),
        "transaction_day": F.dayofmonth(day),
        "transaction_year_month": year_month(day),
        "transaction_day_of_week": weekday_name(day),
    }).select(*TRANSACTION_COLUMNS)


def project_transactions(bronze: DataFrame, franchises: DataFrame, customers: DataFrame) -> DataFrame:
    """Typed sales with franchise and customer attributes, before any rule is applied.

    Both joins are left equi-joins on the typed key: a sale pairs with every silver
    row of its key (so a repeated dimension key repeats the sale), and a sale without
    a match keeps NULL attributes. No strategy is forced: adaptive execution
    broadcasts a dimension that turns out small and splits hot keys such as the
    flagship franchise when it shuffles.
    """
    return completed_sales(sales_with_customers(bronze, customers), franchises)


def enrich_transactions(bronze: DataFrame, franchises: DataFrame, customers: DataFrame) -> DataFrame:
    """Silver transactions: projected sales that pass every drop rule."""
    return enforce(project_transactions(bronze, franchises, customers), TRANSACTION_RULES)


REVIEW_COLUMNS = (
    "review_id", "franchise_id", "review", "review_date", "review_year", "review_month",
    "sentiment", "_ingested_at",
)

Scorer = Callable[[pd.Series], pd.Series] | SentimentModel


def learned_classifier(spark: SparkSession, sources: Sources, path: str | None = None) -> SentimentModel | None:
    """The classifier that the sources' labelled reviews teach; None if there are too few.

    It is stored at ``path``, by default a new folder in the shared checkpoint folder, and read
    back: a model fresh from fitting holds on to its session and can't be sent to executors.
    """
    labelled = sources.labelled_reviews(spark)
    model = None if labelled is None else fit_sentiment(people_labels(labelled.where("split = 'train'")))
    if model is None:
        return None
    path = path or f"{shared_scratch_root(spark)}/review-classifier-{uuid.uuid4().hex}"
    model.save(path)
    return load_model(path)


def kept_reviews(bronze: DataFrame) -> DataFrame:
    """Bronze reviews with text left after trimming spaces (tabs and newlines count)."""
    return bronze.where(F.col("review").isNotNull() & (F.length(trim_spaces("review")) > 0))


def label_with_model(df: DataFrame, text_col: str, out_col: str, scorer: Scorer) -> DataFrame:
    """Label ``text_col`` with a user model: a function from a pandas Series of texts
    to a Series of labels. It runs in Arrow batches on the executors.

    If the model has a ``load()`` method, it is called once per task and its result
    labels that task's batches, so weights or files are read once, not per batch.
    """

    @F.pandas_udf(StringType())
    def _score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = scorer.load() if hasattr(scorer, "load") else scorer
        for texts in batches:
            yield pd.Series(model(texts), index=texts.index, dtype="object")

    return df.withColumn(out_col, _score(F.col(text_col)))


def project_reviews(
    bronze: DataFrame, scorer: Scorer | None = None, lexicon: Lexicon = Lexicon()
) -> DataFrame:
    """Scored reviews. The label is taken from the untrimmed text.

    Without a ``scorer`` the word lists of ``lexicon`` decide.
    """
    ts_type = bronze.schema["review_date"].dataType
    kept = kept_reviews(bronze).select(
        F.col("new_id").cast("bigint").alias("review_id"),
        F.col("franchiseID").cast("bigint").alias("franchise_id"),
        F.col("review").alias("_raw_review"),
        trim_spaces("review").alias("review"),
        utc_date(F.col("review_date"), ts_type).alias("review_date"),
        "_ingested_at",
    )
    if scorer is None:
        scored = with_sentiment(kept, "_raw_review", "sentiment", lexicon)
    elif isinstance(scorer, SentimentModel):
        scored = scorer.label(kept, "_raw_review", "sentiment")
    else:
        scored = label_with_model(kept, "_raw_review", "sentiment", scorer)
    return scored.select(
        "review_id",
        "franchise_id",
        "review",
        "review_date",
        F.year("review_date").alias("review_year"),
        F.month("review_date").alias("review_month"),
        "sentiment",
        "_ingested_at",
    )


def score_reviews(bronze: DataFrame, scorer: Scorer | None = None, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Silver scored reviews; its rules only warn, so every kept review stays."""
    return enforce(project_reviews(bronze, scorer, lexicon), REVIEW_RULES)
