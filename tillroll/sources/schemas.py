"""Schema definitions for the input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TRANSACTIONS = "shop_transactions"
CUSTOMERS = "shop_customers"
PRODUCTS = "shop_products"
REVIEWS = "shop_reviews"
CSV_LINES = "outlet_csv_lines"
LEXICON = "sentiment_lexicon"
SEASON_RULES = "season_rules"

SHOP_TABLES = (CUSTOMERS, PRODUCTS, TRANSACTIONS, REVIEWS)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
AMOUNT = DecimalType(18, 2)


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


SCHEMAS = {
    TRANSACTIONS: columns(
        transaction_id=ID,
        customer_id=ID,
        product_id=ID,
        txn_date=TEXT,
        txn_time=TEXT,
        quantity=INT,
        total_amount_paid=AMOUNT,
        discount_applied=TEXT,
        loaded_at=TimestampNTZType(),
    ),
    CUSTOMERS: columns(customer_id=ID, age=INT, gender=TEXT, city=TEXT, persona=TEXT),
    PRODUCTS: columns(product_id=ID, category=TEXT, style_tag=TEXT, base_price=AMOUNT),
    REVIEWS: columns(
        review_id=ID, transaction_id=ID, product_id=ID, rating=INT, review_text=TEXT
    ),
    CSV_LINES: columns(line_id=ID, folder=TEXT, file_name=TEXT, line_text=TEXT),
    LEXICON: columns(word=TEXT, kind=TEXT, weight=DecimalType(4, 2)),
    SEASON_RULES: columns(
        rule_id=ID,
        category=TEXT,
        style_tag=TEXT,
        city=TEXT,
        first_month=INT,
        last_month=INT,
        keep_rate=DecimalType(3, 2),
    ),
}
