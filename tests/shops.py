"""Small shop datasets for tests. All customers, reviews and malformed values are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from tillroll.sources.schemas import SCHEMAS

LOADED_AT = datetime(2025, 3, 1)


def line(
    transaction_id: int,
    customer_id: int | None = 1,
    product_id: int | None = 1,
    day: str | None = "2025-01-30",
    quantity: int | None = 1,
    paid: str = "10.00",
    discount: str | None = "0%",
    loaded_at: datetime = LOADED_AT,
) -> tuple:
    """Build a row of the transactions table."""
    ids = transaction_id, customer_id, product_id
    return (*ids, day, "12:00:00", quantity, Decimal(paid), discount, loaded_at)


# Customer 4 has no orders, customer 99 is not in shop_customers, and products 1 and 3 share a label.
SAMPLE_SHOP = {
    "shop_customers": [
        (1, 22, "Female", "Miami", "Bargain_Hunter"),
        (2, 45, "Male", "Delhi", "Premium_Loyalist"),
        (3, 69, "Other", "Miami", "Practical_Buyer"),
        (4, 18, "Male", "Boston", "Trend_Setter"),
    ],
    "shop_products": [
        (1, "Jacket", "Casual", Decimal("100.00")),
        (2, "Dress", "Formal", Decimal("50.00")),
        (3, "Jacket", "Casual", Decimal("200.00")),
        (4, "Jeans", "Sport", Decimal("40.00")),
    ],
    "shop_transactions": [
        line(1, 1, 1, "2025-01-30", 2, "75.00", "25%"),
        line(2, 1, 2, "2025-01-30", 1, "42.50", "15%"),
        line(3, 1, 3, "2025-02-02", 1, "120.00", "40%"),
        line(4, 2, 1, "2025-01-31", 1, "100.00"),
        line(5, 2, 2, "2025-02-02", 3, "50.00"),
        line(6, 2, 4, "2025-02-02", 1, "40.00"),
        line(7, 3, 4, "2025-01-31", 2, "36.00", "10%"),
        line(8, 99, 4, "2025-02-04", 1, "40.00"),
    ],
    "shop_reviews": [
        (1, 1, 1, 1, "Bad zip, bad zip."),
        (2, 4, 1, 2, "Not good."),
        (3, 5, 2, 5, "Very good!"),
        (4, 7, 4, 3, "Arrived"),
    ],
    "sentiment_lexicon": [
        ("good", "polar", Decimal("0.60")),
        ("bad", "polar", Decimal("-0.70")),
        ("very", "intensifier", Decimal("1.50")),
        ("not", "negator", None),
    ],
}


def write_rows(path: Path, table: str, rows: Sequence[Sequence]) -> None:
    """Write rows to a Parquet file using the named table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(SCHEMAS[table].names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[table])), path)


def write_shop(folder: Path, **tables: Sequence[Sequence]) -> str:
    """Write every table to ``folder`` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)
