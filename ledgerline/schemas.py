"""Table schemas and constants of the ledger warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns a statement file's header must name (after trimming and lower-casing).
REQUIRED_COLUMNS = ("amount", "category", "date", "description", "type")

# The two transaction types a clean line may carry.
VALID_TYPES = ("credit", "debit")

# Category assigned to a line whose category is missing or empty.
UNKNOWN_CATEGORY = "Unknown"

# Default category master: Income is income; every other known name is an
# expense.  Names outside the master are classified as expenses too.
DEFAULT_CATEGORY_MASTER = (
    ("Income", "income"),
    ("Rent", "expense"),
    ("Groceries", "expense"),
    ("Food", "expense"),
    ("Transport", "expense"),
    ("Utilities", "expense"),
    ("Shopping", "expense"),
    ("Health", "expense"),
    ("Entertainment", "expense"),
    ("Other", "expense"),
)

RAW_LEDGER = T.StructType(
    [
        T.StructField("src_file", T.StringType(), False),
        T.StructField("src_line", T.LongType(), False),
        T.StructField("date", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

CLEAN_LEDGER = T.StructType(
    [
        T.StructField("src_file", T.StringType(), False),
        T.StructField("src_line", T.LongType(), False),
        T.StructField("date", T.DateType()),
        T.StructField("description", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("amount", T.DecimalType(12, 2)),
        T.StructField("type", T.StringType()),
    ]
)

DIM_CATEGORY = T.StructType(
    [
        T.StructField("category_id", T.IntegerType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("category_type", T.StringType()),
    ]
)

DIM_DATE = T.StructType(
    [
        T.StructField("date_id", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("weekday", T.StringType()),
    ]
)

FACT_TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("date_id", T.DateType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("description", T.StringType()),
        T.StructField("amount", T.DecimalType(12, 2)),
        T.StructField("transaction_type", T.StringType()),
    ]
)

# Facts as the warehouse stores them: the category by name, which never changes, and
# the statement line each fact comes from.  Months are partitions.
STORED_FACTS = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("date_id", T.DateType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("amount", T.DecimalType(12, 2)),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("src_line", T.LongType()),
        T.StructField("ym", T.StringType()),
    ]
)

WAREHOUSE_SCHEMAS = {
    "dim_category": DIM_CATEGORY,
    "dim_date": DIM_DATE,
    "fact_transactions": FACT_TRANSACTIONS,
}
