"""Declared schemas of the raw inputs and of the warehouse tables.

Nothing is inferred: staging files are read with these schemas, so a file
whose columns cannot be read as the declared types fails the load.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)
RATE = DecimalType(10, 4)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# ---------------------------------------------------------------- raw inputs
STAGING_SALES = _schema(
    ("transaction_id", LongType()),
    ("product_id", LongType()),
    ("sale_date", TimestampNTZType()),
    ("quantity", IntegerType()),
    ("price", MONEY),
    ("store_id", LongType()),
    ("customer_id", LongType()),
    ("load_date", TimestampNTZType()),
)

STAGING_PRODUCTS = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("supplier_id", LongType()),
    ("load_date", TimestampNTZType()),
)

STAGING_SUPPLIERS = _schema(
    ("supplier_id", LongType()),
    ("supplier_name", StringType()),
    ("contact_person", StringType()),
    ("phone", StringType()),
    ("email", StringType()),
    ("load_date", TimestampNTZType()),
)

STAGING_INVENTORY = _schema(
    ("inventory_id", LongType()),
    ("product_id", LongType()),
    ("store_id", LongType()),
    ("inventory_date", TimestampNTZType()),
    ("quantity", IntegerType()),
    ("load_date", DateType()),
)

DIM_STORE = _schema(("store_id", LongType()), ("store_name", StringType()), ("location", StringType()))

DIM_CUSTOMER = _schema(
    ("customer_id", LongType()),
    ("customer_name", StringType()),
    ("email", StringType()),
    ("postal_code", StringType()),
)

PRODUCT_CATALOG = _schema(
    ("product_id", LongType()),
    ("product_code", StringType()),
    ("list_price", MONEY),
    ("reorder_level", IntegerType()),
)

POSTAL_CODES = _schema(("postal_code", StringType()), ("area_name", StringType()))

CATEGORY_MASTER = _schema(("category", StringType()), ("department", StringType()))

ETL_AUDIT = _schema(
    ("audit_id", LongType()),
    ("job_name", StringType()),
    ("start_time", TimestampNTZType()),
    ("end_time", TimestampNTZType()),
    ("status", StringType()),
    ("rows_affected", LongType()),
    ("as_of", TimestampNTZType()),
)

QUALITY_METRICS = _schema(
    ("metric_id", LongType()),
    ("metric_date", TimestampNTZType()),
    ("metric_category", StringType()),
    ("metric_name", StringType()),
    ("metric_value", RATE),
    ("threshold_value", RATE),
    ("source_system", StringType()),
    ("table_name", StringType()),
    ("column_name", StringType()),
    ("check_description", StringType()),
    ("records_tested", LongType()),
    ("invalid_records", LongType()),
)

RAW_TABLES = {
    "staging_sales": STAGING_SALES,
    "staging_products": STAGING_PRODUCTS,
    "staging_suppliers": STAGING_SUPPLIERS,
    "staging_inventory": STAGING_INVENTORY,
    "dim_store": DIM_STORE,
    "dim_customer": DIM_CUSTOMER,
    "product_catalog": PRODUCT_CATALOG,
    "postal_codes": POSTAL_CODES,
    "category_master": CATEGORY_MASTER,
    "etl_audit": ETL_AUDIT,
    "quality_metrics": QUALITY_METRICS,
}

# ----------------------------------------------------------- warehouse tables
FACT_SALES = _schema(
    ("transaction_id", LongType()),
    ("product_id", LongType()),
    ("store_id", LongType()),
    ("sale_date", DateType()),
    ("total_amount", MONEY),
    ("quantity", IntegerType()),
)

FACT_INVENTORY = _schema(
    ("inventory_id", LongType()),
    ("product_id", LongType()),
    ("store_id", LongType()),
    ("date", DateType()),
    ("quantity_on_hand", IntegerType()),
    ("reorder_level", IntegerType()),
)

DIM_PRODUCT = _schema(
    ("product_id", LongType()),
    ("version", IntegerType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("supplier_id", LongType()),
    ("effective_date", DateType()),
    ("expiration_date", DateType()),
    ("is_current", BooleanType()),
)

DIM_SUPPLIER = _schema(
    ("supplier_id", LongType()),
    ("version", IntegerType()),
    ("supplier_name", StringType()),
    ("contact_person", StringType()),
    ("phone", StringType()),
    ("email", StringType()),
    ("effective_date", DateType()),
    ("expiration_date", DateType()),
    ("is_current", BooleanType()),
)

DIM_DATE = _schema(
    ("date_key", IntegerType()),
    ("date", DateType()),
    ("day", IntegerType()),
    ("month", IntegerType()),
    ("year", IntegerType()),
    ("quarter", IntegerType()),
    ("day_of_week", IntegerType()),
    ("day_name", StringType()),
    ("month_name", StringType()),
    ("is_weekend", BooleanType()),
)

AUDIT_ROW = _schema(
    ("job_name", StringType()),
    ("start_time", TimestampNTZType()),
    ("end_time", TimestampNTZType()),
    ("status", StringType()),
    ("rows_affected", LongType()),
    ("as_of", TimestampNTZType()),
)

# Declared column rules of the product staging table: required columns and
# maximum string lengths (characters).
STAGING_PRODUCT_RULES = {
    "product_id": {"required": True},
    "product_name": {"max_length": 100},
    "category": {"max_length": 50},
    "supplier_id": {},
    "load_date": {"required": True},
}
