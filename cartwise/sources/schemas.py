"""Declared schemas of the five shop extracts.

Money is decimal(18,2) so sums stay exact whatever the partitioning; times are
timestamps without a time zone. Every field is nullable because the extracts are
raw and the analyses test for NULLs explicitly.
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
RATING = DecimalType(3, 2)

USERS_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("name", StringType()),
        StructField("email", StringType()),
        StructField("city", StringType()),
        StructField("gender", StringType()),
        StructField("signup_date", DateType()),
    ]
)

PRODUCTS_SCHEMA = StructType(
    [
        StructField("product_id", LongType()),
        StructField("product_name", StringType()),
        StructField("category", StringType()),
        StructField("brand", StringType()),
        StructField("rating", RATING),
    ]
)

ORDERS_SCHEMA = StructType(
    [
        StructField("order_id", LongType()),
        StructField("user_id", LongType()),
        StructField("order_date", TimestampNTZType()),
        StructField("order_status", StringType()),
        StructField("total_amount", MONEY),
    ]
)

ORDER_ITEMS_SCHEMA = StructType(
    [
        StructField("order_id", LongType()),
        StructField("product_id", LongType()),
        StructField("quantity", IntegerType()),
        StructField("item_total", MONEY),
    ]
)

STATUS_CHANGES_SCHEMA = StructType(
    [
        StructField("change_id", LongType()),
        StructField("order_id", LongType()),
        StructField("new_status", StringType()),
        StructField("changed_at", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
    ]
)

# Storage name of each extract and its declared schema.
SHOP_SCHEMAS = {
    "shop_users": USERS_SCHEMA,
    "shop_products": PRODUCTS_SCHEMA,
    "shop_orders": ORDERS_SCHEMA,
    "shop_order_items": ORDER_ITEMS_SCHEMA,
    "order_status_changes": STATUS_CHANGES_SCHEMA,
}
