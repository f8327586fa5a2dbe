"""Table schemas and loaders for the shop extracts."""

from cartwise.sources.schemas import (
    ORDER_ITEMS_SCHEMA,
    ORDERS_SCHEMA,
    PRODUCTS_SCHEMA,
    SHOP_SCHEMAS,
    STATUS_CHANGES_SCHEMA,
    USERS_SCHEMA,
)
from cartwise.sources.loaders import (
    SchemaMismatch,
    ShopTables,
    check_schema,
    load_shop_tables,
    read_table,
)

__all__ = [
    "ORDER_ITEMS_SCHEMA",
    "ORDERS_SCHEMA",
    "PRODUCTS_SCHEMA",
    "SHOP_SCHEMAS",
    "STATUS_CHANGES_SCHEMA",
    "USERS_SCHEMA",
    "SchemaMismatch",
    "ShopTables",
    "check_schema",
    "load_shop_tables",
    "read_table",
]
