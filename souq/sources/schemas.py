"""Declared schemas of the stored tables.

Every table is read with one of these schemas, never an inferred one, so a
renamed or retyped column fails the read instead of silently changing results.
``payload`` (and ``args`` in the change feed) hold JSON object text.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S, TS = StringType(), TimestampType()


def _schema(*cols) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


_STAMPS = (("created_at", TS), ("updated_at", TS))

SCHEMAS: dict[str, StructType] = {
    "customers": _schema(
        ("id", S), ("auth_user_id", S), ("phone", S), ("name", S), ("email", S), ("country", S),
        ("address", S), ("status", S), ("balance", DecimalType(14, 2)), ("customer_code", S),
        ("password_hash", S), ("payload", S), *_STAMPS,
    ),
    "shop_orders": _schema(
        ("id", S), ("legacy_id", S), ("customer_id", S), ("customer_phone", S), ("status", S),
        ("payload", S), *_STAMPS,
    ),
    "staff": _schema(
        ("id", S), ("auth_user_id", S), ("role", S), ("phone", S), ("name", S), ("status", S),
        ("payload", S), *_STAMPS,
    ),
    "branches": _schema(("id", S), ("name", S), ("phone", S), ("status", S), ("payload", S), *_STAMPS),
    "settlement_reports": _schema(("id", S), ("legacy_id", S), ("report_type", S), ("payload", S), *_STAMPS),
    "products": _schema(
        ("id", S), ("code", S), ("name", S), ("price", DecimalType(12, 2)), ("old_price", DecimalType(12, 2)),
        ("price_label", S), ("old_price_label", S), ("image", S), ("description", S), ("currency", S),
        ("stock_quantity", IntegerType()), ("is_active", BooleanType()), *_STAMPS,
    ),
    "carts": _schema(("id", S), ("user_id", S), ("customer_id", S), ("status", S), *_STAMPS),
    "cart_items": _schema(
        ("id", S), ("cart_id", S), ("product_id", S), ("quantity", IntegerType()),
        ("unit_price", DecimalType(12, 2)), ("color", S), ("size", S), ("weight", S), *_STAMPS,
    ),
    "messages": _schema(("id", S), ("customer_id", S), ("order_id", S), ("sender", S), ("body", S), ("created_at", TS)),
    "rewards": _schema(
        ("id", S), ("customer_id", S), ("amount", DecimalType(12, 2)), ("note", S), ("granted_by", S),
        ("created_at", TS),
    ),
    "portal_sessions": _schema(("token_hash", S), ("customer_id", S), ("expires_at", TS), ("created_at", TS)),
    "change_log": _schema(
        ("seq", LongType()), ("ts", TS), ("kind", S), ("token_hash", S), ("actor_id", S), ("args", S),
    ),
    "currencies": _schema(("id", S), ("name", S), ("rate", DecimalType(18, 6)), *_STAMPS),
    "stores": _schema(
        ("id", S), ("name", S), ("url", S), ("image_path", S), ("category", S), ("is_active", BooleanType()), *_STAMPS,
    ),
    "office_log": _schema(("seq", LongType()), ("ts", TS), ("kind", S), ("actor_id", S), ("args", S)),
    "profiles": _schema(
        ("id", S), ("full_name", S), ("phone", S), ("email", S), ("country", S), ("address", S), ("role", S),
        *_STAMPS,
    ),
}

# Columns each table promises never to hold NULL; rows breaking this are
# quarantined on load.
REQUIRED: dict[str, tuple[str, ...]] = {
    "customers": ("id", "phone", "name", "status", "balance", "payload", "created_at", "updated_at"),
    "shop_orders": ("id", "customer_phone", "status", "payload", "created_at", "updated_at"),
    "staff": ("id", "role", "phone", "name", "status", "payload", "created_at", "updated_at"),
    "branches": ("id", "name", "status", "payload", "created_at", "updated_at"),
    "settlement_reports": ("id", "report_type", "payload", "created_at", "updated_at"),
    "products": ("id", "code", "name", "price", "price_label", "currency", "stock_quantity", "is_active",
                 "created_at", "updated_at"),
    "carts": ("id", "status", "created_at", "updated_at"),
    "cart_items": ("id", "cart_id", "product_id", "quantity", "unit_price", "created_at", "updated_at"),
    "messages": ("id", "customer_id", "sender", "body", "created_at"),
    "rewards": ("id", "customer_id", "amount", "created_at"),
    "portal_sessions": ("token_hash", "customer_id", "expires_at", "created_at"),
    "change_log": ("seq", "ts", "kind", "args"),
}

# Tables that may be missing from a snapshot; they read as empty.
OPTIONAL = ("messages", "rewards")

# Column holding JSON object text, per table.
JSON_COLUMN = {
    "customers": "payload", "shop_orders": "payload", "staff": "payload", "branches": "payload",
    "settlement_reports": "payload", "change_log": "args",
}

# The primary key of each table.
KEYS = {name: ("token_hash" if name == "portal_sessions" else "seq" if name.endswith("_log") else "id")
        for name in SCHEMAS}

STORED_TABLES = tuple(REQUIRED)
