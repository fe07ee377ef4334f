"""Row contracts of the raw tables and the column lists of the staging layer.

A contract lists each field's kind (``int``, ``float``, ``str``, ``datetime``, ``bool`` or a nested
contract) with two flags: ``required`` (the column must exist) and ``nullable`` (NULL passes).
Shop tables require every column and allow NULL everywhere. The download log's top-level columns
may be absent; inside a present struct every field must exist and may be NULL.

The same contracts give the Spark schemas used to read CSV copies and to conform loads.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    name: str
    kind: "str | Contract"
    required: bool = True
    nullable: bool = True


@dataclass(frozen=True)
class Contract:
    name: str
    fields: tuple[Field, ...] = field(default_factory=tuple)

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    def spark_schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, spark_type(f.kind), True) for f in self.fields])


_SPARK_TYPES = {
    "int": T.LongType(),
    "float": T.DoubleType(),
    "str": T.StringType(),
    "datetime": T.TimestampType(),
    "bool": T.BooleanType(),
}


def spark_type(kind: "str | Contract") -> T.DataType:
    if isinstance(kind, Contract):
        return kind.spark_schema()
    return _SPARK_TYPES[kind]


def _flat(name: str, *columns: tuple[str, str]) -> Contract:
    return Contract(name, tuple(Field(c, k) for c, k in columns))


# Row contracts of the seven shop tables, in source column order.
DISTRIBUTION_CENTERS = _flat(
    "distribution_centers",
    ("id", "int"), ("name", "str"), ("latitude", "float"), ("longitude", "float"),
)
EVENTS = _flat(
    "events",
    ("id", "int"), ("user_id", "int"), ("sequence_number", "int"), ("session_id", "str"),
    ("created_at", "datetime"), ("ip_address", "str"), ("city", "str"), ("state", "str"),
    ("postal_code", "str"), ("browser", "str"), ("traffic_source", "str"), ("uri", "str"),
    ("event_type", "str"),
)
INVENTORY_ITEMS = _flat(
    "inventory_items",
    ("id", "int"), ("product_id", "int"), ("created_at", "datetime"), ("sold_at", "datetime"),
    ("cost", "float"), ("product_category", "str"), ("product_name", "str"),
    ("product_brand", "str"), ("product_retail_price", "float"), ("product_department", "str"),
    ("product_sku", "str"), ("product_distribution_center_id", "int"),
)
ORDER_ITEMS = _flat(
    "order_items",
    ("id", "int"), ("order_id", "int"), ("user_id", "int"), ("product_id", "int"),
    ("inventory_item_id", "int"), ("status", "str"), ("created_at", "datetime"),
    ("shipped_at", "datetime"), ("delivered_at", "datetime"), ("returned_at", "datetime"),
    ("sale_price", "float"),
)
ORDERS = _flat(
    "orders",
    ("order_id", "int"), ("user_id", "int"), ("status", "str"), ("gender", "str"),
    ("created_at", "datetime"), ("returned_at", "datetime"), ("shipped_at", "datetime"),
    ("delivered_at", "datetime"), ("num_of_item", "int"),
)
PRODUCTS = _flat(
    "products",
    ("id", "int"), ("cost", "float"), ("category", "str"), ("name", "str"), ("brand", "str"),
    ("retail_price", "float"), ("department", "str"), ("sku", "str"),
    ("distribution_center_id", "int"),
)
USERS = _flat(
    "users",
    ("id", "int"), ("first_name", "str"), ("last_name", "str"), ("email", "str"), ("age", "int"),
    ("gender", "str"), ("state", "str"), ("street_address", "str"), ("postal_code", "str"),
    ("city", "str"), ("country", "str"), ("latitude", "float"), ("longitude", "float"),
    ("traffic_source", "str"), ("created_at", "datetime"),
)

SHOP_CONTRACTS: dict[str, Contract] = {
    c.name: c for c in (DISTRIBUTION_CENTERS, EVENTS, INVENTORY_ITEMS, ORDER_ITEMS, ORDERS, PRODUCTS, USERS)
}

# Stored table names that differ from their contract names.
TABLE_ALIASES = {"web_events": "events", "shop_orders": "orders", "shop_users": "users"}

# The seven raw shop tables as stored, in load order.
SHOP_TABLES = (
    "distribution_centers", "web_events", "inventory_items", "order_items",
    "shop_orders", "products", "shop_users",
)


def shop_contract(table_name: str) -> Contract:
    """The row contract of a shop table, by stored or contract name; unknown names are an error."""
    key = TABLE_ALIASES.get(table_name, table_name)
    if key not in SHOP_CONTRACTS:
        raise ValueError(f"No row contract for table: {table_name!r}")
    return SHOP_CONTRACTS[key]


def _nested(name: str, *columns: tuple[str, "str | Contract"]) -> Contract:
    return Contract(name, tuple(Field(c, k) for c, k in columns))


# The nested package-download log. Top-level columns are optional; struct fields are required.
_NAME_VERSION = (("name", "str"), ("version", "str"))
DOWNLOAD_FILE = _nested("file", ("filename", "str"), ("project", "str"), ("version", "str"), ("type", "str"))
DOWNLOAD_DETAILS = _nested(
    "details",
    ("installer", _nested("installer", *_NAME_VERSION)),
    ("python", "str"),
    ("implementation", _nested("implementation", *_NAME_VERSION)),
    ("distro", _nested(
        "distro", ("name", "str"), ("version", "str"), ("id", "str"),
        ("libc", _nested("libc", ("lib", "str"), ("version", "str"))),
    )),
    ("system", _nested("system", ("name", "str"), ("release", "str"))),
    ("cpu", "str"), ("openssl_version", "str"), ("setuptools_version", "str"),
    ("rustc_version", "str"), ("ci", "bool"),
)
FILE_DOWNLOADS = Contract(
    "file_downloads",
    (
        Field("timestamp", "datetime", required=False),
        Field("country_code", "str", required=False),
        Field("url", "str", required=False),
        Field("project", "str", required=False),
        Field("file", DOWNLOAD_FILE, required=False),
        Field("details", DOWNLOAD_DETAILS, required=False),
        Field("tls_protocol", "str", required=False),
        Field("tls_cipher", "str", required=False),
    ),
)

DOWNLOAD_SCHEMA = FILE_DOWNLOADS.spark_schema()


# Staging: (source column, output name, warehouse type) per raw table, in output order.
# Warehouse types: "id" is a 64-bit key, "int" a 32-bit integer, "float" a 32-bit float,
# "timestamp" a zone-less UTC wall-clock time and "string" text.
STAGING_COLUMNS: dict[str, tuple[tuple[str, str, str], ...]] = {
    "stg_distribution_centers": (
        ("id", "id", "id"), ("name", "name", "string"), ("latitude", "latitude", "float"),
        ("longitude", "longitude", "float"),
    ),
    "stg_events": (
        ("id", "event_id", "id"), ("user_id", "user_id", "id"),
        ("sequence_number", "sequence_number", "int"), ("session_id", "session_id", "string"),
        ("created_at", "created_at", "timestamp"), ("ip_address", "ip_address", "string"),
        ("city", "city", "string"), ("state", "state", "string"),
        ("postal_code", "postal_code", "string"), ("browser", "browser", "string"),
        ("traffic_source", "traffic_source", "string"), ("uri", "uri", "string"),
        ("event_type", "event_type", "string"),
    ),
    "stg_inventory_items": (
        ("id", "id", "id"), ("product_id", "product_id", "id"),
        ("created_at", "created_at", "timestamp"), ("sold_at", "sold_at", "timestamp"),
        ("cost", "cost", "float"), ("product_category", "product_category", "string"),
        ("product_name", "product_name", "string"), ("product_brand", "product_brand", "string"),
        ("product_retail_price", "product_retail_price", "float"),
        ("product_department", "product_department", "string"),
        ("product_sku", "product_sku", "string"),
        ("product_distribution_center_id", "product_distribution_center_id", "id"),
    ),
    "stg_order_items": (
        ("id", "order_item_id", "id"), ("order_id", "order_id", "id"), ("user_id", "user_id", "id"),
        ("product_id", "product_id", "id"), ("inventory_item_id", "inventory_item_id", "id"),
        ("status", "status", "string"), ("created_at", "created_at", "timestamp"),
        ("shipped_at", "shipped_at", "timestamp"), ("delivered_at", "delivered_at", "timestamp"),
        ("returned_at", "returned_at", "timestamp"), ("sale_price", "sale_price", "float"),
    ),
    "stg_orders": (
        ("order_id", "order_id", "id"), ("user_id", "user_id", "id"), ("status", "status", "string"),
        ("gender", "gender", "string"), ("created_at", "created_at", "timestamp"),
        ("returned_at", "returned_at", "timestamp"), ("shipped_at", "shipped_at", "timestamp"),
        ("delivered_at", "delivered_at", "timestamp"), ("num_of_item", "num_of_item", "int"),
    ),
    "stg_products": (
        ("id", "product_id", "id"), ("cost", "cost", "float"), ("category", "category", "string"),
        ("name", "name", "string"), ("brand", "brand", "string"),
        ("retail_price", "retail_price", "float"), ("department", "department", "string"),
        ("sku", "sku", "string"), ("distribution_center_id", "distribution_center_id", "id"),
    ),
    "stg_users": (
        ("id", "user_id", "id"), ("first_name", "first_name", "string"),
        ("last_name", "last_name", "string"), ("email", "email", "string"),
        ("age", "age", "int"), ("gender", "gender", "string"), ("state", "state", "string"),
        ("street_address", "street_address", "string"), ("postal_code", "postal_code", "string"),
        ("city", "city", "string"), ("country", "country", "string"),
        ("latitude", "latitude", "float"), ("longitude", "longitude", "float"),
        ("traffic_source", "traffic_source", "string"), ("created_at", "created_at", "timestamp"),
    ),
}

# The raw table each staging model reads.
STAGING_SOURCES = {
    "stg_distribution_centers": "distribution_centers",
    "stg_events": "web_events",
    "stg_inventory_items": "inventory_items",
    "stg_order_items": "order_items",
    "stg_orders": "shop_orders",
    "stg_products": "products",
    "stg_users": "shop_users",
}
