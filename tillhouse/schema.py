"""Schemas for the shop's five source feeds and the warehouse tables built from them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
PRICE = DoubleType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
BOOLEAN = BooleanType()

LOAD_TIME = "dw_created_date"


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate schemas, preserving field order."""
    return StructType([field for schema in schemas for field in schema])


@dataclass(frozen=True)
class Feed:
    """A source feed's schema (in file order), key columns, and staging and target tables."""

    name: str
    schema: StructType
    key: tuple[str, ...]
    staging_table: str
    stored_table: str
    # Trailing columns that are present only when listed in the file header.
    optional: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.names

    @property
    def attributes(self) -> list[str]:
        """The non-key columns, in file order."""
        return [name for name in self.columns if name not in self.key]

    @property
    def staging_schema(self) -> StructType:
        return concat_schemas(self.schema, columns(**{LOAD_TIME: TIMESTAMP}))


CUSTOMER = Feed(
    "customer",
    columns(
        customer_id=TEXT, customer_name=TEXT, customer_email=TEXT, customer_phone=TEXT
    ),
    key=("customer_id",),
    staging_table="stg_customer_data",
    stored_table="customer_dim",
)
ORDER = Feed(
    "order",
    columns(
        order_id=TEXT,
        order_customer_id=TEXT,
        order_total_price=PRICE,
        order_date=TEXT,
        order_delivery_date=TEXT,
        order_payment_method=TEXT,
        order_payment_date=TEXT,
        order_shipping_method=TEXT,
        order_shipping_status=TEXT,
        order_shipping_date=TEXT,
        order_status=TEXT,
    ),
    key=("order_id",),
    staging_table="stg_order_data",
    stored_table="order_fact",
)
ORDER_ITEM = Feed(
    "order_item",
    columns(
        order_id=TEXT, product_id=TEXT, order_quantity=LONG, order_item_price=PRICE
    ),
    key=("order_id", "product_id"),
    staging_table="stg_order_item_data",
    stored_table="order_items_fact",
)
PRODUCT = Feed(
    "product",
    columns(
        product_id=TEXT,
        product_name=TEXT,
        product_category=TEXT,
        product_price=PRICE,
        product_description=TEXT,
    ),
    key=("product_id",),
    staging_table="stg_product_data",
    stored_table="product_dim",
)
INVENTORY = Feed(
    "inventory",
    columns(
        inventory_id=TEXT,
        product_id=TEXT,
        inventory_quantity=LONG,
        inventory_location_id=TEXT,
    ),
    key=("inventory_id", "product_id"),
    staging_table="stg_inventory_data",
    stored_table="inventory_fact",
)
FEEDS = (CUSTOMER, ORDER, ORDER_ITEM, PRODUCT, INVENTORY)

# Maps each order fact date column to the staging string column it is parsed from.
ORDER_DATES = {
    "order_date": "order_date",
    "delivery_date": "order_delivery_date",
    "payment_date": "order_payment_date",
    "shipping_date": "order_shipping_date",
}
# A strict load fails if any of these staging columns contains an unparseable date.
STRICT_ORDER_DATES = ("order_payment_date", "order_shipping_date")

VALIDITY_SCHEMA = columns(
    start_date=TIMESTAMP, end_date=TIMESTAMP, current_flag=BOOLEAN
)


@dataclass(frozen=True)
class ValueDimension:
    """A small dimension that lists the values seen in one column of the order feed."""

    name: str
    staged_column: str
    value_column: str
    id_separator: str

    @property
    def table(self) -> str:
        return f"{self.name}_dim"

    @property
    def id_column(self) -> str:
        return f"{self.name}_id"

    @property
    def schema(self) -> StructType:
        return concat_schemas(
            columns(**{self.id_column: TEXT, self.value_column: TEXT}), VALIDITY_SCHEMA
        )


PAYMENT_METHOD = ValueDimension(
    "payment_method", "order_payment_method", "payment_method", "-"
)
SHIPPING_METHOD = ValueDimension(
    "shipping_method", "order_shipping_method", "shipping_method", "_"
)
ORDER_STATUS = ValueDimension("order_status", "order_status", "status", "_")
SHIPPING_STATUS = ValueDimension(
    "shipping_status", "order_shipping_status", "status", "_"
)
VALUE_DIMENSIONS = (PAYMENT_METHOD, SHIPPING_METHOD, ORDER_STATUS, SHIPPING_STATUS)
# The order fact has no column for the order status.
ORDER_FACT_DIMENSIONS = (PAYMENT_METHOD, SHIPPING_METHOD, SHIPPING_STATUS)

WAREHOUSE_TABLES = {
    "customer_dim": concat_schemas(CUSTOMER.schema, VALIDITY_SCHEMA),
    **{dimension.table: dimension.schema for dimension in VALUE_DIMENSIONS},
    "product_dim": PRODUCT.schema,
    "order_fact": columns(
        order_fact_id=TEXT,
        order_id=TEXT,
        customer_id=TEXT,
        total_price=PRICE,
        order_date=TIMESTAMP,
        delivery_date=TIMESTAMP,
        payment_method_id=TEXT,
        payment_date=TIMESTAMP,
        shipping_method_id=TEXT,
        shipping_status_id=TEXT,
        shipping_date=TIMESTAMP,
        shipping_address=TEXT,
        billing_address=TEXT,
        payment_status=TEXT,
    ),
    "order_items_fact": ORDER_ITEM.schema,
    "inventory_fact": INVENTORY.schema,
}

SCHEMAS = {
    **WAREHOUSE_TABLES,
    **{feed.staging_table: feed.staging_schema for feed in FEEDS},
    "landing_files": columns(
        file_id=LONG, feed=TEXT, uploaded_at=TIMESTAMP, content=TEXT
    ),
    "order_archive": columns(
        archive_id=LONG,
        order_id=TEXT,
        order_customer_id=TEXT,
        order_status=TEXT,
        **{LOAD_TIME: TIMESTAMP},
    ),
    "value_dims": concat_schemas(
        columns(value_id=TEXT, dim_name=TEXT, dim_value=TEXT), VALIDITY_SCHEMA
    ),
}


@dataclass(frozen=True)
class Partitioning:
    """A table's date partition column and the SQL expression that derives it."""

    column: str
    expression: str


PARTITIONING = {
    "order_fact": Partitioning("order_day", "cast(order_date as date)"),
    "order_line_mart": Partitioning(
        "order_month", "trunc(cast(order_date as date), 'month')"
    ),
    "inventory_daily_snapshot": Partitioning("snapshot_day", "snapshot_day"),
}
