"""Warehouse ETL jobs that load raw files into staging tables, and staged rows into dimensions and facts."""

from tillhouse.plans.backlog import warehouse_backlog_catch_up
from tillhouse.plans.batch import (
    warehouse_batch_run,
    warehouse_first_run,
    warehouse_restart_after_stop,
)
from tillhouse.plans.customers import (
    customer_dim_history_replay,
    customer_dim_scd2,
    customer_dim_version_every_load,
)
from tillhouse.plans.ingest import ingest_feeds_by_schema_files
from tillhouse.plans.merges import (
    inventory_fact_upsert,
    order_items_fact_upsert,
    product_dim_upsert,
)
from tillhouse.plans.orders import (
    order_fact_partition_refresh,
    order_fact_upsert,
    resolve_staged_orders,
)
from tillhouse.plans.staging import (
    clean_raw_files,
    load_staging_customers,
    load_staging_inventory,
    load_staging_order_items,
    load_staging_orders,
    load_staging_products,
)
from tillhouse.plans.statuses import order_status_fact_upsert
from tillhouse.plans.tables import compact_tables, ensure_warehouse_tables
from tillhouse.plans.values import (
    order_status_dim_append,
    payment_method_dim_append,
    shipping_method_dim_append,
    shipping_status_dim_append,
)

__all__ = [
    "clean_raw_files",
    "compact_tables",
    "customer_dim_history_replay",
    "customer_dim_scd2",
    "customer_dim_version_every_load",
    "ensure_warehouse_tables",
    "ingest_feeds_by_schema_files",
    "inventory_fact_upsert",
    "load_staging_customers",
    "load_staging_inventory",
    "load_staging_order_items",
    "load_staging_orders",
    "load_staging_products",
    "order_fact_partition_refresh",
    "order_fact_upsert",
    "order_items_fact_upsert",
    "order_status_dim_append",
    "order_status_fact_upsert",
    "payment_method_dim_append",
    "product_dim_upsert",
    "resolve_staged_orders",
    "shipping_method_dim_append",
    "shipping_status_dim_append",
    "warehouse_backlog_catch_up",
    "warehouse_batch_run",
    "warehouse_first_run",
    "warehouse_restart_after_stop",
]
