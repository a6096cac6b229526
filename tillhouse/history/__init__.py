"""Change history for customers, prices, inventory and orders."""

from tillhouse.history.customers import (
    customer_change_log,
    customer_dim_as_of,
    customer_dim_compact,
    customer_dim_integrity_audit,
    orders_with_customer_at_order_date,
)
from tillhouse.history.loads import (
    inventory_daily_snapshot,
    order_status_transitions,
    product_price_history,
)
from tillhouse.history.restatements import inventory_value_bridge, revenue_restatements

__all__ = [
    "customer_change_log",
    "customer_dim_as_of",
    "customer_dim_compact",
    "customer_dim_integrity_audit",
    "inventory_daily_snapshot",
    "inventory_value_bridge",
    "order_status_transitions",
    "orders_with_customer_at_order_date",
    "product_price_history",
    "revenue_restatements",
]
