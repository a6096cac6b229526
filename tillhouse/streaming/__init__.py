"""Structured Streaming jobs that incrementally update warehouse tables as files arrive.

Rows may arrive days late and must not be dropped, so there are no watermarks. Each job processes all available data
and returns its table, or runs continuously if ``poll_seconds`` is set. When restarted with the same target, a job
resumes from its checkpoint.
"""

from tillhouse.streaming.facts import (
    stream_order_fact_upsert,
    stream_order_items_upsert,
)
from tillhouse.streaming.landing import stream_landing_ingest
from tillhouse.streaming.summaries import (
    stream_inventory_value,
    stream_order_status_counts,
    stream_revenue_per_customer,
)
from tillhouse.streaming.timelines import (
    stream_customer_scd2,
    stream_orders_match_items,
    stream_stockout_alerts,
)

__all__ = [
    "stream_customer_scd2",
    "stream_inventory_value",
    "stream_landing_ingest",
    "stream_order_fact_upsert",
    "stream_order_items_upsert",
    "stream_order_status_counts",
    "stream_orders_match_items",
    "stream_revenue_per_customer",
    "stream_stockout_alerts",
]
