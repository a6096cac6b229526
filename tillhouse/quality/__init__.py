"""Data quality checks for raw files, staged rows and warehouse tables, and repairs for bad data from earlier loads."""

from tillhouse.quality.arrivals import (
    late_arriving_customers,
    late_order_arrivals,
    repair_drifted_customer_ids,
)
from tillhouse.quality.privacy import erase_inactive_customers
from tillhouse.quality.raw import infer_feed_column_types, landing_file_audit
from tillhouse.quality.repairs import (
    order_fact_backfill_customers,
    order_fact_deduplicate,
    order_fact_renumber,
)
from tillhouse.quality.staged import (
    order_change_feed,
    order_date_strict_check,
    staging_column_profile,
    staging_key_conflicts,
    value_spelling_variants,
)
from tillhouse.quality.stored import (
    order_total_reconciliation,
    referential_integrity_audit,
    stored_key_repeats,
)

__all__ = [
    "erase_inactive_customers",
    "infer_feed_column_types",
    "landing_file_audit",
    "late_arriving_customers",
    "late_order_arrivals",
    "order_change_feed",
    "order_date_strict_check",
    "order_fact_backfill_customers",
    "order_fact_deduplicate",
    "order_fact_renumber",
    "order_total_reconciliation",
    "referential_integrity_audit",
    "repair_drifted_customer_ids",
    "staging_column_profile",
    "staging_key_conflicts",
    "stored_key_repeats",
    "value_spelling_variants",
]
