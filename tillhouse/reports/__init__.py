"""Analytical reports on the warehouse tables."""

from tillhouse.reports.ad_hoc import ad_hoc_query, warehouse_sql_catalogue
from tillhouse.reports.baskets import frequent_product_sets, products_bought_together
from tillhouse.reports.customers import (
    average_order_value_per_customer,
    cohort_retention,
    customer_rfm_scores,
    customer_spend_with_names,
    revenue_per_customer,
)
from tillhouse.reports.estimates import (
    approx_active_customers,
    approx_best_sellers,
    approx_order_value_quantiles,
)
from tillhouse.reports.marts import order_line_mart, revenue_per_customer_refresh
from tillhouse.reports.products import (
    inventory_value_by_location,
    product_abc_classes,
    stock_allocation,
    stock_cover_days,
    top_products_per_category,
)
from tillhouse.reports.returns import (
    net_revenue_per_customer,
    product_return_rates,
    receivables_aging,
)
from tillhouse.reports.revenue import daily_revenue_trend, revenue_cube
from tillhouse.reports.shipping import delivery_lead_times, orders_in_transit_per_day

__all__ = [
    "ad_hoc_query",
    "approx_active_customers",
    "approx_best_sellers",
    "approx_order_value_quantiles",
    "average_order_value_per_customer",
    "cohort_retention",
    "customer_rfm_scores",
    "customer_spend_with_names",
    "daily_revenue_trend",
    "delivery_lead_times",
    "frequent_product_sets",
    "inventory_value_by_location",
    "net_revenue_per_customer",
    "order_line_mart",
    "orders_in_transit_per_day",
    "product_abc_classes",
    "product_return_rates",
    "products_bought_together",
    "receivables_aging",
    "revenue_cube",
    "revenue_per_customer",
    "revenue_per_customer_refresh",
    "stock_allocation",
    "stock_cover_days",
    "top_products_per_category",
    "warehouse_sql_catalogue",
]
