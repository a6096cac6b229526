"""Models trained on the fact tables. Predictive models train before a cutoff date and are tested from that date on."""

from tillhouse.models.delivery import delivery_days_model
from tillhouse.models.demand import demand_forecast
from tillhouse.models.recommendations import product_recommendations
from tillhouse.models.repeat_purchase import repeat_purchase_model
from tillhouse.models.segments import customer_segments

__all__ = [
    "customer_segments",
    "delivery_days_model",
    "demand_forecast",
    "product_recommendations",
    "repeat_purchase_model",
]
