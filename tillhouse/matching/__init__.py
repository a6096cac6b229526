"""Entity resolution for duplicate customer records."""

from tillhouse.matching.clusters import customer_identity_clusters
from tillhouse.matching.linkage import customer_match_model
from tillhouse.matching.names import similar_customer_names

__all__ = [
    "customer_identity_clusters",
    "customer_match_model",
    "similar_customer_names",
]
