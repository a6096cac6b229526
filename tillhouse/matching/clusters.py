"""Cluster customer ids that share an email or a phone number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull

from tillhouse.functions.contacts import comparable_email, comparable_phone
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import open_source


def explode_contacts(customers: DataFrame, id_columns: list[str]) -> DataFrame:
    """Unpivot to one row per valid, normalized ``contact``, with its ``kind`` (email or phone) and ``id_columns``."""
    exprs = {
        "email": comparable_email("customer_email"),
        "phone": comparable_phone("customer_phone"),
    }
    return (
        customers.withColumns(exprs)
        .unpivot(id_columns, list(exprs), "kind", "contact")
        .dropna(subset="contact")
    )


def customer_identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster customer ids into one identity if they have ever shared an email or phone, directly or transitively.

    Each customer is linked only to the minimum id for each contact, so a widely shared contact produces a linear
    number of edges.
    """
    customer_dim = (
        open_source(spark, source).read("customer_dim").filter(isnotnull("customer_id"))
    )
    contacts = explode_contacts(customer_dim, ["customer_id"])
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(
            F.min("customer_id").alias("least_id"),
            F.max("customer_id").alias("greatest_id"),
        )
        .filter(col("least_id") != col("greatest_id"))
    )
    edges = lookup_join(contacts, shared_contacts, ["kind", "contact"], "inner").select(
        "customer_id", "least_id"
    )
    components = connected_components(edges, Scratch(spark)).toDF(
        "customer_id", "cluster_id"
    )
    cluster_sizes = components.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    customers = lookup_join(
        customer_dim.select("customer_id").distinct(), components, "customer_id"
    )
    clustered = customers.withColumn(
        "cluster_id", coalesce("cluster_id", "customer_id")
    )
    return lookup_join(clustered, cluster_sizes, "cluster_id").fillna(
        {"cluster_size": 1}
    )
