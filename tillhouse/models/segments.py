"""Segment customers by purchasing behaviour."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, greatest, lit, log1p, stddev_pop

from tillhouse.defaults import REPORT_DAY
from tillhouse.reports.customers import compute_rfm
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import open_source


def customer_segments(
    spark: SparkSession, source: str, day: date = REPORT_DAY, segments: int = 5
) -> DataFrame:
    """Cluster customers with k-means on standardized recency, frequency and revenue (RFM).

    Frequency and revenue are log-transformed so that a few very large accounts don't each form their own cluster.
    Segment IDs are arbitrary, and cluster boundaries may shift if the data is partitioned differently.
    """
    customers = Scratch(spark).save(
        compute_rfm(open_source(spark, source).read("order_fact"), day)
    )
    features = [
        col("recency_days"),
        log1p("order_count"),
        log1p(greatest("revenue", lit(0))),
    ]
    stats = customers.agg(
        *[array(avg(feature), stddev_pop(feature)) for feature in features]
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, stats)
        if stddev
    ]
    if not scaled_features:
        return customers.withColumn("segment", lit(0))
    customer_features = customers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(
        k=segments, maxIter=100, tol=0.01, seed=1, predictionCol="segment"
    ).fit(customer_features)
    return model.transform(customer_features).drop("features")
