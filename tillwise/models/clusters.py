"""Cluster customers who buy a similar mix of product groups."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    greatest,
    inline,
    lit,
    sort_array,
    sqrt,
    struct,
    to_json,
)
from pyspark.sql.types import StructField, StructType

from tillwise.plans.frames import run_concurrently
from tillwise.plans.ordered import with_global_row_number
from tillwise.plans.skew import skew_join
from tillwise.plans.staging import stage

# K-means can converge to a poor local optimum, so keep the best of this many initializations.
KMEANS_STARTS = 3


def cluster_customers(periods: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Return each customer's k-means cluster and the distance from their product group shares to its centroid."""
    line_count = F.sum("group_purchase").over(Window.partitionBy("customer_id"))
    group_shares = periods.select(
        "customer_id",
        "group_id",
        line_count.alias("line_count"),
        (col("group_purchase") / line_count).alias("share"),
    )
    group_shares = stage(group_shares, "mixes")
    return _compute_centroid_distances(
        stage(_assign_clusters(group_shares, num_clusters, seed), "members")
    )


def _assign_clusters(
    group_shares: DataFrame, num_clusters: int, seed: int
) -> DataFrame:
    """Return one row per customer with their `mix` and `cluster_id`, using one feature per product group."""
    feature_indices = stage(
        with_global_row_number(
            group_shares.select("group_id").distinct(), ["group_id"], "axis"
        ),
        "axes",
    )
    component = struct((col("axis") - 1).alias("axis"), "group_id", "share")
    customers = skew_join(
        group_shares, feature_indices, "group_id", "customer_id"
    ).groupBy("customer_id", "line_count")
    customers = customers.agg(sort_array(collect_list(component)).alias("mix"))
    if not (num_features := feature_indices.count()):
        return customers.withColumn("cluster_id", lit(0))
    vector = _sparse_vector(num_features, col("mix.axis"), col("mix.share"))
    customers = stage(customers.withColumn("features", vector), "vectors")

    def fit_kmeans(run_seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters,
            seed=run_seed,
            maxIter=40,
            tol=5e-4,
            predictionCol="cluster_id",
        ).fit(customers)

    models = run_concurrently(
        customers.sparkSession, fit_kmeans, range(seed, seed + KMEANS_STARTS)
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(customers)
        .drop("features")
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column. Spark has no built-in for this, but a JSON round trip stays in the JVM."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector_struct = struct(*(value.alias(name) for name, value in fields.items()))
    schema = StructType([StructField("vector", VectorUDT())])
    return from_json(to_json(struct(vector_struct.alias("vector"))), schema)["vector"]


def _compute_centroid_distances(assignments: DataFrame) -> DataFrame:
    """Compute exact Euclidean distances by adjusting the centroid's squared norm for a customer's nonzero features."""
    components = assignments.select(
        "customer_id", "line_count", "cluster_id", inline("mix")
    )
    centroids = (
        components.groupBy("cluster_id", "group_id")
        .agg(F.sum("share").alias("total"))
        .join(assignments.groupBy("cluster_id").count(), "cluster_id")
        .select("cluster_id", "group_id", (col("total") / col("count")).alias("centre"))
        .withColumn(
            "squared_length",
            F.sum(col("centre") ** 2).over(Window.partitionBy("cluster_id")),
        )
    )
    remaining_squared_norm = greatest(
        F.max("squared_length") - F.sum(col("centre") ** 2), lit(0.0)
    )
    return (
        components.join(stage(centroids, "centres"), ["cluster_id", "group_id"])
        .groupBy("customer_id", "line_count", "cluster_id")
        .agg(
            sqrt(
                F.sum((col("share") - col("centre")) ** 2) + remaining_squared_norm
            ).alias("distance")
        )
    )
