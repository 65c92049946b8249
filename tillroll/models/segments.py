"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.analytics.customers import rfm

_RFM_COLUMNS = ("recency_days", "frequency", "monetary")


def customer_clusters(sales: DataFrame, k: int = 4, seed: int = 0) -> DataFrame:
    """Cluster customers with k-means on standardised, log-transformed RFM features.

    Clusters are numbered from lowest to highest spend, so cluster IDs keep their meaning when the
    model is retrained.
    """
    customers = rfm(sales).dropna(subset="recency_days")
    log_features = [F.log1p(name) for name in _RFM_COLUMNS]
    stats = customers.agg(
        *(F.struct(F.avg(x), F.stddev_pop(x)) for x in log_features)
    ).first()
    if not any(stddev for _, stddev in stats):
        return customers.withColumn("cluster", F.lit(0))
    scaled_features = [
        (x - mean) / (stddev or 1.0) for x, (mean, stddev) in zip(log_features, stats)
    ]
    training_df = customers.select(
        array_to_vector(F.array(*scaled_features)).alias("features")
    )
    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(k=k, seed=seed, maxIter=60, tol=0.005, solver="row").fit(training_df)
    centroids = sorted(
        (centroid.tolist() for centroid in model.clusterCenters()),
        key=lambda c: c[::-1],
    )
    distances = [
        sum((x - c) ** 2 for x, c in zip(scaled_features, centroid))
        for centroid in centroids
    ]
    nearest_cluster = F.array_position("distances", F.array_min("distances")) - 1
    return customers.withColumn("distances", F.array(*distances)).select(
        *customers.columns, nearest_cluster.cast("int").alias("cluster")
    )
