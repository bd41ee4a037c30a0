"""Customer segmentation by recency, order count and revenue (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import year_bounds
from tillhouse.reports.customer_value import rfm_measures
from tillhouse.runtime import materialize

_MEASURES = ("recency_days", "order_count", "revenue")


def segment_customers(
    orders: DataFrame, year: int, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Cluster the year's customers with k-means. Segments are numbered from 0 in ascending order of revenue.

    The features are heavy-tailed, so they are log-transformed and standardized before clustering.
    """
    customers = materialize(rfm_measures(orders, *year_bounds(year)))
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in _MEASURES
    ]
    count, means, stddevs = customers.agg(
        F.count("*"),
        F.array(*map(F.avg, log_features)),
        F.array(*map(F.stddev_pop, log_features)),
    ).first()
    if not count:
        return customers.withColumn("segment", F.lit(0))

    scaled = [
        (value - mean) / (stddev or 1.0)
        for value, mean, stddev in zip(log_features, means, stddevs)
    ]
    features_df = customers.select(array_to_vector(F.array(*scaled)).alias("features"))
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.005).fit(features_df)
    centroids = sorted(
        model.clusterCenters(),
        key=lambda centroid: centroid[_MEASURES.index("revenue")],
    )
    distances = F.array(
        *(
            sum(F.pow(x - float(coord), 2) for x, coord in zip(scaled, centroid))
            for centroid in centroids
        )
    )
    return customers.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )
