"""Customer segmentation with k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, count, lit, log1p, stddev_pop

from tillroll.sources.scratch import stage

FEATURES = ("recency_days", "purchases", "spent")

# A log-transformed feature with a standard deviation below this is constant up to rounding error.
_MIN_DEVIATION = 1e-9


def segment_customers(
    rfm_df: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add a `segment` from 0 to `num_segments - 1` to the output of `customers.compute_rfm_values`.

    All three features are long-tailed, so they are log-transformed and standardized to zero mean
    and unit variance before clustering.
    """
    customers_df = stage(rfm_df)
    log_features = [log1p(name) for name in FEATURES]
    row_count, means, stddevs = customers_df.agg(
        count("*"),
        array(*map(avg, log_features)),
        array(*map(stddev_pop, log_features)),
    ).first()
    if row_count == 0:
        return customers_df.withColumn("segment", lit(0))
    scaled_features = (
        (feature - mean) / stddev if stddev > _MIN_DEVIATION else lit(0.0)
        for feature, mean, stddev in zip(log_features, means, stddevs)
    )
    features_df = customers_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.005, predictionCol="segment"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
