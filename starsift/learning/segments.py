"""Cluster merchants by review category distribution, so sales can use one playbook per segment."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, broadcast, col, count, lit, sqrt, struct

from starsift.operators.lookalikes import build_category_profiles
from starsift.schemas import CATEGORIES
from starsift.sources.scratch import materialize
from starsift.sources.warehouse import Warehouse


def segment_merchants(
    warehouse: Warehouse,
    reviews: DataFrame,
    num_segments: int = 6,
    min_reviews: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Return each merchant's k-means ``segment`` and its ``distance`` from the segment centroid.

    Merchants are clustered on their profile: their share of reviews in each category. The size and
    centroid (mean profile) of every segment are published as the ``segment_profiles`` report.
    """
    shares = {
        name: col("counts")[i] / col("reviews") for i, name in enumerate(CATEGORIES)
    }
    profiles = materialize(build_category_profiles(reviews, min_reviews)).withColumns(
        shares
    )
    assigned = _with_segment(profiles, num_segments, seed)

    means = assigned.groupBy("segment").agg(
        count("*").alias("merchants"), *[avg(name).alias(name) for name in CATEGORIES]
    )
    stored_means = warehouse.report("segment_profiles").overwrite(means).read()
    centroids = stored_means.select("segment", struct(*CATEGORIES).alias("centre"))

    distance = sqrt(sum((col(name) - col("centre")[name]) ** 2 for name in CATEGORIES))
    # Broadcast the centroids, which have only one row per segment.
    joined = assigned.join(broadcast(centroids), "segment")
    return joined.select("domain", "reviews", "segment", distance.alias("distance"))


def _with_segment(profiles: DataFrame, num_segments: int, seed: int) -> DataFrame:
    if len(profiles.select(*CATEGORIES).distinct().take(2)) < 2:
        return profiles.withColumn("segment", lit(1))
    points = profiles.withColumn("point", array_to_vector(array(*CATEGORIES)))
    model = KMeans(
        featuresCol="point", k=num_segments, seed=seed, maxIter=50, tol=1e-3
    ).fit(points)
    return model.transform(points).withColumn("segment", col("prediction") + 1)
