"""Store segmentation by market penetration and delivery time."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.reports.stores import store_totals
from starmart.session import materialize
from starmart.warehouse.star import Star

Centres = list[list[float]]

_TOLERANCE = 1e-3


def cluster_stores(star: Star, num_segments: int = 4) -> DataFrame:
    """Cluster stores with k-means. Segments are numbered from 1 by ascending penetration.

    Penetration is log-transformed because it spans orders of magnitude. Both features are
    standardised so that neither dominates the distance.
    """
    stores = materialize(
        store_totals(star)
        .filter("items_sum > 0 AND city_population > 0 AND days_total_count > 0")
        .select(
            "store_code",
            (F.col("items_sum") * 1000.0 / F.col("city_population")).alias(
                "items_per_thousand"
            ),
            (F.col("days_total_sum") / F.col("days_total_count")).alias(
                "avg_days_total"
            ),
        )
    )
    feature_cols = [F.log("items_per_thousand"), F.col("avg_days_total")]
    stats = stores.agg(
        *(F.struct(F.avg(col), F.stddev_pop(col)) for col in feature_cols)
    ).first()
    scaled_cols = (
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(feature_cols, stats, strict=True)
    )
    points = stores.withColumn("point", F.array(*scaled_cols))
    k = points.select("point").distinct().limit(num_segments).count()
    if k < 2:
        return stores.withColumn("segment", F.lit(1))

    features = points.select(array_to_vector(F.col("point")).alias("features"))
    model = KMeans(k=k, seed=0, initSteps=3, maxIter=300, tol=_TOLERANCE).fit(features)
    centres = [centre.tolist() for centre in model.clusterCenters()]
    if sum(size > 0 for size in model.summary.clusterSizes) < k:
        centres = reseed_empty_clusters(points, centres, k)
    segment = _nearest_centre(sorted(centres))["centre"] + 1
    return points.select(*stores.columns, segment.alias("segment"))


def reseed_empty_clusters(points: DataFrame, centres: Centres, k: int) -> Centres:
    """Continue k-means until it converges with ``k`` non-empty clusters.

    An empty cluster is reseeded at the point farthest from its nearest centre. Like every other
    step, this lowers the sum of squares, so the loop terminates given enough distinct points.
    """
    while True:
        by_centre = points.groupBy(_nearest_centre(centres)["centre"].alias("centre"))
        means = by_centre.agg(
            F.array(*(F.avg(F.get("point", i)) for i in range(len(centres[0]))))
        )
        prev_centres, centres = centres, [mean for _, mean in sorted(means.collect())]
        if len(centres) < k:
            centres.append(
                points.agg(
                    F.max_by("point", _nearest_centre(centres)["distance"])
                ).first()[0]
            )
        elif max(map(math.dist, prev_centres, centres)) < _TOLERANCE:
            return prev_centres


def _nearest_centre(centres: Centres) -> Column:
    """Return the squared ``distance`` and index (``centre``) of the centre nearest to ``point``."""

    def build_candidate(centre: Column, index: Column) -> Column:
        squared_diffs = F.zip_with("point", centre, lambda a, b: (a - b) * (a - b))
        distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        return F.struct(distance.alias("distance"), index.alias("centre"))

    return F.array_min(F.transform(F.lit(centres), build_candidate))
