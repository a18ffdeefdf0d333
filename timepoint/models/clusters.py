"""K-means clustering of stops by punctuality profile."""

import logging
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, avg, count, expr, lit, var_pop

from timepoint.plans.trends import EARLY_THRESHOLD_S, LATE_THRESHOLD_S
from timepoint.schemas import STOP_KEY
from timepoint.workspace import materialize

logger = logging.getLogger(__name__)

SLIGHTLY_LATE_S = 120

SHARE_CONDITIONS = {
    "early_share": f"delay_seconds < {EARLY_THRESHOLD_S}",
    "on_time_share": f"delay_seconds BETWEEN {EARLY_THRESHOLD_S} AND {SLIGHTLY_LATE_S}",
    "behind_share": f"delay_seconds > {SLIGHTLY_LATE_S} AND delay_seconds <= {LATE_THRESHOLD_S}",
    "late_share": f"delay_seconds > {LATE_THRESHOLD_S}",
}


@dataclass(frozen=True)
class ClusteringResult:
    """Stops with their ``cluster`` assignment, and each cluster's size and mean profile."""

    stops: DataFrame
    clusters: list[Row]


def build_stop_profiles(arrivals: DataFrame) -> DataFrame:
    """Compute each stop's shares of early, on-time, slightly late and late arrivals."""
    shares = (
        expr(f"avg(int({condition}))").alias(name)
        for name, condition in SHARE_CONDITIONS.items()
    )
    valid_arrivals = arrivals.filter("delay_seconds IS NOT NULL")
    return valid_arrivals.groupBy(STOP_KEY).agg(count("*").alias("arrivals"), *shares)


def cluster_profiles(
    profiles: DataFrame,
    num_clusters: int = 5,
    target_cost_ratio: float = 0.3,
    max_attempts: int = 12,
) -> ClusteringResult:
    """Cluster stop profiles with k-means, weighting all stops equally.

    K-means can converge to a poor local optimum, so it is restarted with a new seed until the fraction of
    unexplained variance is at most ``target_cost_ratio``. After ``max_attempts``, the best model is used.
    """
    profiles = materialize(profiles)
    variance = sum(var_pop(name) for name in SHARE_CONDITIONS)
    total_sum_of_squares = profiles.agg(count("*") * variance).first()[0]
    if total_sum_of_squares:
        features = profiles.withColumn(
            "features", array_to_vector(array(*SHARE_CONDITIONS))
        )
        model = _fit_best_k_means(
            features,
            num_clusters,
            target_cost_ratio * total_sum_of_squares,
            max_attempts,
        )
        stops = model.transform(features).drop("features")
    else:
        stops = profiles.withColumn("cluster", lit(0))

    means = (avg(name).alias(name) for name in SHARE_CONDITIONS)
    summary = sorted(
        stops.groupBy("cluster")
        .agg(count("*").alias("stops"), *means)
        .take(num_clusters)
    )
    for cluster in summary:
        logger.info("punctuality cluster %s", cluster.asDict())
    return ClusteringResult(stops, summary)


def _fit_best_k_means(
    features: DataFrame, num_clusters: int, target_cost: float, max_attempts: int
) -> KMeansModel:
    models = []
    for seed in range(max_attempts):
        models.append(
            KMeans(k=num_clusters, seed=seed, tol=0.002, predictionCol="cluster").fit(
                features
            )
        )
        if models[-1].summary.trainingCost <= target_cost:
            break
    return min(models, key=lambda model: model.summary.trainingCost)
