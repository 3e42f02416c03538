"""k-means clustering of low-dimensional vectors, fitted with Spark ML on the full dataset."""

import warnings
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landfall.operators.joins import skew_safe_join
from landfall.runtime.scratch import materialize
from landfall.runtime.session import run_concurrently

# k-means is sensitive to initialization, so keep the best of several runs.
RESTARTS = 8
MAX_PASSES = 300


def k_means(
    points: DataFrame, k: int, restarts: int = RESTARTS, max_iter: int = MAX_PASSES
) -> DataFrame:
    """Cluster points by `vector` and add a 0-based `cluster` column.

    Produces `k` clusters, or one per distinct vector if there are fewer. Duplicate vectors are fitted as one point
    weighted by their count. Warns if the best run did not converge within `max_iter` or left a cluster empty.
    """
    weighted = materialize(
        points.groupBy("vector").agg(expr("double(count(*)) AS weight"))
    )
    if weighted.count() <= k:
        assignments = weighted.selectExpr(
            "vector", "row_number() OVER (ORDER BY vector) - 1 AS cluster"
        )
        return skew_safe_join(points, assignments, ["vector"]).select(
            *points.columns, "cluster"
        )

    def fit_model(seed: int) -> KMeansModel:
        estimator = KMeans(
            k=k,
            seed=seed,
            initSteps=3,
            maxIter=max_iter,
            weightCol="weight",
            predictionCol="cluster",
        )
        return estimator.fit(weighted.withColumn("features", array_to_vector("vector")))

    def has_no_empty_clusters(model: KMeansModel) -> bool:
        return sum(map(bool, model.summary.clusterSizes)) == k

    models = run_concurrently(
        points.sparkSession, *(partial(fit_model, seed) for seed in range(restarts))
    )
    models.sort(key=lambda model: model.summary.trainingCost)
    best_model = next(filter(has_no_empty_clusters, models), models[0])
    if best_model.summary.numIter >= max_iter or not has_no_empty_clusters(best_model):
        warnings.warn(
            f"k-means did not settle on {k} clusters in {max_iter} passes",
            RuntimeWarning,
            stacklevel=2,
        )
    return best_model.transform(
        points.withColumn("features", array_to_vector("vector"))
    ).drop("features")
