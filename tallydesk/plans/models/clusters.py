"""K-means clustering of precincts by voting pattern."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.operators.materialize import checkpoint_to_storage
from tallydesk.plans.precincts.counts import read_reported_precincts
from tallydesk.session import resolve_output_dir
from tallydesk.sinks.tables import save_model, save_table
from tallydesk.sources.state_feed import PRECINCT_KEY

N_CLUSTERS = 4
MIN_VOTES = 20
FEATURE_COLUMNS = ("log_votes", "dem_share", "other_share")

# Four centroids leave about 53% of the variance unexplained in 3D data with no cluster structure. A clearly
# worse fit has probably assigned a centroid to a few outliers, so it is retried with a different seed.
GOOD_FIT_THRESHOLD = 0.56
MAX_INITIALIZATIONS = 5


def precinct_clusters(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None, seed: int = 2020
) -> DataFrame:
    """Assign precincts to four k-means clusters by size, Democratic share and minor-party share.

    Features are standardized first. Saves their statistics to `scaling` and the fitted model to `model`.
    """
    output_dir = resolve_output_dir(spark, out_dir, "precinct_clusters")
    total_votes = F.col("total_votes")
    precincts = checkpoint_to_storage(
        read_reported_precincts(spark, data_dir, MIN_VOTES).select(
            *PRECINCT_KEY,
            F.log(total_votes).alias("log_votes"),
            (F.col("dem_votes") / total_votes).alias("dem_share"),
            (
                (total_votes - F.col("dem_votes") - F.col("gop_votes")) / total_votes
            ).alias("other_share"),
        )
    )
    has_variance = F.min("value") < F.max("value")
    scaling = (
        precincts.unpivot([], list(FEATURE_COLUMNS), "feature", "value")
        .groupBy("feature")
        .agg(
            F.avg("value").alias("mean"),
            F.when(has_variance, F.stddev_pop("value")).alias("deviation"),
        )
    )
    stats = {
        row.feature: row
        for row in save_table(scaling, f"{output_dir}/scaling").take(
            len(FEATURE_COLUMNS)
        )
    }
    n_varying_features = sum(1 for row in stats.values() if row.deviation)
    if not n_varying_features:
        return precincts.withColumn("cluster_no", F.lit(0))

    scaled_features = [
        (
            (F.col(name) - stats[name].mean) / stats[name].deviation
            if stats[name].deviation
            else F.lit(0.0)
        )
        for name in FEATURE_COLUMNS
    ]
    features_df = precincts.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = _fit_best_model(
        features_df, seed, total_squares=n_varying_features * precincts.count()
    )
    save_model(model, f"{output_dir}/model")
    return model.transform(features_df).drop("features")


def _fit_best_model(
    features_df: DataFrame, seed: int, total_squares: float
) -> KMeansModel:
    models = []
    for attempt in range(MAX_INITIALIZATIONS):
        kmeans = KMeans(
            k=N_CLUSTERS,
            predictionCol="cluster_no",
            seed=seed + attempt,
            maxIter=100,
            tol=0.01,
        )
        models.append(kmeans.fit(features_df))
        if models[-1].summary.trainingCost <= GOOD_FIT_THRESHOLD * total_squares:
            break
    return min(models, key=lambda model: model.summary.trainingCost)
