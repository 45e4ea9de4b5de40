"""Client segmentation by card usage, providing peer groups for detecting unusual behaviour."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.amounts import total
from nightledger.runtime import materialize, create_single_row_df
from nightledger.sources.warehouse import Batch

SCALING_TABLE = "segment_scaling"
CENTRES_TABLE = "segment_centres"

# Client features, before each is standardized to mean 0 and standard deviation 1.
FEATURE_EXPRESSIONS = {
    "activity": "ln(transactions)",
    "size": "ln(1 + mean_amt)",
    "withdrawals": "withdraw_share",
    "rejects": "reject_share",
}
MAX_KMEANS_ATTEMPTS = 10


def build_client_profiles(resolved_df: DataFrame) -> DataFrame:
    """Return each client's transaction count, mean absolute amount, and withdrawal and rejection rates."""
    return (
        resolved_df.filter("client_id IS NOT NULL")
        .groupBy("client_id")
        .agg(
            F.expr("count(*) AS transactions"),
            (total(F.abs("amt")).cast("double") / F.count("*")).alias("mean_amt"),
            F.expr("count_if(oper_type = 'WITHDRAW') / count(*) AS withdraw_share"),
            F.expr("count_if(oper_result = 'REJECT') / count(*) AS reject_share"),
        )
    )


def segment_clients(
    batch: Batch, resolved_df: DataFrame, num_segments: int
) -> DataFrame:
    """Return client profiles with their k-means ``segment``. Write the scaling statistics and centres to ``batch``."""
    clients_df = materialize(build_client_profiles(resolved_df))
    if clients_df.isEmpty():
        return clients_df.withColumn("segment", F.lit(0))

    features_df = with_scaled_features(
        clients_df, batch.replace(SCALING_TABLE, fit_scaling(clients_df))
    )
    model = _fit_kmeans(features_df, num_segments)
    centres = F.lit([centre.tolist() for centre in model.clusterCenters()])
    batch.replace(
        CENTRES_TABLE,
        create_single_row_df(batch.spark).select(
            F.posexplode(centres).alias("segment", "centre")
        ),
    )
    return model.transform(features_df).drop("point")


def fit_scaling(clients_df: DataFrame) -> DataFrame:
    """Return one row with each feature's ``mean`` and standard deviation (``spread``, null for a constant feature)."""

    def compute_stats(feature: Column) -> Column:
        stddev = F.when(F.min(feature) < F.max(feature), F.stddev_pop(feature))
        return F.struct(F.avg(feature).alias("mean"), stddev.alias("spread"))

    return clients_df.select(
        *[
            compute_stats(F.expr(expression)).alias(name)
            for name, expression in FEATURE_EXPRESSIONS.items()
        ]
    )


def with_scaled_features(clients_df: DataFrame, scaling_df: DataFrame) -> DataFrame:
    """Add each client's standardized feature vector as ``point``."""
    stats = scaling_df.first()
    scaled_features = [
        (
            (F.expr(expression) - stats[name].mean) / stats[name].spread
            if stats[name].spread
            else F.lit(0.0)
        )
        for name, expression in FEATURE_EXPRESSIONS.items()
    ]
    return clients_df.withColumn("point", array_to_vector(F.array(scaled_features)))


def _fit_kmeans(features_df: DataFrame, num_segments: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed if a cluster is empty, unless there are too few distinct points.

    With too few distinct points, Spark's block solver fails, while the row solver returns fewer centres.
    """
    kmeans = KMeans(
        featuresCol="point",
        predictionCol="segment",
        k=num_segments,
        maxIter=200,
        tol=5e-3,
        solver="row",
    )
    for seed in range(MAX_KMEANS_ATTEMPTS):
        model = kmeans.setSeed(seed).setInitSteps(2 + seed).fit(features_df)
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        if (
            num_nonempty == num_segments
            or num_nonempty == features_df.select("point").distinct().count()
        ):
            break
    return model
