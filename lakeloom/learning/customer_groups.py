"""Behavioral customer segmentation using k-means clustering."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, log1p

from lakeloom.sources.scratch import materialize

BEHAVIOR_FEATURES = [
    "lifetime_sales",
    "order_count",
    "support_ticket_count",
    "critical_ticket_count",
]


def cluster_customers(
    profiles_df: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each customer to a cluster (``group_no``), with clusters numbered in ascending order of sales.

    Features are log-transformed and standardized so that a few very large accounts do not dominate.
    """
    features_df = materialize(
        profiles_df.select(
            "customer_id",
            *[log1p(column).alias(column) for column in BEHAVIOR_FEATURES]
        )
    )
    if features_df.isEmpty():
        return features_df.select("customer_id", lit(1).alias("group_no"))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=BEHAVIOR_FEATURES, outputCol="point"),
            StandardScaler(inputCol="point", outputCol="features", withMean=True),
            # One initialization step per cluster finds enough distinct centers even if most customers are similar.
            KMeans(
                k=num_clusters,
                seed=seed,
                initSteps=num_clusters,
                maxIter=100,
                tol=0.005,
            ),
        ]
    ).fit(features_df)

    centers = [tuple(center) for center in model.stages[-1].clusterCenters()]
    cluster_ranks = lit([sorted(centers).index(center) + 1 for center in centers])
    return model.transform(features_df).select(
        "customer_id", cluster_ranks[col("prediction")].alias("group_no")
    )
