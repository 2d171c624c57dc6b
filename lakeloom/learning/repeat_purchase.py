"""Repeat purchase prediction: logistic regression on recency and frequency, backtested on the latest orders."""

from itertools import compress

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    median,
    when,
)

from lakeloom.sources.scratch import materialize

# Significance threshold, in standard errors, for the association between inactivity and churn in a short history.
_MIN_SUPPORT = 3
_LOOKBACK_DAYS = (30, 90, 180, 365)
_FEATURES = {
    "years_silent": "days_silent / 365",
    "log_days_silent": "log1p(days_silent)",
    "log_days_known": "log1p(days_known)",
    "log_orders": "log1p(orders)",
    # Churn signal: days since the last order, relative to the customer's typical interval between orders.
    "log_gaps_missed": "log1p(days_silent * orders / (days_known - days_silent + 90))",
    **{f"log_orders_{days}": f"log1p(orders_{days})" for days in _LOOKBACK_DAYS},
}


def backtest_repeat_purchase(orders: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Predict repeat purchases as of ``horizon_days`` before the latest order, and include the actual outcomes.

    The model is trained on a snapshot one horizon earlier, whose labels were all known at the cutoff. Orders
    after the cutoff only determine ``bought_again``. If that would leave less than half of the known orders
    for computing features, training uses a shorter horizon and a simpler model. That model tends to
    underestimate probabilities, since a short history cannot distinguish infrequent buyers from churned ones.
    """
    order_days = materialize(
        orders.selectExpr("customer_id", "unix_date(order_date) AS day").dropna()
    )
    cutoff = (order_days.agg(F.max("day")).first()[0] or 0) - horizon_days
    median_age = (
        order_days.filter(col("day") <= cutoff)
        .agg(median(cutoff - col("day")))
        .first()[0]
    )
    training_days = min(horizon_days, max(int(median_age or 0), 1))
    histories = materialize(
        _build_customer_histories(
            order_days, {cutoff - training_days: training_days, cutoff: horizon_days}
        )
    )
    examples = histories.selectExpr(
        "*", *[f"{formula} AS {name}" for name, formula in _FEATURES.items()]
    )

    train_df = examples.filter(col("as_of") < cutoff)
    test_df = examples.filter(col("as_of") == cutoff)
    features = _select_usable_features(
        train_df, recency_only=training_days < horizon_days
    )
    predictions = (
        _predict_with_model(train_df, test_df, features)
        if features
        else _predict_from_recency(test_df)
    )
    return predictions.selectExpr(
        "customer_id",
        "date_from_unix_date(as_of - days_silent) AS last_known_order",
        "bought_again",
        "probability",
    )


def _build_customer_histories(
    order_days: DataFrame, horizons: dict[int, int]
) -> DataFrame:
    """Aggregate each existing customer's orders up to each as-of day, and label repeat purchases within its horizon."""
    horizon_map = map_from_arrays(lit(list(horizons)), lit(list(horizons.values())))
    exploded = order_days.select("*", explode(horizon_map).alias("as_of", "horizon"))
    age = when(col("day") <= col("as_of"), col("as_of") - col("day"))
    return (
        exploded.groupBy("customer_id", "as_of")
        .agg(
            F.min(age).alias("days_silent"),
            F.max(age).alias("days_known"),
            count(age).alias("orders"),
            *[count_if(age < days).alias(f"orders_{days}") for days in _LOOKBACK_DAYS],
            bool_or((col("day") - col("as_of")).between(1, col("horizon"))).alias(
                "bought_again"
            ),
        )
        .filter("orders > 0")
    )


def _select_usable_features(train_df: DataFrame, recency_only: bool) -> list[str]:
    """Return the features usable for training, or an empty list if all rows have the same label.

    With a short history, counts and ages at the cutoff fall far outside the training range. Only recency
    generalizes, and only if longer inactivity is significantly associated with fewer repeat purchases.
    """
    trend_expr = expr(
        "try_divide(covar_pop(log_days_silent, double(bought_again)), stddev_pop(log_days_silent))"
    )
    variance_checks = [F.max(name) > F.min(name) for name in _FEATURES]
    total, positives, trend, *has_variance = train_df.agg(
        count("*"), count_if("bought_again"), trend_expr, *variance_checks
    ).first()
    if positives in (0, total):
        return []
    if recency_only:
        standard_error = (positives * (total - positives) / total**3) ** 0.5
        return (
            ["log_days_silent"] if (trend or 0) < -_MIN_SUPPORT * standard_error else []
        )
    # A constant feature is collinear with the intercept and would prevent the fit from converging.
    return list(compress(_FEATURES, has_variance))


def _predict_with_model(
    train_df: DataFrame, test_df: DataFrame, features: list[str]
) -> DataFrame:
    # With so few features, Newton's method converges in a few iterations, whereas a gradient method needs dozens.
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=1e-3, tol=1e-2, predictionCol="probability"
    )
    pipeline = Pipeline(
        stages=[VectorAssembler(inputCols=features, outputCol="features"), regression]
    )
    return pipeline.fit(
        train_df.withColumn("label", col("bought_again").cast("double"))
    ).transform(test_df)


def _predict_from_recency(test_df: DataFrame) -> DataFrame:
    """Score with a fallback heuristic: the odds are even at the median recency and fall inversely with inactivity."""
    smoothed_median = 1 + (test_df.agg(median("days_silent")).first()[0] or 0)
    return test_df.withColumn(
        "probability", smoothed_median / (smoothed_median + 1 + col("days_silent"))
    )
