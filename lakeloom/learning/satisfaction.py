"""Customer satisfaction prediction for recent tickets, whether rated or not.

The model adds three effects to the mean score: resolution time, priority and category given resolution
time, and customer. Each effect is the mean residual after the previous ones, shrunk towards zero for
groups with few ratings. Fitting takes one aggregation per effect, regardless of the number of customers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, expr, lit, unix_date, when

from lakeloom.operators.joins import broadcast_if_small, dimension_join, null_safe_join
from lakeloom.sources.scratch import materialize

LOWEST_SCORE, HIGHEST_SCORE = 1, 5

# Resolution times are capped at this value, so all slower tickets share one bucket.
_LONGEST_WAIT_DAYS = 14

# Each effect's grouping columns and prior weight (the rating count at which the effect is shrunk by half).
_TICKET_EFFECTS = ((["wait_days"], 1), (["wait_days", "priority", "category"], 8))
_CUSTOMER_EFFECT = (["customer_id"], 2)


def predict_recent_scores(tickets: DataFrame, recent_days: int = 90) -> DataFrame:
    """Return a ``predicted_score`` for each ticket opened in the last ``recent_days``, training on older tickets."""
    days_to_close = datediff("closed_date", "opened_date")
    wait_days = (
        when(days_to_close < 0, 0)
        .when(days_to_close > _LONGEST_WAIT_DAYS, _LONGEST_WAIT_DAYS)
        .otherwise(days_to_close)
    )
    enriched = tickets.withColumns(
        {"wait_days": wait_days, "day": unix_date("opened_date")}
    )
    examples = materialize(
        enriched.drop("opened_date", "closed_date").dropna(subset="day")
    )
    cutoff = (examples.agg(F.max("day")).first()[0] or 0) - recent_days

    train_df = examples.filter(
        (col("day") <= cutoff)
        & col("satisfaction_score").between(LOWEST_SCORE, HIGHEST_SCORE)
    )
    mean = (
        train_df.agg(avg("satisfaction_score")).first()[0]
        or (LOWEST_SCORE + HIGHEST_SCORE) / 2
    )
    train_df = train_df.withColumn("estimate", lit(mean))
    recent_df = examples.filter(col("day") > cutoff).withColumn("estimate", lit(mean))

    for group_cols, prior_weight in _TICKET_EFFECTS:
        effect = broadcast_if_small(
            materialize(_fit_effect(train_df, group_cols, prior_weight))
        )
        train_df, recent_df = (
            _apply_effect(null_safe_join(df, effect, group_cols, "left"))
            for df in (train_df, recent_df)
        )
    effect = _fit_effect(train_df, *_CUSTOMER_EFFECT)
    recent_df = _apply_effect(
        dimension_join(
            recent_df, effect, "customer_id", "left", row_id="ticket_id", probe=examples
        )
    )
    clamped_score = (
        f"least(greatest(estimate, {LOWEST_SCORE}), {HIGHEST_SCORE}) AS predicted_score"
    )
    return recent_df.selectExpr("ticket_id", "satisfaction_score", clamped_score)


def _fit_effect(
    train_df: DataFrame, group_cols: list[str], prior_weight: int
) -> DataFrame:
    residual_sum = F.sum(col("satisfaction_score") - col("estimate"))
    return train_df.groupBy(group_cols).agg(
        (residual_sum / (count("*") + prior_weight)).alias("effect")
    )


def _apply_effect(df: DataFrame) -> DataFrame:
    return df.withColumn("estimate", expr("estimate + coalesce(effect, 0)")).drop(
        "effect"
    )
