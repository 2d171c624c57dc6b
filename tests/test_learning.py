"""Tests that the models beat simple baselines on holdout data without label leakage."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from lakeloom.learning import queries
from lakeloom.learning.customer_groups import BEHAVIOR_FEATURES, cluster_customers
from lakeloom.learning.repeat_purchase import backtest_repeat_purchase
from lakeloom.learning.satisfaction import predict_recent_scores
from tests.support import (
    assert_same_table,
    make_df,
    collect_sorted_rows,
    run_reference_sql,
)

HOLDOUT_PERIOD = timedelta(days=90)


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def within_cluster_sum_of_squares(points: pd.DataFrame, cluster_labels) -> float:
    return (
        ((points - points.groupby(cluster_labels).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )


@pytest.mark.parametrize("distinct_points", [1, 3, 5])
def test_outlier_customers_get_their_own_clusters(spark, distinct_points):
    features = {
        column: when(col("id") < distinct_points, col("id")).otherwise(0)
        for column in BEHAVIOR_FEATURES
    }
    profiles_df = spark.range(500).withColumns({**features, "customer_id": col("id")})
    cluster_sizes = collect_sorted_rows(
        cluster_customers(profiles_df).groupBy("group_no").count()
    )
    assert cluster_sizes == [
        (1, 501 - distinct_points),
        *[(cluster, 1) for cluster in range(2, distinct_points + 1)],
    ]


@pytest.fixture(scope="module")
def orders(medium_extract) -> pd.DataFrame:
    query = "SELECT customer_id, order_date FROM result WHERE order_date IS NOT NULL"
    return run_reference_sql(
        "silver_customer_orders", medium_extract, query
    ).to_pandas()


@pytest.fixture(scope="module")
def backtest(spark, medium_extract):
    return queries.learn_repeat_purchase(spark, medium_extract).toArrow()


def test_repeat_purchase_model_beats_recency_and_constant_baselines(backtest):
    result = backtest.to_pandas(date_as_object=False)
    labels = result.bought_again
    assert compute_roc_auc(result.probability, labels) > compute_roc_auc(
        result.last_known_order, labels
    )
    assert ((result.probability - labels) ** 2).mean() < labels.var(ddof=0)


def generate_order_history(days: int, orders_per_customer: int) -> list[tuple]:
    """Generate orders for 4,000 customers, of whom half stay active and half churn by the cutoff."""
    rng = np.random.default_rng(days)
    cutoff = days - HOLDOUT_PERIOD.days
    history = []
    for customer_id in range(4000):
        last_day = (
            cutoff - min(rng.poisson(cutoff / 8), cutoff)
            if customer_id % 2
            else rng.integers(cutoff + 1)
        )
        order_days = [
            last_day,
            *rng.integers(last_day + 1, size=orders_per_customer - 1),
            *[days] * (customer_id % 2),
        ]
        history += [
            (str(customer_id), date(2026, 1, 1) + timedelta(int(day)))
            for day in order_days
        ]
    return history


@pytest.mark.parametrize(
    ("days", "orders_each"), [(120, 5), (170, 5), (185, 5), (170, 1), (95, 2)]
)
def test_model_matches_recency_and_beats_constant_baseline_on_short_histories(
    spark, days, orders_each
):
    history_df = make_df(
        spark,
        "customer_id string, order_date date",
        generate_order_history(days, orders_each),
    )
    result = (
        backtest_repeat_purchase(history_df).toArrow().to_pandas(date_as_object=False)
    )
    labels = result.bought_again
    recency_auc = compute_roc_auc(result.last_known_order, labels)
    assert (
        recency_auc >= 0.7
        and compute_roc_auc(result.probability, labels) >= recency_auc - 0.01
    )
    assert ((result.probability - labels) ** 2).mean() < labels.var(ddof=0)


@pytest.fixture(scope="module")
def tickets(medium_extract):
    query = """
        SELECT *, opened_date > (SELECT max(opened_date) - 90 FROM result) AS recent
        FROM result WHERE opened_date IS NOT NULL
    """
    return run_reference_sql("silver_support_tickets", medium_extract, query)


@pytest.fixture(scope="module")
def predicted_scores(spark, medium_extract):
    return queries.learn_ticket_satisfaction(spark, medium_extract).toArrow()


def test_satisfaction_model_beats_wait_time_baseline(tickets, predicted_scores):
    scored = tickets.to_pandas(date_as_object=False).merge(
        predicted_scores.to_pandas(), how="outer", validate="1:1"
    )
    assert (scored.predicted_score.between(1, 5) == scored.recent).all()
    scored["wait"] = (
        (scored.closed_date - scored.opened_date).dt.days.clip(0, 14).fillna(-1)
    )
    rated = scored[scored.satisfaction_score.between(1, 5)]
    training = rated[~rated.recent]
    holdout = rated[rated.recent]
    baseline = holdout.wait.map(training.groupby("wait").satisfaction_score.mean())

    def compute_mse(predictions: pd.Series) -> float:
        return ((predictions - holdout.satisfaction_score) ** 2).mean()

    assert compute_mse(holdout.predicted_score) < compute_mse(baseline)


def test_holdout_scores_do_not_leak_into_predictions(spark, tickets, predicted_scores):
    masked_score = when(~col("recent"), col("satisfaction_score"))
    predictions_df = predict_recent_scores(
        spark.createDataFrame(tickets).withColumn("satisfaction_score", masked_score)
    )
    assert_same_table(
        predictions_df.drop("satisfaction_score").toArrow(),
        predicted_scores.drop_columns("satisfaction_score"),
    )


@pytest.mark.parametrize(
    ("query", "rows", "lowest", "highest"),
    [
        (queries.learn_customer_groups, 10, 1, 5),
        (queries.learn_repeat_purchase, 4, 0, 1),
        (queries.learn_ticket_satisfaction, 2, 1, 5),
    ],
)
def test_models_handle_small_and_empty_inputs(
    spark, odd_extract, empty_extract, query, rows, lowest, highest
):
    assert [
        lowest <= row[-1] <= highest for row in query(spark, odd_extract).collect()
    ] == [True] * rows
    assert query(spark, empty_extract).isEmpty()
