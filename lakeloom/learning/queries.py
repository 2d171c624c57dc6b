"""Queries that train and apply each model on the extract in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from lakeloom.learning.customer_groups import cluster_customers
from lakeloom.learning.repeat_purchase import backtest_repeat_purchase
from lakeloom.learning.satisfaction import predict_recent_scores
from lakeloom.medallion.tables import Medallion


def learn_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of five clusters based on order and support behavior."""
    return cluster_customers(Medallion.of_extract(spark, data_dir).customer_360)


def learn_repeat_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted probability of ordering in the last 90 days, with the actual outcome."""
    return backtest_repeat_purchase(
        Medallion.of_extract(spark, data_dir).customer_orders
    )


def learn_ticket_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a satisfaction score for each ticket opened in the last 90 days."""
    return predict_recent_scores(Medallion.of_extract(spark, data_dir).support_tickets)
