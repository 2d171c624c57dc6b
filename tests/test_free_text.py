"""Tests for answering an extract's free-text questions, with brute-force pandas reference helpers."""

import re

import pandas as pd
import pyarrow.parquet as pq
import pytest

from lakeloom.assistant.queries import ask_free_text

# Maps each phrase to a (column, aggregation) pair in the sales summary, falling back to customer 360.
SALES_METRICS = {
    "total sales": ("total_sales", "sum"),
    "order count": ("order_count", "sum"),
    "active customers": ("active_customers", "sum"),
    "average discount pct": ("average_discount_pct", "mean"),
}
CUSTOMER_METRICS = {
    "lifetime sales": ("lifetime_sales", "sum"),
    "order count": ("order_count", "sum"),
    "support tickets": ("support_ticket_count", "sum"),
    "critical tickets": ("critical_ticket_count", "sum"),
    "average satisfaction": ("average_satisfaction_score", "mean"),
    "customer count": ("customer_id", "count"),
}
GROUP_BY_COLUMNS = {
    "customer": "customer_id",
    "countr": "country",
    "industr": "industry",
    "segment": "segment",
    "categor": "category",
    "sales region": "sales_region",
}
SIMPLE_QUESTION_PATTERN = re.compile(
    r"(?:show |list the |what is the |what were the )?(?:top (?P<top>\d+) (?P<ranked>{groups})\w* by )?"
    r"(?P<figure>{figures})(?: by (?P<group>{groups})\w*)?(?: in (?P<year>\d+))?".format(
        groups="|".join(GROUP_BY_COLUMNS),
        figures="|".join(SALES_METRICS | CUSTOMER_METRICS),
    )
)


def rank_groups_by_metric(
    df: pd.DataFrame, group_col: str | None, metric_col: str, agg_func: str
) -> pd.DataFrame:
    values = df.groupby(
        df[group_col] if group_col else pd.Series(None, df.index, float), dropna=False
    )[metric_col].agg(agg_func)
    metrics_df = pd.DataFrame(
        {"group": values.index.astype(object), "value": values.to_numpy(float)}
    )
    return metrics_df.assign(key=metrics_df.value.round(6)).sort_values(
        ["key", "group"], ascending=[False, True]
    )


def test_empty_extract_returns_no_answers(spark, empty_extract):
    assert ask_free_text(spark, empty_extract).isEmpty()
