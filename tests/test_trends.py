"""Test retention and support trends against manually calculated values."""

from datetime import date

import pytest

from lakeloom.trends.retention import compute_cohort_retention, compute_sales_bridge
from lakeloom.trends.support import compute_daily_backlog, compute_resolution_times
from tests.support import make_df, collect_sorted_rows


def march(day: int | None) -> date | None:
    return day and date(2026, 3, day)


@pytest.fixture(scope="module")
def buyers(spark):
    orders = [
        ("grows", date(2024, 1, 31), 10.0),
        ("grows", date(2024, 1, 1), 0.1),
        ("grows", date(2025, 1, 15), 30.0),
        ("returns", date(2024, 1, 2), 100.0),
        ("returns", date(2026, 2, 1), 7.0),
        ("shrinks", date(2025, 12, 31), 50.0),
        ("shrinks", date(2026, 1, 1), 20.0),
        ("leaves", date(2024, 1, 9), 5.0),
        ("leaves", None, 1000.0),
        ("unknown", date(2027, 1, 1), 1000.0),
        (None, date(2024, 1, 1), 1000.0),
    ]
    customers = [
        ("grows", "Civic"),
        ("returns", "Civic"),
        ("shrinks", "Civic"),
        ("leaves", None),
        ("idle", "Other"),
    ]
    return (
        make_df(
            spark, "customer_id string, order_date date, sales_amount double", orders
        ),
        make_df(spark, "customer_id string, segment string", customers),
    )


@pytest.fixture(scope="module")
def tickets(spark):
    major_ticket_days = [(1, 1), (1, 2), (1, 5), (2, 5), (2, None), (4, 3), (None, 9)]
    rows = [
        ("Major", march(opened), march(closed)) for opened, closed in major_ticket_days
    ] + [(None, march(7), None)]
    return make_df(spark, "priority string, opened_date date, closed_date date", rows)


def test_cohort_retention_counts_distinct_customers_per_calendar_month(buyers):
    assert collect_sorted_rows(compute_cohort_retention(*buyers)) == [
        (date(2024, 1, 1), 0, 3, 3, 1.0, 115.1),
        (date(2024, 1, 1), 12, 3, 1, 1 / 3, 30.0),
        (date(2024, 1, 1), 25, 3, 1, 1 / 3, 7.0),
        (date(2025, 12, 1), 0, 1, 1, 1.0, 50.0),
        (date(2025, 12, 1), 1, 1, 1, 1.0, 20.0),
    ]


def test_sales_bridge_reconciles_year_over_year_sales(buyers):
    assert collect_sorted_rows(compute_sales_bridge(*buyers)) == [
        ("Civic", 2024, 0, 110.1, 0, 0, 0, 0, 110.1, None),
        ("Civic", 2025, 110.1, 50, 0, 19.9, 0, -100, 80, pytest.approx(30 / 110.1)),
        ("Civic", 2026, 80, 0, 7, 0, -30, -30, 27, 0.25),
        (None, 2024, 0, 5, 0, 0, 0, 0, 5, None),
        (None, 2025, 5, 0, 0, 0, 0, -5, 0, 0),
    ]


def test_backlog_carries_forward_on_days_without_activity(tickets):
    assert collect_sorted_rows(compute_daily_backlog(tickets)) == [
        ("Major", march(1), 3, 1, 2),
        ("Major", march(2), 2, 1, 3),
        ("Major", march(3), 0, 0, 3),
        ("Major", march(4), 0, 0, 3),
        ("Major", march(5), 0, 2, 1),
        (None, march(7), 1, 0, 1),
    ]


def test_resolution_time_percentiles_are_not_interpolated(tickets):
    assert collect_sorted_rows(compute_resolution_times(tickets)) == [
        ("Major", 4, 2.0, 1, 4, 4)
    ]
