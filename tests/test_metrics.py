"""Tests for the metric model, using the small business dataset."""

from datetime import date

import pytest

from lakeloom.errors import ModelError
from lakeloom.medallion.gold import CUSTOMER_360, SALES_SUMMARY
from lakeloom.medallion.tables import Medallion
from lakeloom.metrics.calendar import aggregate_by_calendar_month
from lakeloom.metrics.drift import compute_sales_drift, compute_satisfaction_drift
from lakeloom.metrics.measures import MEASURES, look_up, get_measure_names
from lakeloom.metrics.model import MetricModel
from tests.support import assert_same_table, collect_sorted_rows


def test_totals_for_all_measures(model):
    assert model.totals(list(MEASURES)).first().asDict() == pytest.approx(
        {
            "total_sales": 520,
            # Four distinct customers placed orders, but C1 is counted in three summary rows.
            "active_customers": 6,
            "order_count": 6,
            "average_sales_per_customer": 520 / 6,
            "average_discount_pct": (0.2 + 0.5) / 5,
            "lifetime_sales": 520,
            "support_tickets": 5,
            "average_satisfaction": (4 + 1 + 2) / 3,
            "critical_tickets": 1,
            "customer_count": 5,
        }
    )


@pytest.mark.parametrize(
    ("filters", "customers"),
    [
        ({"country": []}, 5),
        ({"country": ["United States", "Kestria"]}, 4),
        ({"country": ["united states"]}, 0),
        ({"country": [None, "Kestria"]}, 2),
        ({"country": ["United States"], "segment": ["Mid Market"]}, 1),
    ],
)
def test_filters(model, filters, customers):
    assert collect_sorted_rows(
        model.query(CUSTOMER_360, measures=["customer_count"], filters=filters)
    ) == [(customers,)]


def test_filters_can_ignore_case(stored_gold):
    filters = {"country": ["UNITED states"], "sales_year": [2026]}
    sales_df = MetricModel(stored_gold, ignore_case=True).query(
        SALES_SUMMARY, ["country"], ["total_sales"], filters
    )
    assert collect_sorted_rows(sales_df) == [("United States", 290.0)]


def test_measures_are_null_when_no_rows_match(model):
    result_df = model.query(
        SALES_SUMMARY,
        measures=get_measure_names(SALES_SUMMARY),
        filters={"sales_year": [1999]},
    )
    assert collect_sorted_rows(result_df) == [(None,) * 5]


@pytest.mark.parametrize(
    ("request_", "message"),
    [
        ({"table": "orders", "by": ["channel"]}, "Unknown table"),
        ({"table": SALES_SUMMARY}, "needs a column"),
        ({"table": SALES_SUMMARY, "measures": ["profit"]}, "Unknown measures"),
        (
            {"table": SALES_SUMMARY, "measures": ["total_sales", "lifetime_sales"]},
            "cannot mix",
        ),
        (
            {
                "table": SALES_SUMMARY,
                "measures": ["total_sales"],
                "by": ["account_owner"],
            },
            "account_owner",
        ),
        (
            {
                "table": SALES_SUMMARY,
                "measures": ["total_sales"],
                "filters": {"customer_id": ["C1"]},
            },
            "customer_id",
        ),
        (
            {
                "table": SALES_SUMMARY,
                "measures": ["total_sales"],
                "filters": {"country": "Kestria"},
            },
            "list of values",
        ),
    ],
)
def test_invalid_requests_raise_model_error(
    spark, odd_extract, model, request_, message
):
    for metric_model in (model, MetricModel.of_extract(spark, odd_extract)):
        with pytest.raises(ModelError, match=message):
            metric_model.query(**request_)


def test_column_without_default_aggregate_raises_model_error(model):
    assert collect_sorted_rows(
        model.default_aggregates(SALES_SUMMARY, ["order_count"])
    ) == [("order_count", "sum", 6.0)]
    with pytest.raises(ModelError, match="sales_year"):
        model.default_aggregates(SALES_SUMMARY, ["order_count", "sales_year"])


@pytest.mark.parametrize("table", [SALES_SUMMARY, CUSTOMER_360])
def test_measures_rolled_up_from_subtotals_match_direct_aggregation(model, table):
    measure_names = get_measure_names(table)
    subtotals_df = model.subtotals(table, ["country", "segment"], measure_names)
    rollup_df = subtotals_df.groupBy("country").agg(
        *[m.of_subtotals().alias(m.name) for m in look_up(measure_names)]
    )
    assert_same_table(
        rollup_df.toArrow(), model.query(table, ["country"], measure_names).toArrow()
    )


@pytest.mark.parametrize(
    ("by", "filters"),
    [
        ([], {}),
        (["category", "geo"], {"sales_year": [2026, None]}),
        ([], {"category": ["Devices"]}),
    ],
)
@pytest.mark.parametrize(
    "measures", [["total_sales", "order_count"], ["average_sales_per_customer"]]
)
def test_bypassing_summary_for_additive_measures_preserves_results(
    spark, odd_extract, by, filters, measures
):
    direct_model = MetricModel.of_extract(spark, odd_extract)
    request = (SALES_SUMMARY, by, measures, filters)
    assert collect_sorted_rows(direct_model.query(*request)) == collect_sorted_rows(
        MetricModel(direct_model.tables).query(*request)
    )


def test_calendar_includes_months_without_sales(model):
    assert collect_sorted_rows(aggregate_by_calendar_month(model, ["total_sales"])) == [
        (date(2025, 12, 1), 2025, 12, 30.0),
        (date(2026, 1, 1), 2026, 1, 440.0),
        (date(2026, 2, 1), 2026, 2, None),
        (date(2026, 3, 1), 2026, 3, 50.0),
    ]


def test_drift_compares_exact_and_modelled_measures(business):
    tables = Medallion(business)
    key_accounts, _ = collect_sorted_rows(
        compute_sales_drift(tables.purchases, ["segment"])
    )
    assert key_accounts == pytest.approx(
        ("Key Account", 250, 4, 2, 125, 0.7 / 3, 0.9 / 4)
    )
    assert collect_sorted_rows(
        compute_satisfaction_drift(tables.customers, tables.support_tickets)
    ) == [
        ("Energy", 2, 3, 2.5, 3.0),
        ("Media", 1, 1, 2.0, 2.0),
        ("Mining", 0, 0, None, None),
    ]
