"""Tests for Silver and Gold transformations, using datasets small enough to verify by hand."""

from datetime import date

import pytest

from lakeloom.errors import MissingInputError
from lakeloom.medallion import gold, silver
from lakeloom.medallion.queries import gold_executive_kpis
from lakeloom.medallion.tables import Medallion
from tests.rows import customer, order, product, region, ticket
from tests.support import InMemorySource, make_df, collect_sorted_rows


@pytest.fixture
def built_from(spark):
    return lambda **tables: Medallion(InMemorySource(spark, **tables))


def test_empty_region_strings_become_null_before_deduplication(built_from):
    tables = built_from(
        regions=[
            region("R1", geo=""),
            region("R1", geo="Z"),
            region("", "A"),
            region(None, "B"),
        ]
    )
    assert collect_sorted_rows(tables.regions, "region_id", "geo") == [
        ("R1", "Z"),
        (None, "A"),
    ]


def test_name_title_casing_splits_words_only_on_ascii_spaces(built_from):
    expected = {
        " ACME  ltd ": " Acme  Ltd ",
        "O'NEIL-SMITH": "O'neil-smith",
        "a\tb\xa0c": "A\tb\xa0c",
        "ΟΔΟΣ ǆungla": "Οδος ǅungla",
        "ßeta ﬁrm": "Sseta Firm",
        "": "",
        None: None,
    }
    customers = [
        customer(str(index), customer_name=name) for index, name in enumerate(expected)
    ]
    names = collect_sorted_rows(
        built_from(customers=customers).customers, "customer_id", "customer_name"
    )
    assert [name for _, name in names] == list(expected.values())


def test_country_falls_back_to_region_only_when_null(built_from):
    customers = [
        customer("C1", country=None),
        customer("C2", country=""),
        customer("C3", country="Kestria"),
        customer("C4", country=None, region_id=None),
    ]
    tables = built_from(
        customers=customers, regions=[region("R1"), region("R1"), region(None)]
    )
    assert collect_sorted_rows(
        tables.customers, "customer_id", "sales_region", "country"
    ) == [
        ("C1", "Coast", "United States"),
        ("C2", "Coast", ""),
        ("C3", "Coast", "Kestria"),
        ("C4", None, None),
    ]


def test_amounts_are_filtered_after_deduplication(built_from):
    orders = [
        order("O1", "C1", 0),
        order("O1", "C1", 5),
        order("O2", "C1", None),
        order("O2", "C1", 7),
    ]
    tables = built_from(
        orders=[*orders, order("O3", "C1", -1), order("O4", "C1", None)]
    )
    assert collect_sorted_rows(tables.orders, "order_id", "sales_amount") == [
        ("O2", 7.0)
    ]


def test_values_that_fail_to_cast_become_null(spark):
    # Synthetic source with only string columns and some malformed values.
    raw_df = make_df(
        spark,
        "order_date string, quantity string, sales_amount string",
        [("soon", "many", "12.50")],
    )
    assert collect_sorted_rows(silver.conform_orders(raw_df)) == [(None, None, 12.5)]


def test_fact_rows_require_matching_customer_but_not_product(built_from):
    tables = built_from(
        orders=[
            order("O1"),
            order("O2", product_id="P9"),
            order("O3", "c1"),
            order("O4", None),
        ],
        customers=[customer("C1")] * 2,
        products=[product("P1")] * 2,
    )
    assert collect_sorted_rows(tables.customer_orders, "order_id", "category") == [
        ("O1", "Devices"),
        ("O2", None),
    ]


def test_derived_amount_rounds_half_cent_away_from_zero(built_from):
    orders = [
        order("O1", "C1", 0.03, discount_pct=0.5),
        order("O2", "C1", 0.04),
        order("O3", quantity=None),
    ]
    tables = built_from(orders=orders, products=[product("P1", list_price=0.05)])
    reconciled_df = silver.reconcile_order_amounts(tables.orders, tables.products)
    assert collect_sorted_rows(
        reconciled_df, "order_id", "derived_amount", "differs"
    ) == [
        ("O1", 0.03, False),
        ("O2", 0.05, True),
        ("O3", None, None),
    ]


@pytest.fixture
def three_customers(built_from):
    return built_from(
        regions=[region("R1")],
        products=[product("P1"), product("P2")],
        customers=[customer("C1"), customer("C2"), customer("C3")],
        orders=[
            order("O1", "C1", 0.1, discount_pct=0.1),
            order(
                "O2",
                "C1",
                0.2,
                discount_pct=None,
                product_id="P2",
                order_date="2026-01-31",
            ),
            order("O3", "C2", 5, discount_pct=0.2),
            order("O4", "C2", 7, discount_pct=None, order_date="n/a"),
            order("O5", "C9", 100),
        ],
        support_tickets=[
            ticket("T1", "C1", 5, priority="Critical"),
            ticket("T2", "C1", 4, priority="critical"),
            ticket("T3", "C1", None),
            ticket("T4", "C2", 1),
            ticket("T5", "C9", 1, priority="Critical"),
        ],
    )


def test_sales_summary_counts_distinct_customers_per_group(three_customers):
    columns = (
        "sales_year",
        "sales_month",
        "total_sales",
        "active_customers",
        "order_count",
        "average_discount_pct",
    )
    expected = [(2026, 1, 5.3, 2, 3, 0.15), (None, None, 7.0, 1, 1, None)]
    assert collect_sorted_rows(three_customers.sales_summary, *columns) == expected
    assert (
        collect_sorted_rows(
            gold.sales_summary(
                gold.build_purchases_from_fact(three_customers.customer_orders)
            ),
            *columns
        )
        == expected
    )


def test_customer_360_joins_orders_and_tickets_without_fan_out(three_customers):
    assert collect_sorted_rows(
        three_customers.customer_360.drop(*silver.CUSTOMER_COLUMNS[1:])
    ) == [
        ("C1", 2, 0.3, date(2026, 1, 31), 3, 4.5, 1),
        ("C2", 2, 12.0, date(2026, 1, 15), 1, 1.0, 0),
        ("C3", 0, 0.0, None, 0, None, 0),
    ]


def test_satisfaction_kpi_averages_over_customers_not_tickets(three_customers):
    assert collect_sorted_rows(three_customers.executive_kpis) == [
        (3, 12.3, 4, 4, 2.75)
    ]


def test_kpi_query_registers_customer_360_view(spark, odd_extract):
    kpis = gold_executive_kpis(spark, odd_extract).first()
    assert (
        spark.sql("SELECT count(*) FROM gold_customer_360").first()[0]
        == kpis.total_customers
        == 10
    )


def test_unknown_table_raises_missing_input_error(three_customers):
    with pytest.raises(MissingInputError, match="bronze"):
        three_customers.read("bronze")
