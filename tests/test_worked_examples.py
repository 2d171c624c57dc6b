"""Test registered queries on the small business dataset against manually calculated values."""

import pytest

from lakeloom.registry import get_all_queries
from tests.rows import at, change, customer, order, product, ticket, version
from tests.small_business import SMALL_BUSINESS
from tests.support import collect_sorted_rows, write_extract

# Extend the small business dataset with an order and a ticket for an unknown customer, plus post-snapshot changes.
TABLES = {
    **SMALL_BUSINESS,
    "orders": [*SMALL_BUSINESS["orders"], order("O9", "C9", 5)],
    "support_tickets": [*SMALL_BUSINESS["support_tickets"], ticket("T9", "C9")],
    "customer_changes": [
        *[change(1, "update", customer("C1"), committed=10, lag=60)] * 2,
        change(2, "delete", {"customer_id": "C2"}, committed=3599, lag=60.5),
        change(3, "insert", customer("C6"), committed=3600, lag=-2),
    ],
    "product_changes": [change(1, "update", product("P1"), committed=20, lag=900)],
    "order_increments": [
        version(1, order("O3", "C1", 0)),
        version(2, order("O4", "C2", 80, order_date="2026-02-01")),
        version(3, order("O7", "C3", 15, product_id="P2")),
    ],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    extract = write_extract(tmp_path_factory.mktemp("worked"), TABLES)
    return lambda name: get_all_queries()[name](spark, extract)


def approx_rows(rows: list[tuple]) -> list:
    return [pytest.approx(row) for row in rows]


def test_sales_measures(run):
    # The summary's five rows have sales of 170, 50, 30, 200 and 70, and mean discounts of 0.2, 0.5, 0, 0 and 0.
    assert collect_sorted_rows(
        run("measures_sales").filter("dimension IN ('all', 'category', 'sales_month')")
    ) == approx_rows(
        [
            ("all", None, 520, 6, 6, 520 / 6, 0.14),
            ("category", "Devices", 250, 4, 4, 62.5, 0.7 / 3),
            ("category", "Training", 200, 1, 1, 200, 0),
            ("category", None, 70, 1, 1, 70, 0),
            ("sales_month", "1", 440, 4, 4, 110, 0.2 / 3),
            ("sales_month", "12", 30, 1, 1, 30, 0),
            ("sales_month", "3", 50, 1, 1, 50, 0.5),
        ]
    )


def test_customer_measures(run):
    assert collect_sorted_rows(
        run("measures_customer").filter("dimension IN ('all', 'country')")
    ) == approx_rows(
        [
            ("all", None, 520, 5, 7 / 3, 1, 5),
            ("country", "Kestria", 200, 2, 2, 0, 1),
            ("country", "United States", 320, 3, 2.5, 1, 3),
            ("country", None, 0, 0, None, 0, 1),
        ]
    )


def test_slicer_values(run):
    assert collect_sorted_rows(run("report_slicer_values")) == [
        *[("country", value) for value in ("Kestria", "United States", None)],
        *[("segment", value) for value in ("Key Account", "Mid Market", None)],
    ]


def test_support_cards_cross_filtered_by_industry(run):
    metrics_by_industry = {
        "Energy": (2.5, 1, 3),
        "Media": (2, 0, 2),
        "Mining": (None, 0, 0),
    }
    cards = ("average_satisfaction", "critical_tickets", "support_tickets")
    expected = [
        (industry, *card)
        for industry, values in metrics_by_industry.items()
        for card in zip(cards, values)
    ]
    assert collect_sorted_rows(run("report_support_cross_filter")) == expected


def test_executive_summary(run):
    kpis = (5, 520, 6, 5, 7 / 3)
    sales = (520, 6, 6, 520 / 6, 0.14)
    customers = (520, 5, 7 / 3, 1, 5)
    assert collect_sorted_rows(run("ask_executive_summary")) == approx_rows(
        [kpis + sales + customers]
    )


def test_entity_keys(spark, run, tmp_path):
    row_counts = {
        "Customer": 5,
        "Product": 3,
        "Region": 3,
        "SalesFact": 5,
        "SupportTicket": 5,
    }
    assert collect_sorted_rows(run("publish_entity_model")) == [
        (entity, count, count, True) for entity, count in row_counts.items()
    ]
    country_alias_extract = write_extract(
        tmp_path, {"customers": [customer("C1"), customer("C2", country="U.S.")]}
    )
    assert ("Region", 2, 1, False) in collect_sorted_rows(
        get_all_queries()["publish_entity_model"](spark, country_alias_extract)
    )


def test_ticket_entity_includes_customer_attributes(run):
    assert collect_sorted_rows(
        run("entity_ticket_native"),
        "ticket_id",
        "customer_known",
        "customer_name",
        "country",
    ) == [
        *[
            (ticket_id, True, "Acme", "United States")
            for ticket_id in ("T1", "T2", "T3")
        ],
        *[(ticket_id, True, "Birch", "Kestria") for ticket_id in ("T4", "T5")],
        ("T9", False, None, None),
    ]


def test_product_entity_includes_order_aggregates(run):
    product_sales = collect_sorted_rows(
        run("entity_product_native"),
        "product_id",
        "order_count",
        "buyer_count",
        "total_sales",
    )
    assert product_sales == [
        ("P1", 5, 3, 255.0),
        ("P2", 1, 1, 200.0),
        ("P3", 0, 0, None),
    ]


def test_relationship_audit_at_order_and_ticket_grain(run):
    assert collect_sorted_rows(run("entity_native_relationship_audit")) == [
        ("order_of_product", 7, 1, 0, False),
        ("order_placed_by", 7, 1, 0, False),
        ("ticket_raised_by", 6, 1, 0, False),
    ]


def test_mirror_lag(run):
    assert collect_sorted_rows(run("stream_mirror_lag")) == [
        ("customers", at(0), 2, 1, 1, 60.5),
        ("customers", at(3600), 1, 0, 0, -2.0),
        ("products", at(0), 1, 0, 1, 900.0),
    ]


def test_sales_summary_changes_after_refresh(run):
    changes_df = run("refresh_sales_summary_changes")
    assert collect_sorted_rows(changes_df, *changes_df.columns[5:]) == [
        ("Devices", 2025, 12, "removed", 30.0, None, 1, None, 1, None),
        ("Devices", 2026, 1, "changed", 170.0, 100.0, 2, 1, 2, 1),
        ("Devices", 2026, 2, "added", None, 80.0, None, 1, None, 1),
        ("Training", 2026, 1, "changed", 200.0, 215.0, 1, 1, 1, 2),
    ]


def test_report_view_as_applies_row_level_security(run):
    report_rows = collect_sorted_rows(run("report_view_as"))
    assert [row[2:] for row in report_rows if row[1] == "ann"] == [
        ("average_satisfaction", None, 3),
        ("critical_tickets", None, 1),
        ("lifetime_by_industry", "Energy", 180),
        ("lifetime_by_industry", "Media", 200),
        ("lifetime_by_owner", "Ann", 380),
        *[("slicer_country", value, None) for value in ("Kestria", "United States")],
        *[("slicer_segment", value, None) for value in ("Key Account", "Mid Market")],
        ("support_tickets", None, 4),
        ("tickets_by_industry", "Energy", 2),
        ("tickets_by_industry", "Media", 2),
    ]
    assert [row[3:] for row in report_rows if row[1] == "idle"] == [(None, None)] * 3
    us_sales_by_owner = [
        row[3:]
        for row in report_rows
        if row[:3] == ("US Only", None, "lifetime_by_owner")
    ]
    assert us_sales_by_owner == [("Ann", 180), ("Bo", 140)]


def test_customers_hidden_by_row_level_security_do_not_affect_report(
    spark, run, tmp_path
):
    hidden_customer = customer(
        "C9",
        account_owner="Bo",
        country="Elsewhere",
        industry="Secret",
        segment="Secret",
    )
    extract = write_extract(
        tmp_path, {**TABLES, "customers": [*TABLES["customers"], hidden_customer]}
    )
    changed_rows = set(collect_sorted_rows(run("report_view_as"))) ^ set(
        collect_sorted_rows(get_all_queries()["report_view_as"](spark, extract))
    )
    assert {user for _, user, *_ in changed_rows} == {"lead"}
