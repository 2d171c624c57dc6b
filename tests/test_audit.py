"""Tests that the audits detect injected data quality issues. All invalid values are synthetic."""

from pyspark.sql.functions import col, when

from lakeloom.audit import conformed, landed
from lakeloom.medallion.gold import CUSTOMER_360, SALES_SUMMARY
from lakeloom.medallion.tables import Medallion
from lakeloom.sources.schemas import SUPPORT_TICKETS
from tests.rows import customer, order, product, region, ticket
from tests.support import InMemorySource, make_input_df, collect_sorted_rows


def test_detects_constraint_violations_duplicate_keys_and_unparseable_dates(spark):
    rows = [ticket("T1", closed_date="soon")] * 2 + [
        ticket("T2", priority=None),
        ticket("T2", opened_date=""),
    ]
    tickets_df = make_input_df(
        spark, "support_tickets", [*rows, ticket("T3", closed_date=None)]
    )

    violations_df = landed.count_constraint_violations(
        tickets_df, SUPPORT_TICKETS
    ).filter("violations > 0")
    assert collect_sorted_rows(violations_df) == [
        ("priority", "not_null", 5, 1),
        ("ticket_id", "primary_key", 5, 2),
    ]
    assert collect_sorted_rows(landed.find_duplicate_keys(tickets_df, "ticket_id")) == [
        ("T1", 2, 1),
        ("T2", 2, 2),
    ]
    unparseable_df = landed.find_unparseable_dates(
        tickets_df, "ticket_id", ["opened_date", "closed_date"]
    )
    assert collect_sorted_rows(unparseable_df) == [
        ("closed_date", "T1", "soon", 2),
        ("opened_date", "T2", "", 1),
    ]


def test_null_foreign_key_is_orphan_even_if_parent_has_null_key(spark):
    source = InMemorySource(
        spark,
        regions=[region(None)],
        customers=[customer("C1", region_id=None)],
        orders=[order("O1", "C1 ")],
        support_tickets=[ticket("T1")],
    )
    assert collect_sorted_rows(conformed.find_orphans(Medallion(source))) == [
        ("customer_region", "C1", None),
        ("order_customer", "O1", "C1 "),
        ("order_product", "O1", "P1"),
    ]


def test_order_attrition_assigns_one_outcome_per_raw_order(spark):
    orders = [
        order("O1", "C1", 1),
        order("O1", "C1", None),
        order("O2", "C9", None),
        order("O3", "C9", -3),
        order("O4", "C9", 4, product_id="P9"),
        order("O5", "C1", 5, product_id="P9"),
    ]
    tables = Medallion(
        InMemorySource(
            spark, customers=[customer("C1")], products=[product("P1")], orders=orders
        )
    )
    assert collect_sorted_rows(
        conformed.compute_order_attrition(tables),
        "outcome",
        "row_count",
        "sales_amount",
    ) == [
        ("kept", 1, 1),
        ("kept_unknown_product", 1, 5),
        ("non_positive_amount", 1, -3),
        ("null_amount", 1, None),
        ("repeated_id", 1, None),
        ("unknown_customer", 1, 4),
    ]


def test_reconciliation_flags_mismatched_groups(business, stored_gold):
    inflated_sales = col("total_sales") + when(
        col("country") == "Kestria", 0.02
    ).otherwise(0)
    summary_df = stored_gold.read(SALES_SUMMARY).withColumn(
        "total_sales", inflated_sales
    )
    profiles_df = stored_gold.read(CUSTOMER_360).filter("customer_id <> 'C4'")
    reconciliation_df = conformed.reconcile_gold(
        Medallion(business).customer_orders, summary_df, profiles_df
    )
    assert collect_sorted_rows(
        reconciliation_df, "sales_region", "segment", "agrees"
    ) == [
        ("Coast", "Key Account", True),
        ("Coast", "Mid Market", False),
        ("Hills", "Mid Market", False),
        (None, None, True),
    ]
