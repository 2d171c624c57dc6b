"""Tests for report pages and predefined questions, using the small business dataset."""

from lakeloom.medallion.gold import CUSTOMER_360, SALES_SUMMARY
from lakeloom.medallion.tables import Medallion
from lakeloom.metrics.model import MetricModel
from lakeloom.reports import pages, questions
from lakeloom.reports.pages import CUSTOMER_PAGE, EXECUTIVE_PAGE, PAGES, SUPPORT_PAGE
from tests.rows import customer, order
from tests.support import InMemorySource, collect_sorted_rows


def test_all_visuals_return_their_declared_columns(model):
    visuals = [visual for page in PAGES.values() for visual in page.values()]
    assert len(visuals) == 17
    assert all(
        visual.compute(model).columns == [*visual.by, *visual.measures]
        for visual in visuals
    )


def test_customer_table_groups_customers_with_same_name(model):
    table_df = CUSTOMER_PAGE["customer_table"].compute(model)
    assert collect_sorted_rows(
        table_df,
        "customer_name",
        "lifetime_sales",
        "support_tickets",
        "average_satisfaction",
    ) == [
        ("Acme", 250.0, 3, 2.5),
        ("Birch", 200.0, 2, 2.0),
        ("Oz", 70.0, 0, None),
        (None, 0.0, 0, None),
    ]


def test_support_detail_is_not_aggregated(model):
    detail_df = (
        SUPPORT_PAGE["support_detail"].compute(model).filter("customer_name = 'Acme'")
    )
    assert collect_sorted_rows(detail_df) == [
        ("Acme", 1, 0, "Open"),
        ("Acme", 2, 1, "Open"),
    ]


def test_empty_slicer_selection_keeps_nulls(model):
    def get_customer_names(**filters) -> list[tuple]:
        return collect_sorted_rows(
            CUSTOMER_PAGE["customer_table"].compute(model, {CUSTOMER_360: filters}),
            "customer_name",
        )

    assert get_customer_names(country=[], segment=[]) == [
        ("Acme",),
        ("Birch",),
        ("Oz",),
        (None,),
    ]
    assert get_customer_names(country=[], segment=["Mid Market"]) == [
        ("Birch",),
        ("Oz",),
    ]


def test_precomputed_cross_filters_match_filtered_page(model):
    cross_filters_df = pages.compute_cross_filters(
        model, EXECUTIVE_PAGE, "sales_by_segment"
    ).filter("selected_segment = 'Key Account'")
    selection = {SALES_SUMMARY: {"segment": ["Key Account"]}}
    expected = [
        (name, float(row[-1]))
        for name, visual in EXECUTIVE_PAGE.items()
        if name != "sales_by_segment"
        for row in visual.compute(model, selection).collect()
    ]
    assert collect_sorted_rows(cross_filters_df, "visual", "measure_value") == sorted(
        expected
    )
    assert {("total_sales", 250.0), ("average_satisfaction", 7 / 3)} <= set(expected)


def test_sales_by_region_defaults_to_latest_year_with_sales(model):
    assert collect_sorted_rows(questions.sales_by_region(model)) == [
        ("Coast", 2026, 290.0),
        ("Hills", 2026, 200.0),
    ]
    assert collect_sorted_rows(questions.sales_by_region(model, 2025)) == [
        ("Coast", 2025, 30.0)
    ]


def test_top_customers_breaks_ties_by_lowest_id(model):
    assert collect_sorted_rows(
        questions.top_customers(model, 3), "rank_no", "customer_id"
    ) == [(1, "C3"), (2, "C1"), (3, "C2")]


def test_row_level_security_is_applied_before_ranking_customers(model, business):
    ranked_df = questions.top_customers_per_user(
        model, business.read("account_owner_map"), 3
    )
    assert collect_sorted_rows(
        ranked_df, "user_principal_name", "rank_no", "customer_id"
    ) == [
        ("ann", 1, "C3"),
        ("ann", 2, "C1"),
        ("lead", 1, "C3"),
        ("lead", 2, "C1"),
        ("lead", 3, "C2"),
    ]


def test_segments_that_differ_by_less_than_a_cent_tie(spark):
    customer_sales = {
        "C1": ("A", 10),
        "C2": ("B", 10),
        "C3": ("B", 10),
        "C4": ("B", 10.01),
        "C5": (None, 10),
    }
    source = InMemorySource(
        spark,
        customers=[
            customer(customer_id, segment=segment)
            for customer_id, (segment, _) in customer_sales.items()
        ],
        orders=[
            order(customer_id, customer_id, amount)
            for customer_id, (_, amount) in customer_sales.items()
        ],
    )
    assert collect_sorted_rows(
        questions.best_segment(MetricModel(Medallion(source)))
    ) == [("A", 10.0, 1, 10.0)]


def test_regions_without_a_score_are_not_ranked(model):
    assert collect_sorted_rows(questions.regions_by_satisfaction(model)) == [
        (1, "Hills", 2.0),
        (2, "Coast", 2.5),
    ]
