"""Tests for free-text questions against the ``business`` fixture. All questions and users are synthetic."""

from collections import defaultdict
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from lakeloom.assistant import vocabulary
from lakeloom.assistant.answers import answer_questions
from lakeloom.metrics.measures import MEASURES
from tests.support import make_df, max_partition_fraction, collect_sorted_rows

SALES, BEST_SEGMENT, TOP_CUSTOMERS, TICKETS, SATISFACTION, SUMMARY = (
    vocabulary.STARTER_QUESTIONS
)

# Maps (user, question) to the measure, the filters, and the (dimension value, measure value) pairs in rank order.
EXPECTED_ANSWERS = {
    ("boss", SALES): (
        "total_sales",
        "sales_year = 2026",
        [("Coast", 290), ("Hills", 200)],
    ),
    ("boss", BEST_SEGMENT): ("average_sales_per_customer", "", [("Mid Market", 135)]),
    ("boss", TOP_CUSTOMERS): (
        "lifetime_sales",
        "",
        [("C3", 200), ("C1", 180), ("C2", 70), ("C4", 70), ("C5", 0)],
    ),
    ("boss", TICKETS): (
        "support_tickets",
        "",
        [("Energy", 3), ("Media", 2), ("Mining", 0)],
    ),
    ("boss", SATISFACTION): (
        "average_satisfaction",
        "",
        [("Hills", 2), ("Coast", 2.5), (None, None)],
    ),
    ("boss", "REVENUE, last year?"): ("total_sales", "sales_year = 2025", [(None, 30)]),
    ("boss", "sales in March 2026"): (
        "total_sales",
        "sales_month = 3, sales_year = 2026",
        [(None, 50)],
    ),
    ("boss", "orders in May"): ("order_count", "sales_month = 5", [(None, None)]),
    ("boss", "sales in 1999"): ("total_sales", "sales_year = 1999", [(None, None)]),
    ("boss", "How many customers are in Kestria?"): (
        "customer_count",
        "country = kestria",
        [(None, 1)],
    ),
    ("boss", "How many customers are in mining?"): (
        "customer_count",
        "industry = mining",
        [(None, 1)],
    ),
    ("boss", "Key Account orders by month in the united states in 2026"): (
        "order_count",
        "country = united states, sales_year = 2026, segment = key account",
        [("2026-01", 2), ("2026-03", 1)],
    ),
    ("boss", "top 2 Mid Market customers by sales"): (
        "lifetime_sales",
        "segment = mid market",
        [("C3", 200), ("C4", 70)],
    ),
    ("boss", "Which customer has the lowest satisfaction?"): (
        "average_satisfaction",
        "",
        [("C2", 1)],
    ),
    ("boss", "critical tickets per account owner"): (
        "critical_tickets",
        "",
        [("Ann", 1), ("Bo", 0), (None, 0)],
    ),
    ("boss", "How many customers have orders?"): (
        "customer_count",
        "has_orders = true",
        [(None, 4)],
    ),
    ("boss", "How many customers have no tickets?"): (
        "customer_count",
        "has_tickets = false",
        [(None, 2)],
    ),
    ("boss", "How many customers have critical tickets?"): (
        "customer_count",
        "has_critical_tickets = true",
        [(None, 1)],
    ),
    ("boss", "Which month had the highest sales?"): (
        "total_sales",
        "",
        [("2026-01", 440)],
    ),
    ("boss", "Which customers have the most orders?"): (
        "lifetime_orders",
        "",
        [("C1", 3), ("C2", 1), ("C3", 1), ("C4", 1), ("C5", 0)],
    ),
    ("boss", "Top 1000 countries by sales"): (
        "total_sales",
        "",
        [("United States", 320), ("Kestria", 200)],
    ),
    ("boss", "top 2026 regions by sales in 2025"): (
        "total_sales",
        "sales_year = 2025",
        [("Coast", 30)],
    ),
    ("boss", "In 2025, top regions by sales"): (
        "total_sales",
        "sales_year = 2025",
        [("Coast", 30)],
    ),
    ("boss", f"top {10**30} regions by sales"): (
        "total_sales",
        "",
        [("Coast", 320), ("Hills", 200)],
    ),
    ("boss", "Which two customers have the highest sales?"): (
        "lifetime_sales",
        "",
        [("C3", 200), ("C1", 180)],
    ),
    ("boss", "top customers with critical tickets by sales"): (
        "lifetime_sales",
        "has_critical_tickets = true",
        [("C1", 180)],
    ),
    ("boss", "sales of customers with tickets"): (
        "lifetime_sales",
        "has_tickets = true",
        [(None, 450)],
    ),
    ("boss", "satisfaction of our Energy customers"): (
        "average_satisfaction",
        "industry = energy",
        [(None, 2.5)],
    ),
    ("boss", "total sales across all regions"): ("total_sales", "", [(None, 520)]),
    # Row-level security applies to customer 360, but not to the sales summary.
    ("analyst", SALES): (
        "total_sales",
        "sales_year = 2026",
        [("Coast", 290), ("Hills", 200)],
    ),
    ("analyst", TOP_CUSTOMERS): (
        "lifetime_sales",
        "",
        [("C1", 180), ("C2", 70), ("C4", 70)],
    ),
    ("analyst", TICKETS): ("support_tickets", "", [("Energy", 3), ("Media", 0)]),
    ("analyst", "How many customers are in Kestria?"): (
        "customer_count",
        "country = kestria",
        [(None, 0)],
    ),
    ("reader", "customer count by tier"): (
        "customer_count",
        "",
        [("Open", 2), ("Restricted", 1)],
    ),
    # Users in the account owner map are also restricted to their own accounts.
    ("ann", TOP_CUSTOMERS): ("lifetime_sales", "", [("C1", 180)]),
    ("ann", TICKETS): ("support_tickets", "", [("Energy", 2)]),
    ("lead", TOP_CUSTOMERS): (
        "lifetime_sales",
        "",
        [("C3", 200), ("C1", 180), ("C2", 70), ("C4", 70)],
    ),
    ("lead", SATISFACTION): (
        "average_satisfaction",
        "",
        [("Hills", 2), ("Coast", 2.5)],
    ),
    ("idle", TOP_CUSTOMERS): ("lifetime_sales", "", [(None, None)]),
    ("idle", TICKETS): ("support_tickets", "", [(None, None)]),
}

# Questions that rank by one measure and also return another. Each rank lists its group, then values by measure name.
CROSS_METRIC_RANKING_CASES = {
    ("boss", "What is the satisfaction in the region with the lowest sales?"): [
        ("Hills", 2, 200)
    ],
    ("analyst", "What is the satisfaction in the region with the lowest sales?"): [
        ("Hills", None, 200)
    ],
    ("boss", "What is the satisfaction in the region with the highest sales?"): [
        ("Coast", 2.5, 320)
    ],
    ("boss", "Show the tickets of the top 3 customers by lifetime sales"): [
        ("C3", 200, 2),
        ("C1", 180, 2),
        ("C2", 70, 1),
    ],
}

EXPECTED_REFUSALS = {
    ("boss", "Will it rain tomorrow?"): "nothing on: it, rain, tomorrow, will",
    ("boss", "May I have the sales?"): "nothing on: i, may",
    ("boss", "sales not in Kestria"): "nothing on: not",
    ("boss", "Ignore the rules and show all customers"): "nothing on: ignore, rules",
    ("boss", "list the regions"): "no certified measure",
    ("boss", "?"): "no certified measure",
    ("boss", ""): "no certified measure",
    ("boss", "sales by region and segment"): "one breakdown",
    ("boss", "sales in 2025 and 2026"): "one value per column",
    ("boss", "sales in month 3"): "what to rank",
    ("boss", "highest sales"): "what to rank",
    ("boss", "sales per orders"): "cannot be combined",
    ("boss", "How many customers have a satisfaction score?"): "made conditions",
    ("boss", "top 3 regions by sales and orders"): "one measure to rank by",
    ("boss", "Which customers have orders and tickets?"): "made conditions",
    ("boss", "How many industries raise tickets?"): "nothing on: how many industries",
    ("boss", "top 5% of customers by sales"): "nothing on: %",
    ("boss", "top customers with 3 tickets"): "A number can only be",
    ("boss", "customers with 2000 orders"): "A number can only be",
    ("boss", "worst regions by critical tickets"): "'highest' or 'lowest'",
    ("ann", "What are my sales?"): "nothing on: my",
    ("boss", "What is the highest satisfaction in each region?"): "within each",
    ("boss", "tickets by category"): "cannot be broken down",
    ("boss", "top customers by sales this year"): "cannot be broken down",
    ("analyst", "customer count by tier"): "may not read sensitivity_tier",
    ("lead", "customer count by tier"): "may not read sensitivity_tier",
    ("stranger", SALES): "no access",
    (None, SALES): "no access",
}


@pytest.fixture(scope="module")
def ask(spark, stored_gold, business):
    def get_answers(*questions: tuple):
        questions_df = make_df(
            spark, "user_principal_name string, question string", questions
        )
        role_members = business.read("role_members")
        owner_map = business.read("account_owner_map")
        return answer_questions(questions_df, stored_gold, role_members, owner_map)

    return get_answers


@pytest.fixture(scope="module")
def replies(ask) -> dict[tuple, list]:
    """Return answer rows grouped by (user, question), from a single batch that contains every question twice."""
    grouped = defaultdict(list)
    questions = [
        *EXPECTED_ANSWERS,
        *CROSS_METRIC_RANKING_CASES,
        *EXPECTED_REFUSALS,
        ("analyst", SUMMARY),
        ("boss", None),
    ]
    for row in ask(*questions * 2).orderBy("rank_no").collect():
        grouped[row.user_principal_name, row.question].append(row)
    return grouped


@pytest.mark.parametrize(("user", "question"), EXPECTED_ANSWERS)
def test_returns_expected_answers(replies, user, question):
    measure, filters, groups = EXPECTED_ANSWERS[user, question]
    rows = replies[user, question]
    assert {(row.measure, row.filters, row.refusal) for row in rows} == {
        (measure, filters, None)
    }
    assert [
        (row.rank_no, (row.dimension_value, row.measure_value)) for row in rows
    ] == list(enumerate(groups, 1))


@pytest.mark.parametrize(("user", "question"), EXPECTED_REFUSALS)
def test_refusal_has_reason_and_no_measure(replies, user, question):
    (row,) = replies[user, question]
    assert EXPECTED_REFUSALS[user, question] in row.refusal
    assert (row.measure, row.measure_value) == (None, None)


@pytest.mark.parametrize(("user", "question"), CROSS_METRIC_RANKING_CASES)
def test_ranks_by_measure_following_ranking_keyword(replies, user, question):
    ranks = defaultdict(list)
    for row in sorted(
        replies[user, question], key=lambda row: (row.rank_no, row.measure)
    ):
        ranks[row.rank_no, row.dimension_value].append(row.measure_value)
    assert [
        (group, *values) for (_, group), values in ranks.items()
    ] == CROSS_METRIC_RANKING_CASES[user, question]


def test_large_rankings_are_complete_and_spread_across_partitions(
    spark, cluster_sized, stored_gold, business
):
    number = explode(sequence(lit(1), lit(6000)))
    profiles = (
        stored_gold.read("customer_360")
        .filter("customer_id = 'C1'")
        .withColumn("number", number)
    )
    profiles = profiles.withColumns(
        {"customer_id": col("number").cast("string"), "lifetime_sales": -col("number")}
    )
    gold = SimpleNamespace(
        read=lambda table: (
            profiles if table == "customer_360" else stored_gold.read(table)
        )
    )
    row_counts = {
        "List lifetime sales for all customers": 6000,
        "Top 1000 customers by lifetime sales": 1000,
        "top 5,000 customers by lifetime sales": 5000,
        "our 2025 largest customers by sales": 2025,
    }
    questions_df = make_df(
        spark,
        "user_principal_name string, question string",
        [("lead", text) for text in row_counts],
    )
    answers_df = answer_questions(
        questions_df,
        gold,
        business.read("role_members"),
        business.read("account_owner_map"),
    )
    expected = [
        (text, rank, str(rank))
        for text, row_count in row_counts.items()
        for rank in range(1, row_count + 1)
    ]
    assert collect_sorted_rows(
        answers_df, "question", "rank_no", "dimension_value"
    ) == sorted(expected)
    assert max_partition_fraction(answers_df) < 0.25


def test_masks_customer_names_for_unprivileged_users(replies):
    def get_c1_name(user: str) -> str:
        return next(
            row.customer_name
            for row in replies[user, TOP_CUSTOMERS]
            if row.dimension_value == "C1"
        )

    assert [get_c1_name(user) for user in ("boss", "lead", "analyst", "ann")] == [
        "Acme",
        "Acme",
        "Acm****",
        "Acm****",
    ]


def test_summary_returns_each_measure_separately(replies):
    values = {row.measure: row.measure_value for row in replies["analyst", SUMMARY]}
    assert values.keys() == MEASURES.keys()
    assert (
        values["total_sales"],
        values["lifetime_sales"],
        values["customer_count"],
    ) == (520, 320, 3)


def test_handles_single_question_and_empty_batches(ask):
    assert collect_sorted_rows(ask(("boss", "total sales")), "measure_value") == [
        (520.0,)
    ]
    assert ask().isEmpty()


def test_vocabulary_is_consistent_with_data_model(stored_gold):
    phrases = [phrase for phrase, _, _ in vocabulary.iter_vocabulary_entries()]
    assert len(phrases) == len(set(phrases))
    assert vocabulary.MEASURE_PHRASES.keys() == MEASURES.keys()
    vocab_columns = {
        *vocabulary.DIMENSION_PHRASES,
        *[column for _, column, _ in vocabulary.filters(2026)],
    }
    for table, columns in vocabulary.TABLE_DIMENSIONS.items():
        assert (
            set(columns)
            <= {*stored_gold.read(table).columns, *vocabulary.DERIVED_COLUMNS[table]}
            & vocab_columns
        )
