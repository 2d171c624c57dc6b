"""Vocabulary supported by the question parser. Phrases are lowercase, without punctuation."""

from collections.abc import Iterator
from enum import StrEnum
from itertools import product

from lakeloom.medallion.gold import (
    CUSTOMER_360,
    CUSTOMER_DIMENSIONS,
    SALES_SUMMARY,
    SUMMARY_KEY,
)
from lakeloom.metrics.measures import MEASURES, Measure, AdditiveAggregate

# Measures a question can request: the certified measures plus the per-customer order count from customer 360.
QUERYABLE_MEASURES = {
    **MEASURES,
    "lifetime_orders": Measure(
        "lifetime_orders", CUSTOMER_360, AdditiveAggregate("sum", "order_count")
    ),
}

# The sales summary has no customer or owner columns, so sales and orders at those grains come from customer 360.
CUSTOMER_GRAIN_MEASURES = {
    "total_sales": "lifetime_sales",
    "order_count": "lifetime_orders",
}

# SQL expressions for the derived columns that questions can use.
DERIVED_COLUMNS = {
    SALES_SUMMARY: {"year_month": "concat(sales_year, '-', lpad(sales_month, 2, '0'))"},
    CUSTOMER_360: {
        "has_orders": "order_count > 0",
        "has_tickets": "support_ticket_count > 0",
        "has_critical_tickets": "critical_ticket_count > 0",
    },
}

# Suggested questions for new users.
STARTER_QUESTIONS = (
    "How much did we sell in each region this year?",
    "Which segment has the best sales per customer?",
    "Who are our five largest customers by lifetime sales?",
    "Which industries raise the most tickets?",
    "Which regions have the lowest satisfaction?",
    "Give me an executive summary.",
)

# Synonyms for each certified measure.
MEASURE_PHRASES = {
    "total_sales": ("total sales", "sales", "revenue", "sell", "sold"),
    "active_customers": ("active customers", "buyers"),
    "order_count": ("order count", "orders"),
    "average_sales_per_customer": (
        "average sales per customer",
        "sales per customer",
        "revenue per customer",
    ),
    "average_discount_pct": (
        "average discount pct",
        "average discount",
        "discount",
        "discounts",
    ),
    "lifetime_sales": ("lifetime sales", "lifetime value"),
    "support_tickets": ("support tickets", "ticket count", "tickets"),
    "average_satisfaction": (
        "average satisfaction",
        "customer satisfaction",
        "satisfaction score",
        "satisfaction",
    ),
    "critical_tickets": ("critical tickets", "critical support tickets"),
    "customer_count": ("customer count", "how many customers", "number of customers"),
}

# Synonyms for each dimension column, as (singular, plural) pairs.
DIMENSION_PHRASES = {
    "geo": (("geo", "geos"), ("world area", "world areas")),
    "sales_region": (("region", "regions"), ("sales region", "sales regions")),
    "country": (("country", "countries"),),
    "segment": (("segment", "segments"), ("customer segment", "customer segments")),
    "industry": (("industry", "industries"),),
    "category": (
        ("category", "categories"),
        ("product category", "product categories"),
    ),
    "sales_year": (("year", "years"), ("sales year", "sales years")),
    "year_month": (("month", "months"), ("sales month", "sales months")),
    "account_owner": (("owner", "owners"), ("account owner", "account owners")),
    "sensitivity_tier": (("tier", "tiers"), ("sensitivity tier", "sensitivity tiers")),
    "customer_id": (("customer", "customers"), ("account", "accounts")),
}

# The columns that each table's measures can be grouped or filtered by.
TABLE_DIMENSIONS = {
    SALES_SUMMARY: (*SUMMARY_KEY, *DERIVED_COLUMNS[SALES_SUMMARY]),
    CUSTOMER_360: (
        *CUSTOMER_DIMENSIONS,
        "account_owner",
        "sensitivity_tier",
        "customer_id",
        *DERIVED_COLUMNS[CUSTOMER_360],
    ),
}

# A possession word followed by a condition phrase, as in "customers with tickets", is a filter, not a measure.
POSSESSION_WORDS = ("have", "has", "had", "with", "raised")
CONDITION_PHRASES = {
    "has_orders": ("orders", "sales"),
    "has_tickets": ("tickets", "support tickets"),
    "has_critical_tickets": ("critical tickets", "critical support tickets"),
}

# Columns whose values act as filters when mentioned in a question.
VALUE_COLUMNS = (*CUSTOMER_DIMENSIONS, "category")

ORDER_PHRASES = {
    "descending": ("top", "highest", "most", "best", "largest", "biggest", "leading"),
    "ascending": ("bottom", "lowest", "least", "fewest", "worst", "smallest"),
}

# These ranking keywords leave the sort direction ambiguous for measures where lower is better.
POLARITY_WORDS = ("best", "worst")
LOWER_IS_BETTER_MEASURES = (
    "support_tickets",
    "critical_tickets",
    "average_discount_pct",
)

# Combined with a ranking keyword, these request a ranking within each group, which is not supported.
GROUPING_WORDS = ("per", "each", "every")

# "Customers" is a dimension only alongside one of these or a ranking keyword, so not in "sales of our customers".
LISTING_WORDS = (*GROUPING_WORDS, "by", "all", "which", "who", "list", "rank")

COUNT_WORDS = (
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
    "ten",
)
SUMMARY_PHRASES = (
    "summary",
    "summarize",
    "overview",
    "performance",
    "customer performance",
)

# Offsets back from the latest year with sales, so that answers never depend on the current date.
RELATIVE_YEARS = {"this year": 0, "current year": 0, "last year": 1, "previous year": 1}

# Months in calendar order. "May" matches only after "in", because it can also start a polite question.
MONTH_PHRASES = (
    "january",
    "february",
    "march",
    "april",
    "in may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

# The only words allowed between listed measures. Any other, as in "sales per order", combines the measures.
JOINER_WORDS = ("and", "the", "our", "total", "number of", "how many")

# Stop words. Words that affect meaning, such as "not", "without" or "above", are deliberately excluded
# so that questions containing them are refused rather than answered incorrectly.
FILLER_WORDS = (
    "a",
    "across",
    "all",
    "an",
    "are",
    "audience",
    "by",
    "did",
    "do",
    "does",
    "each",
    "every",
    "executive",
    "for",
    "give",
    "had",
    "has",
    "have",
    "how",
    "in",
    "is",
    "list",
    "me",
    "much",
    "of",
    "overall",
    "per",
    "please",
    "raise",
    "raised",
    "rank",
    "s",
    "show",
    "tell",
    "there",
    "was",
    "we",
    "were",
    "what",
    "which",
    "who",
    "with",
)


class PhraseKind(StrEnum):
    """The role of a phrase in a parsed request."""

    MEASURE = "measure"
    SUMMARY = "summary"
    SINGULAR = "singular"
    PLURAL = "plural"
    FILTER = "filter"
    ORDER = "order"
    COUNT = "count"
    STRAY_NUMBER = "stray number"
    JOINER = "joiner"
    FILLER = "filler"
    UNKNOWN = "unknown"


def get_queryable_measures(table: str) -> list[str]:
    """Return the names of the queryable measures for a Gold table."""
    return [
        name for name, measure in QUERYABLE_MEASURES.items() if measure.table == table
    ]


def iter_vocabulary_entries() -> Iterator[tuple[str, PhraseKind, str | None]]:
    """Yield ``(phrase, kind, meaning)`` for each entry in the static vocabulary."""
    for kind, synonyms in (
        (PhraseKind.MEASURE, MEASURE_PHRASES),
        (PhraseKind.ORDER, ORDER_PHRASES),
    ):
        yield from (
            (phrase, kind, name)
            for name, phrases in synonyms.items()
            for phrase in phrases
        )
    for column, pairs in DIMENSION_PHRASES.items():
        for singular, plural in pairs:
            yield from (
                (singular, PhraseKind.SINGULAR, column),
                (plural, PhraseKind.PLURAL, column),
            )
            yield f"across all {plural}", PhraseKind.FILLER, None
            # Only the customer dimension has a count measure; "how many regions" must not parse as a breakdown.
            unsupported_phrases = {f"how many {plural}", f"number of {plural}"} - {
                *MEASURE_PHRASES["customer_count"]
            }
            yield from (
                (phrase, PhraseKind.UNKNOWN, phrase)
                for phrase in sorted(unsupported_phrases)
            )
    yield from (
        (word, PhraseKind.COUNT, str(count))
        for count, word in enumerate(COUNT_WORDS, 1)
    )
    yield from ((phrase, PhraseKind.SUMMARY, None) for phrase in SUMMARY_PHRASES)
    yield from ((word, PhraseKind.JOINER, None) for word in JOINER_WORDS)
    yield from ((word, PhraseKind.FILLER, None) for word in FILLER_WORDS)


def filters(latest_year: int | None) -> Iterator[tuple[str, str, str]]:
    """Yield ``(phrase, column, value)`` for each condition or date filter. Relative years require ``latest_year``."""
    for column, phrases in CONDITION_PHRASES.items():
        for verb, phrase in product(POSSESSION_WORDS, phrases):
            yield from (
                (f"{verb} {phrase}", column, "true"),
                (f"{verb} no {phrase}", column, "false"),
            )
    yield from (
        (phrase, "sales_month", str(month))
        for month, phrase in enumerate(MONTH_PHRASES, 1)
    )
    if latest_year is not None:
        yield from (
            (phrase, "sales_year", str(latest_year - offset))
            for phrase, offset in RELATIVE_YEARS.items()
        )
