"""Tests for the date, money and masking column functions."""

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from lakeloom.functions.dates import parse_date, seconds_between, truncate_to_utc_hour
from lakeloom.functions.money import exact_sum, net_amount
from lakeloom.functions.text import partial_mask
from tests.rows import at
from tests.support import make_df, collect_sorted_rows

# The malformed date strings are synthetic.
DATE_PARSING_CASES = {
    "2025-03-07": date(2025, 3, 7),
    "2025-3-7": date(2025, 3, 7),
    " \t2025-03-07\r\n": date(2025, 3, 7),
    "2025-03-07T10:15:00Z": date(2025, 3, 7),
    "2025-03-07 about\nnoon": date(2025, 3, 7),
    "2025-03": date(2025, 3, 1),
    "2025": date(2025, 1, 1),
    "2024-02-29": date(2024, 2, 29),
    "1582-10-10": date(1582, 10, 10),
    "2025-02-29": None,
    "2025-13-07": None,
    "2025-03-007": None,
    "2025-03T10": None,
    "2025-03-07x": None,
    "07/03/2025": None,
    "202503": None,
    "+2025-03-07": None,
    "\xa02025-03-07": None,
    "２０２５-03-07": None,
    "today": None,
    "": None,
    None: None,
}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_date_parses_valid_strings_and_returns_null_otherwise(
    spark, set_conf, ansi
):
    set_conf("spark.sql.ansi.enabled", ansi)
    strings_df = make_df(
        spark, "text string", [(text,) for text in DATE_PARSING_CASES]
    ).repartition(2)
    assert (
        dict(collect_sorted_rows(strings_df.select("text", parse_date("text"))))
        == DATE_PARSING_CASES
    )


def test_parse_date_preserves_date_typed_input(spark):
    dates_df = make_df(spark, "day date", [(date(2025, 3, 7),), (None,)])
    assert collect_sorted_rows(
        dates_df.select(parse_date("day"))
    ) == collect_sorted_rows(dates_df)


def test_hour_truncation_and_seconds_between_ignore_session_time_zone(spark, set_conf):
    df = make_df(
        spark,
        "sent timestamp, received timestamp",
        [(at(3599.999999), at(3660.5)), (at(3600), at(3599))],
    )
    set_conf("spark.sql.session.timeZone", "Asia/Kathmandu")
    result_df = df.select(
        truncate_to_utc_hour("sent"), seconds_between("sent", "received")
    )
    assert collect_sorted_rows(result_df) == [(at(0), 60.500001), (at(3600), -1.0)]


def test_exact_sum_is_independent_of_partitioning(spark):
    cents = [random.Random(seed).randrange(1, 10**9) for seed in range(5000)]
    amounts_df = make_df(spark, "amount double", [(value / 100,) for value in cents])
    totals = {
        amounts_df.repartition(partitions).agg(exact_sum("amount")).first()[0]
        for partitions in (1, 3, 8)
    }
    assert totals == {sum(cents) / 100}


def test_exact_sum_preserves_fractional_cents(spark):
    amounts_df = make_df(spark, "amount double", [(0.004,), (0.004,), (None,)])
    assert amounts_df.agg(exact_sum("amount")).first()[0] == pytest.approx(0.008)


def test_net_amounts_match_decimal_arithmetic(spark):
    rng = random.Random(7)
    line_items = [
        (rng.randrange(10**7), rng.randrange(-9, 99), rng.randrange(100))
        for _ in range(2000)
    ]
    line_items += [(5, 1, 50), (5, -1, 50)]
    expected = [
        (
            (Decimal(price) * quantity * (100 - discount) / 10_000).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            ),
        )
        for price, quantity, discount in line_items
    ]
    df = make_df(
        spark,
        "price double, quantity int, discount double",
        [(p / 100, q, d / 100) for p, q, d in line_items],
    )
    assert collect_sorted_rows(
        df.select(net_amount("price", "quantity", "discount"))
    ) == sorted(expected)


def test_partial_mask_never_exposes_full_value(spark):
    expected = {
        "Acme": "Acm****",
        "A b c": "A b****",
        "𠮷霧屋 Co": "𠮷霧屋****",
        "Abc": "****",
        "": "****",
        None: None,
    }
    names_df = make_df(spark, "name string", [(name,) for name in expected])
    assert (
        dict(collect_sorted_rows(names_df.select("name", partial_mask("name"))))
        == expected
    )


def test_partial_mask_can_preserve_suffix(spark):
    names_df = make_df(spark, "name string", [("abcdef",), ("abc",)])
    masked_df = names_df.select(
        col("name"), partial_mask("name", prefix=1, padding="..", suffix=2)
    )
    assert collect_sorted_rows(masked_df) == [("abc", ".."), ("abcdef", "a..ef")]
