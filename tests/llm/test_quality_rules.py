"""Tests for text statistics against reference counts, and for robust estimates against known distributions."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from lakeloom.llm import queries
from lakeloom.llm.quality_rules import drop_low_quality, evaluate_quality
from lakeloom.llm.robust_covariance import (
    MinimumCovarianceDeterminant,
    chi_square_quantile,
)
from lakeloom.llm.text_statistics import compute_text_statistics
from tests.llm.corpora import documents, prose, split_words
from tests.support import collect_sorted_rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_expected_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_tabular_text(seed: object) -> str:
    return prose(seed).replace(" ", " | ")


def test_statistics_match_reference_counts(spark):
    rng = random.Random(0)
    texts = [
        "".join(
            rng.choices(["a ", "b ", "é😀", "\n", "\r", "\x0b", "\xa0", "#"], k=n % 60)
        )
        for n in range(400)
    ]
    texts += [
        None,
        "",
        "a a a",
        "a a a a",
        "x\n \n \nx\nx\r\n",
        prose(0, 200_000),
        "same " * 100_000,
    ]
    stats_df = compute_text_statistics(
        documents(spark, enumerate(texts)), [col("doc_id")]
    )
    assert collect_sorted_rows(stats_df, "doc_id", *COUNT_COLUMNS) == [
        (doc_id, *compute_expected_counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_mcd_recovers_location_and_precision_with_one_third_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.9, 0], [0.9, 1, 0], [0, 0, 4]])
    inliers = rng.multivariate_normal([5, -2, 0], covariance, 6000)
    contaminated = np.vstack([inliers, rng.normal([9, -6, 0], 0.7, (3000, 3))])
    table = pa.table(
        {
            "population": [1] * 9000 + [2] * 6000,
            "vector": [*contaminated.tolist(), *(inliers + 10).tolist()],
        }
    )
    estimates = collect_sorted_rows(
        MinimumCovarianceDeterminant([0.02] * 3).fit(spark.createDataFrame(table))
    )
    for (_, location, precision), expected in zip(
        estimates, ([5, -2, 0], [15, 8, 10]), strict=True
    ):
        assert location == pytest.approx(expected, abs=0.1)
        assert precision == pytest.approx(
            np.linalg.inv(covariance)[np.triu_indices(3)], rel=0.12, abs=0.05
        )


@pytest.mark.parametrize(
    ("share", "degrees", "value"),
    [(0.95, 1, 3.841), (0.5, 2, 1.386), (0.975, 6, 14.449)],
)
def test_chi_square_quantiles_match_reference_values(share, degrees, value):
    assert chi_square_quantile(share, degrees) == pytest.approx(value, abs=1e-3)


def test_baseline_is_fit_per_source_and_not_skewed_by_duplicates(spark):
    good_rows = [
        *[(i, prose(i), "en", "web") for i in range(80)],
        *[(100 + i, make_tabular_text(i), "en", "tables") for i in range(52)],
        *[
            (200, prose("a"), "en", "rare"),
            (201, prose("b"), None, None),
            (None, prose("c"), "en", "web"),
        ],
        *[(202, prose("long", 100_000), "en", "web"), (0, prose(0), "en", "web")],
    ]
    bad_rows = [
        *[(300 + i, make_tabular_text("copied"), "en", "web") for i in range(200)],
        *[
            (600, make_tabular_text("a"), "en", "rare"),
            (601, make_tabular_text("b"), None, None),
            (602, prose("c").upper(), "en", "web"),
        ],
        *[
            (1, None, "en", "web"),
            (603, "", "xx", "none"),
            (None, prose("d", 49), "en", "web"),
        ],
        (604, prose("e", 60) + " " + prose("e", 60), "en", "web"),
    ]
    assert collect_sorted_rows(
        drop_low_quality(documents(spark, good_rows + bad_rows))
    ) == collect_sorted_rows(documents(spark, good_rows))


def test_uniform_corpus_rejects_mild_outliers_but_allows_isolated_symbol(spark):
    # Synthetic outliers: 25% digits, 50% duplicate lines and 40% repeated words, respectively.
    bad_texts = [
        prose("digits") + "".join(f" {number}" for number in range(10_000, 10_040)),
        prose("lines") + "".join(f"\nmenu{letter}" for letter in "aaababbbaa"),
        prose("words", 90) + f" {prose('again', 30)}" * 2,
    ]
    good_texts = [*map(prose, range(200)), prose("sign") + " up 5% in 2020"]
    quality_df = evaluate_quality(documents(spark, enumerate(bad_texts + good_texts)))
    expected = [
        (doc_id, False, doc_id >= len(bad_texts))
        for doc_id in range(len(bad_texts + good_texts))
    ]
    assert collect_sorted_rows(quality_df, "doc_id", "base_failed", "kept") == expected


@pytest.mark.parametrize(
    ("rows", "verdicts"),
    [([], []), ([(1, prose(1, 50)), (2, None)], [(1, True), (2, False)])],
)
def test_handles_too_few_rows_to_estimate_covariance(spark, rows, verdicts):
    assert (
        collect_sorted_rows(evaluate_quality(documents(spark, rows)), "doc_id", "kept")
        == verdicts
    )


def test_query_matches_reference_counts_and_quality_labels(
    spark, medium_extract, sample_texts
):
    result_table = queries.quality_verdicts(spark, medium_extract).toArrow()
    assert collect_sorted_rows(result_table, "doc_id", *COUNT_COLUMNS) == sorted(
        (doc_id, *compute_expected_counts(text))
        for doc_id, text in sample_texts.items()
    )
    result_pdf = result_table.to_pandas()
    assert result_pdf.base_failed.equals(
        (result_pdf.n_words < 50) | (2 * result_pdf.n_repeat_words > result_pdf.n_words)
    )
    assert not result_pdf.kept[result_pdf.base_failed].any()
    labeled_pdf = result_pdf[~result_pdf.base_failed].merge(
        pq.read_table(f"{medium_extract}/labels.parquet").to_pandas()
    )
    assert labeled_pdf.kept[labeled_pdf.quality == 1].mean() > 0.99
    assert labeled_pdf.kept[labeled_pdf.quality == 0].mean() < 0.05
