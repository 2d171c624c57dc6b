"""Document quality filtering using fixed rules and outlier detection per language and source.

Two fixed rules run first: a document needs at least 50 words, and at most half of them may be in repeated
trigrams. The statistics of passing documents become feature vectors, whose robust centre and covariance
are estimated per language and source. A document is rejected if its squared Mahalanobis distance exceeds
a chi-square quantile. Most documents have no digits or duplicate lines, so each variance gets a floor
derived from the spread of the corpus. All logic is implemented as DataFrame expressions.

Texts are deduplicated before fitting, so a large group of duplicates cannot dominate an estimate. A language and
source with too few texts falls back to the language-level estimate, and a rare language to the corpus-level one.

Null or empty texts have no words and fail; long texts are neither truncated nor penalised for their length.
A null language or source is treated as a distinct value, and null ``doc_id`` values are preserved. Duplicate rows
get the same result, other columns are ignored, and empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    ln,
    sha2,
    sqrt,
    to_json,
    unhex,
    when,
    xxhash64,
)

from lakeloom.llm.corpus import (
    document_id,
    lookup_join,
    skew_join,
    store,
    row_struct,
    text_or_empty,
)
from lakeloom.llm.robust_covariance import (
    MinimumCovarianceDeterminant,
    chi_square_quantile,
)
from lakeloom.llm.text_statistics import share, compute_text_statistics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Maximum tolerance for each ratio feature, keyed by its (numerator, denominator) columns.
# Tolerances are in radians because ratios are arcsine-transformed to stabilise their variance.
_SHARE_TOLERANCES = {
    ("n_symbols", "word_chars"): 0.035,
    ("n_capitals", "word_chars"): 0.08,
    ("n_digits", "word_chars"): 0.15,
    ("n_dup_lines", "n_lines"): 0.25,
    ("n_repeat_words", "n_words"): 0.25,
}
_LOG_WORD_LENGTH_TOLERANCE = 0.08
# A transformed ratio over n items has a standard error of 1 / (2 sqrt(n)). Tolerances are bounded below by that of
# a minimum-length document, assuming four characters per word and one word per line.
_MIN_DENOMINATORS = {
    "word_chars": 4 * MIN_WORDS,
    "n_words": MIN_WORDS,
    "n_lines": MIN_WORDS,
}


def evaluate_quality(
    docs: DataFrame, confidence: float = 0.9999, min_population: int = 50
) -> DataFrame:
    """Return ``doc_id``, text statistics, ``base_failed``, ``kept`` and ``distance`` for each input row.

    ``confidence`` is the fraction of a normally distributed population that would be kept. ``min_population`` is the
    minimum number of distinct texts per estimate. The distance is null for rows that fail a fixed rule.
    """
    return _compute_verdicts(docs, confidence, min_population).drop("case")


def drop_low_quality(
    docs: DataFrame, confidence: float = 0.9999, min_population: int = 50
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all columns unchanged."""
    verdicts = store(
        _compute_verdicts(docs, confidence, min_population).select("case", "kept")
    )
    rejected_keys = verdicts.filter("NOT kept").select("case").distinct()
    rows = docs.select(row_struct(), document_id(), _verdict_key())
    return skew_join(
        rows, rejected_keys, "case", "left_anti", row_id="doc_id", probe=verdicts
    ).select("row.*")


def _compute_verdicts(
    docs: DataFrame, confidence: float, min_population: int
) -> DataFrame:
    key_columns = [
        document_id(),
        _verdict_key(),
        _key("lang", "source").alias("group"),
        _key("lang").alias("language"),
    ]
    fails_fixed_rules = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    statistics = store(compute_text_statistics(docs, key_columns)).withColumn(
        "base_failed", fails_fixed_rules
    )
    rows = statistics.withColumn("vector", when(~col("base_failed"), _feature_vector()))

    passing_rows = rows.filter("NOT base_failed")
    vectors = store(
        passing_rows.select("case", "group", "language", "vector")
        .distinct()
        .drop("case")
    )
    assignments = store(_assign_populations(vectors, min_population))
    candidates = vectors.select(
        explode(array("group", "language", _key())).alias("population"), "vector"
    )
    training_rows = store(
        lookup_join(
            candidates,
            assignments.select("population").distinct(),
            "population",
            row_id="vector",
        )
    )
    base_estimator = MinimumCovarianceDeterminant(
        [_LOG_WORD_LENGTH_TOLERANCE, *_SHARE_TOLERANCES.values()]
    )
    denominators = [
        "word_chars",
        *[denominator for _, denominator in _SHARE_TOLERANCES],
    ]
    estimator = base_estimator.narrowed_to(
        training_rows,
        least=[0.5 / _MIN_DENOMINATORS[name] ** 0.5 for name in denominators],
    )
    estimates = estimator.fit(training_rows)

    rows_with_population = lookup_join(
        rows, assignments, "group", "left", row_id="doc_id"
    )
    joined = lookup_join(
        rows_with_population, estimates, "population", "left", row_id="doc_id"
    )
    threshold = chi_square_quantile(confidence, len(estimator.tolerances))
    squared_distance = estimator.squared_distance()
    is_kept = ~col("base_failed") & coalesce(squared_distance <= threshold, lit(True))
    output_columns = statistics.drop("group", "language").columns
    return joined.select(
        *output_columns,
        is_kept.alias("kept"),
        F.round(sqrt(F.abs(squared_distance)), 6).alias("distance"),
    )


def _feature_vector() -> Column:
    arcsine_ratios = [
        asin(sqrt(share(numerator, denominator)))
        for numerator, denominator in _SHARE_TOLERANCES
    ]
    return array(ln(share("word_chars", "n_words")), *arcsine_ratios)


def _assign_populations(vectors: DataFrame, min_population: int) -> DataFrame:
    """Map each ``group`` to the first ``population`` with enough texts: the group, its language, or else the corpus."""
    group_counts = vectors.groupBy("group", "language").agg(
        count("*").alias("in_group")
    )
    language_counts = vectors.groupBy("language").agg(count("*").alias("in_language"))
    population = (
        when(col("in_group") >= min_population, col("group"))
        .when(col("in_language") >= min_population, col("language"))
        .otherwise(_key())
    )
    return skew_join(group_counts, language_counts, "language", row_id="group").select(
        "group", population.alias("population")
    )


def _key(*columns: str) -> Column:
    """Return a null-safe 64-bit hash key for the columns. With no columns, return the corpus-level key."""
    return xxhash64(_as_json(*columns))


def _verdict_key() -> Column:
    """Return a digest of the columns that determine a row's verdict: language, source and text."""
    return unhex(sha2(concat(_as_json("lang", "source"), text_or_empty()), 256)).alias(
        "case"
    )


def _as_json(*columns: str) -> Column:
    return to_json(array(lit(""), *[col(column).cast("string") for column in columns]))
