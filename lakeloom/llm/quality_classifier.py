"""Document quality classifier based on a small, interpretable rule ensemble over text statistics.

Spark computes statistics for each text without truncation and scores them with the compiled rules.
The text is the model's only input. Training uses a bounded sample of the labelled rows' statistics.

Null text is scored as an empty string. Null labels and null ids are excluded from training, and labels for
duplicate ids are averaged. With no labels, every score is 0.5. Every input row gets a score, other columns
are ignored, and empty input produces empty output.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, pmod, xxhash64

from lakeloom.llm.corpus import document_id, store
from lakeloom.llm.rule_ensemble import RuleEnsemble
from lakeloom.llm.text_statistics import share, compute_text_statistics

MAX_TRAINING_ROWS = 20_000

# Features in addition to the word count, as (numerator, denominator) pairs of text statistics.
_RATIO_FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
}


def extract_quality_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the feature columns required by a model's ``probability()`` expression."""
    ratios = [
        share(numerator, denominator).alias(name)
        for name, (numerator, denominator) in _RATIO_FEATURES.items()
    ]
    word_count = col("n_words").cast("double").alias("words")
    return compute_text_statistics(docs, [document_id()]).select(
        "doc_id", word_count, *ratios
    )


def fit_quality_model(
    features: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> RuleEnsemble:
    """Train a rule ensemble on ``labels`` (``doc_id`` and a ``quality`` of 0 or 1).

    Training sets larger than ``max_training_rows`` are downsampled deterministically by a hash of the id.
    """
    mean_labels = (
        labels.select(document_id(), "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    labelled = store(features.distinct().join(mean_labels, "doc_id"))
    # Pre-filter by hash; otherwise every task would send a full sample to the task that applies the global limit.
    sample_key = pmod(xxhash64("doc_id"), labelled.count() + 1)
    candidates = labelled.filter(sample_key < 2 * max_training_rows)
    sample = (
        candidates.orderBy(sample_key, *features.columns)
        .limit(max_training_rows)
        .toArrow()
    )
    feature_arrays = {
        name: sample[name].to_numpy() for name in features.drop("doc_id").columns
    }
    return RuleEnsemble.fit(feature_arrays, sample["label"].to_numpy())


def score_quality(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Train a model and return ``doc_id`` and ``score``, the probability that quality is 1, for each input row."""
    features = store(extract_quality_features(docs))
    model = fit_quality_model(features, labels, max_training_rows)
    return features.select("doc_id", model.probability().alias("score"))
