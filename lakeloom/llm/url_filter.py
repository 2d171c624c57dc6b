"""A URL classifier that generalizes from a few allow and block rules, using only DataFrame operations.

URLs labeled by the rules train two character-level Markov models, one for allowed and one for blocked URLs.
Each interpolates contexts of every length up to ``order`` with Witten-Bell smoothing, and skips contexts seen
fewer than ``min_count`` times, making it a variable-order model. A URL's score is the per-character
log-likelihood ratio of the two models. One in five labeled URLs is held out to calibrate scores to probabilities.

Each distinct URL is counted once, in full and lowercased. Null URLs are treated as empty strings, null ids are
passed through, duplicate rows get the same verdict, other columns are ignored, and empty input produces
empty output.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    explode,
    inline,
    lit,
    ln,
    lower,
    md5,
    pmod,
    regexp_extract,
    regexp_extract_all,
    rint,
    struct,
    substring,
    translate,
    unhex,
    var_pop,
    when,
    xxhash64,
)

from lakeloom.llm.corpus import store, text_or_empty
from lakeloom.operators.joins import dimension_join

ALLOW, BLOCK = VERDICTS = ("allow", "block")

_START, _END = "\x02", "\x03"
_NUM_FOLDS = 5
# With this value as N, n-grams with over 1/N of all occurrences are broadcast, so fewer than N qualify.
_MAX_BROADCAST_NGRAMS = 100_000
# Log-ratios are summed as integer millionths, so that scores do not depend on summation order.
_LOG_RATIO_UNIT = 1e-6
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in VERDICTS:
            raise ValueError(
                f"A rule's verdict is {ALLOW} or {BLOCK}, not {self.verdict}."
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches ``host`` and ``path``. The host must be lowercase."""
        return concat(lit("."), host).endswith(
            f".{self.host.lower()}"
        ) & path.startswith(self.path)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    order: int = 4,
    min_count: int = 2,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``score`` and ``allow_probability`` per input row.

    The longest matching rule applies, and block rules win ties. A URL that matches no rule has a null ``rule``,
    and is allowed if its probability is at least ``min_probability``. Without ``://``, host and path are empty.
    """
    url = text_or_empty("url")
    url_pattern = "(?s)://([^/?#]*)([^?#]*)"
    parsed = pages.select(
        "page_id",
        url.alias("url"),
        unhex(md5(url)).alias("url_key"),
        translate(
            regexp_extract(url, url_pattern, 1),
            string.ascii_uppercase,
            string.ascii_lowercase,
        ).alias("host"),
        regexp_extract(url, url_pattern, 2).alias("path"),
    )
    labeled = parsed.select("*", inline(array(_match_rule(rules))))
    is_held_out = pmod(xxhash64("url_key"), _NUM_FOLDS) == 0
    urls = store(
        labeled.select("url_key", "url", "label")
        .distinct()
        .withColumn("held_out", is_held_out)
    )

    scores = store(
        _score_urls(
            urls, store(compute_ngram_log_ratios(urls, order, min_count)), order
        )
    )
    scores = scores.select(
        "url_key", "score", _calibrate_scores(scores).alias("allow_probability")
    )
    prediction = when(col("allow_probability") >= min_probability, ALLOW).otherwise(
        BLOCK
    )
    return dimension_join(labeled, scores, "url_key", "inner", row_id="page_id").select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("label", prediction).alias("verdict"),
        "score",
        "allow_probability",
    )


def compute_ngram_log_ratios(urls: DataFrame, order: int, min_count: int) -> DataFrame:
    """Return each ``gram`` of ``order`` + 1 characters in ``url``, with its count (``uses``) and ``log_ratio``.

    The log-ratio, in millionths, compares the two models' probabilities of the n-gram's last character given the
    preceding ones. The models are trained on rows whose ``label`` is a verdict and that are not ``held_out``.
    """
    train_filters = {
        verdict: (col("label") == verdict) & ~col("held_out") for verdict in VERDICTS
    }
    ngrams = urls.select("label", "held_out", _explode_ngrams(order)).groupBy("gram")
    counts = store(
        ngrams.agg(
            F.count("*").alias("uses"),
            *[count_if(train_filters[name]).alias(name) for name in VERDICTS],
        )
    )

    # Interpolate each order with the one below. The alphabet size bounds each context's partition, so there is no skew.
    lower_order = None
    for length in range(1, order + 2):
        level = counts.groupBy(substring("gram", -length, length).alias("gram"))
        level = level.agg(*[F.sum(name).alias(name) for name in ("uses", *VERDICTS)])
        context_window = Window.partitionBy(substring("gram", 1, length - 1))
        if lower_order is None:
            level = level.withColumns(
                {
                    f"p_{verdict}": 1 / F.count("*").over(context_window)
                    for verdict in VERDICTS
                }
            )
        else:
            backoff = lower_order.drop("uses").withColumnRenamed("gram", "suffix")
            level = level.withColumn("suffix", substring("gram", 2, length)).join(
                backoff, "suffix"
            )
        lower_order = level.select(
            "gram",
            "uses",
            *[_witten_bell(verdict, context_window, min_count) for verdict in VERDICTS],
        )
    log_ratio = rint(ln(col(f"p_{ALLOW}") / col(f"p_{BLOCK}")) / _LOG_RATIO_UNIT).cast(
        "long"
    )
    return lower_order.select("gram", "uses", log_ratio.alias("log_ratio"))


def _witten_bell(verdict: str, context_window: Window, min_count: int) -> Column:
    """Apply Witten-Bell smoothing: more distinct continuations give the lower-order model more weight."""
    count = col(verdict)
    backoff_prob = col(f"p_{verdict}")
    context_count = F.sum(count).over(context_window)
    n_continuations = count_if(count > 0).over(context_window)
    interpolated = (count + n_continuations * backoff_prob) / (
        context_count + n_continuations
    )
    return (
        when(context_count >= max(min_count, 1), interpolated)
        .otherwise(backoff_prob)
        .alias(f"p_{verdict}")
    )


def _score_urls(urls: DataFrame, log_ratios: DataFrame, order: int) -> DataFrame:
    """Compute each URL's mean log-ratio, broadcasting the most frequent n-grams to avoid a skewed shuffle."""
    total_count = log_ratios.agg(F.sum("uses")).first()[0] or 0
    frequent_ratios = log_ratios.filter(
        col("uses") > total_count / _MAX_BROADCAST_NGRAMS
    ).drop("uses")
    ngrams = urls.select("url_key", "label", "held_out", _explode_ngrams(order))
    rare_ngrams = ngrams.join(broadcast(frequent_ratios), "gram", "left_anti").join(
        log_ratios.drop("uses"), "gram"
    )
    scored_ngrams = ngrams.join(broadcast(frequent_ratios), "gram").unionByName(
        rare_ngrams
    )
    score = F.sum("log_ratio") * _LOG_RATIO_UNIT / F.count("*")
    return scored_ngrams.groupBy("url_key", "label", "held_out").agg(
        score.alias("score")
    )


def _calibrate_scores(scores: DataFrame) -> Column:
    """Fit a logistic calibration curve to the held-out scores, modeled as two Gaussians with equal variance.

    If either class has no held-out URLs, or the models rank the classes incorrectly, raw scores are used as
    log-odds. If either class has no training URLs, the models cannot be compared and every probability is 0.5.
    """
    groups = scores.filter("label IS NOT NULL").groupBy("label", "held_out")
    moments = groups.agg(
        F.count("*").alias("n"),
        avg("score").alias("mean"),
        var_pop("score").alias("variance"),
    )
    class_stats = {(row.label, row.held_out): row for row in moments.collect()}
    allowed = class_stats.get((ALLOW, True))
    blocked = class_stats.get((BLOCK, True))
    if (ALLOW, False) not in class_stats or (BLOCK, False) not in class_stats:
        return lit(0.5)
    log_odds = col("score")
    if allowed and blocked and allowed.mean > blocked.mean:
        pooled_variance = (
            allowed.n * allowed.variance + blocked.n * blocked.variance
        ) / (allowed.n + blocked.n)
        slope = (allowed.mean - blocked.mean) / max(pooled_variance, _MIN_VARIANCE)
        log_odds = slope * (log_odds - (allowed.mean + blocked.mean) / 2) + math.log(
            allowed.n / blocked.n
        )
    return F.round(1 / (1 + exp(-log_odds)), 9)


def _explode_ngrams(order: int) -> Column:
    padded = concat(lit(_START * order), lower("url"), lit(_END))
    return explode(
        regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    ).alias("gram")


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    """Return a struct of the matching rule's name (``rule``) and verdict (``label``), both null if none matches."""

    def build_result(name: str | None, verdict: str | None) -> Column:
        return struct(
            lit(name).cast("string").alias("rule"),
            lit(verdict).cast("string").alias("label"),
        )

    ranked = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    matches = [
        when(rule.fits(col("host"), col("path")), build_result(rule.name, rule.verdict))
        for rule in ranked
    ]
    return coalesce(*matches, build_result(None, None))
