"""Per-document text statistics, computed with column expressions that require no shuffle."""

from collections.abc import Sequence
from functools import reduce
from operator import and_, eq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    call_function,
    col,
    flatten,
    get,
    greatest,
    length,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from lakeloom.llm.corpus import text_or_empty
from lakeloom.llm.expressions import bind, matches

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
_NGRAM_SIZE = 3


def compute_text_statistics(
    docs: DataFrame, passthrough_columns: Sequence[Column]
) -> DataFrame:
    """Return ``passthrough_columns`` and these counts over the full ``text``, all 0 if it is null or empty.

    - ``n_words``: runs of characters other than ASCII whitespace, of which ``n_distinct_words`` are distinct
    - ``word_chars``: code points in words, of which ``n_symbols`` are among ``#*$%&|<>``, ``n_capitals``
      are uppercase letters and ``n_digits`` are 0 to 9
    - ``n_lines``: non-blank lines, of which ``n_dup_lines`` duplicate an earlier line
    - ``n_repeat_words``: words covered by trigrams that occur more than once, including the first occurrence
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    tokenized = docs.select(
        struct(*passthrough_columns).alias("carried"),
        text_or_empty().alias("text"),
        matches(text_or_empty(), WORD_PATTERN).alias("words"),
        F.filter(
            split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
        ).alias("lines"),
    )
    counts = {
        "n_words": size(words),
        "n_distinct_words": size(array_distinct(words)),
        "word_chars": length(array_join(words, "")),
        "n_symbols": size(matches(text, SYMBOL_PATTERN)),
        "n_capitals": size(matches(text, r"\p{Lu}")),
        "n_digits": size(matches(text, "[0-9]")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": bind(words, _count_words_in_repeated_ngrams),
    }
    return tokenized.select(
        "carried.*", *[count.cast("long").alias(name) for name, count in counts.items()]
    )


def share(numerator: str, denominator: str) -> Column:
    """Return the ratio of two count columns, or 0 when both are 0."""
    return col(numerator) / greatest(col(denominator), lit(1))


def _count_words_in_repeated_ngrams(words: Column) -> Column:
    """Count words in repeated n-grams by sorting the n-grams by hash and comparing adjacent ones word by word.

    Each sort key packs the hash into its high digits and the n-gram's start index into its lowest digit, in
    base ``n_words``, because plain longs sort several times faster than structs.
    """
    n_words = size(words)

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(_NGRAM_SIZE)]

    def sort_key(start: Column) -> Column:
        return (
            call_function(
                "div", shiftrightunsigned(xxhash64(*get_ngram(start)), 2), n_words
            )
            * n_words
            + start
        )

    def count_covered_words(starts: Column) -> Column:
        def equals_previous(index: Column) -> Column:
            return reduce(
                and_,
                map(
                    eq, get_ngram(get(starts, index)), get_ngram(get(starts, index - 1))
                ),
            )

        def get_word_positions(index: Column) -> Column:
            return array(
                *[
                    get(starts, index - lag) + offset
                    for lag in (0, 1)
                    for offset in range(_NGRAM_SIZE)
                ]
            )

        duplicate_indices = F.filter(
            sequence(lit(1), n_words - _NGRAM_SIZE), equals_previous
        )
        return size(
            array_distinct(flatten(transform(duplicate_indices, get_word_positions)))
        )

    keys = sort_array(transform(sequence(lit(0), n_words - _NGRAM_SIZE), sort_key))
    return when(
        n_words > _NGRAM_SIZE,
        bind(
            transform(keys, lambda key: (key % n_words).cast("int")),
            count_covered_words,
        ),
    ).otherwise(0)
