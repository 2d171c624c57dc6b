"""Detect licence texts and notices anywhere in a document, using the Dice coefficient of word bigrams.

Texts are normalised to lower-case words without punctuation, so comment markers and line wrapping do not
matter. A notice is a small part of a long document, so templates are compared with *passages*: the word spans
with the highest density of a template's bigrams. Sets of sizes ``a`` and ``b`` cannot reach a coefficient
of ``t`` unless ``t / (2 - t) <= a / b <= (2 - t) / t``. So a template is considered only where enough of its
bigrams occur, passages are joined to templates on their size, and only those pairs are intersected. This
bound is also the only limit on extra text in a passage, such as a copyright holder's name or an added clause.

A null or empty text has no licence, and long texts are never truncated. Rows with the same ``doc_id`` and text are
deduplicated, a null id is preserved, other columns are ignored, and an empty table gives an empty result.
"""

import re
from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain, islice, pairwise
from math import ceil, floor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    col,
    collect_set,
    expr,
    get,
    size,
    sort_array,
    when,
    xxhash64,
)

from lakeloom.llm.corpus import select_texts
from lakeloom.llm.license_templates import SPELLING_VARIANTS, standard_templates
from lakeloom.llm.workers import Batches, map_batches
from lakeloom.sources import files

# A word or a dotted version number.
_WORD_PATTERN = re.compile(r"[^\W_]+(?:\.\d+)*")
_BREAK_PATTERN = re.compile(r"[\n.;]")
# Templates are broadcast, so their size is capped. The limit is several times the whole SPDX licence list.
_MAX_TEMPLATE_BIGRAMS = 2_000_000
_PASSAGES_PER_BATCH = 5000
_PASSAGE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "size": pa.int32(),
        "known": pa.list_(pa.int32()),
    }
)
_MATCH_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "license": pa.string(),
        "dice": pa.float64(),
    }
)

Bigram = tuple[str, str]


@dataclass(frozen=True)
class _Template:
    """A template's bigram ids, and the minimum (``least``) and maximum (``most``) size of a matching passage."""

    license: str
    bigrams: frozenset[int]
    least: int
    most: int


class _Catalog:
    """An inverted index of ``templates`` by bigram. ``numbers`` maps each bigram to its id."""

    def __init__(self, template_texts: Sequence[tuple[str, str]], threshold: Fraction):
        bigram_sets = [
            (name, bigrams)
            for name, text in template_texts
            if (bigrams := word_bigrams(text))
        ]
        if (
            not 0
            < sum(len(bigrams) for _, bigrams in bigram_sets)
            <= _MAX_TEMPLATE_BIGRAMS
        ):
            raise ValueError(
                f"The templates must have from 1 to {_MAX_TEMPLATE_BIGRAMS} word bigrams in all."
            )
        self.threshold = float(threshold)
        ratio = threshold / (2 - threshold)
        self.numbers = {
            bigram: i
            for i, bigram in enumerate(
                sorted(set().union(*[grams for _, grams in bigram_sets]))
            )
        }
        self.templates = [
            _Template(
                name,
                frozenset(map(self.numbers.get, grams)),
                ceil(len(grams) * ratio),
                floor(len(grams) / ratio),
            )
            for name, grams in bigram_sets
        ]
        self._holders = defaultdict(list)
        for i, template in enumerate(self.templates):
            for bigram_id in template.bigrams:
                self._holders[bigram_id].append(i)

    def candidates(self, bigram_ids: Iterable[int]) -> list[_Template]:
        """Return the templates that contain enough of these bigrams for a match."""
        counts = Counter(
            chain.from_iterable(
                self._holders.get(bigram_id, ()) for bigram_id in set(bigram_ids)
            )
        )
        return [
            self.templates[i]
            for i, count in counts.items()
            if count >= self.templates[i].least
        ]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Return one row per document: ``doc_id``, its best ``license`` and ``dice`` or nulls, and all its ``matches``.

    ``templates`` are (licence name, template text) pairs. A match has ``start`` and ``end`` in code points,
    ``license`` and ``dice``. Matches are sorted best first: by shared minus differing bigrams, with ties
    broken by position and name. Where matches overlap, only the best is kept.
    """
    spark = docs.sparkSession
    min_dice = Fraction(threshold).limit_denominator(10**6)
    catalog = _Catalog(
        standard_templates() if templates is None else templates, min_dice
    )
    rows = [
        {**vars(entry), "template": i, "bigrams": sorted(entry.bigrams)}
        for i, entry in enumerate(catalog.templates)
    ]
    templates_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    allowed_sizes = templates_df.selectExpr(
        "template", "explode(sequence(int(least), int(most))) AS size"
    )
    template_bigrams = templates_df.selectExpr(
        "template", "license", "cast(bigrams AS array<int>) AS bigrams"
    )

    candidates = (
        _extract_passages(docs, catalog)
        .join(broadcast(allowed_sizes), "size", "left")
        .join(broadcast(template_bigrams), "template", "left")
    )
    overlap = size(array_intersect("known", "bigrams"))
    total_size = col("size") + size("bigrams")
    scored = candidates.withColumns({"shared": overlap, "total": total_size})
    match_struct = expr(
        "struct(total - 3 * shared AS misfit, start, end, license, 2 * shared / total AS dice)"
    )
    is_match = expr(
        f"license IS NOT NULL AND 2L * shared * {min_dice.denominator} >= {min_dice.numerator}L * total"
    )
    ranked = sort_array(collect_set(when(is_match, match_struct)))
    doc_matches = _drop_overlapping_matches(
        scored.groupBy("doc_id", "text_hash").agg(ranked.alias("matches"))
    )
    best = get("matches", 0)
    return doc_matches.select(
        "doc_id",
        best["license"].alias("license"),
        best["dice"].alias("dice"),
        "matches",
    )


def read_templates(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """Read templates from a folder of ``NAME.txt`` files, the layout the SPDX licence list uses for its full texts."""
    names = sorted(
        name for name in files.list_entry_names(spark, folder) if name.endswith(".txt")
    )
    return [
        (name.removesuffix(".txt"), files.read_text(spark, f"{folder}/{name}"))
        for name in names
    ]


def word_bigrams(text: str) -> set[Bigram]:
    """Return the distinct pairs of adjacent words in the normalised text."""
    return set(pairwise(_normalize_words(_WORD_PATTERN.findall(text))))


def _normalize_words(words: Sequence[str]) -> list[str]:
    return [SPELLING_VARIANTS.get(word, word) for word in map(str.lower, words)]


def _extract_passages(docs: DataFrame, catalog: _Catalog) -> DataFrame:
    """Return one row per passage, plus a placeholder row per document so that unmatched documents are kept."""
    broadcast_catalog = docs.sparkSession.sparkContext.broadcast(catalog)

    def find_passages(batches: Batches) -> Batches:
        rows = (
            (doc["doc_id"], doc["text_hash"], *passage)
            for batch in batches
            for doc in batch.to_pylist()
            for passage in chain(
                [(None,) * 4],
                _iter_candidate_passages(doc["text"], broadcast_catalog.value),
            )
        )
        while chunk := list(islice(rows, _PASSAGES_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=_PASSAGE_SCHEMA)

    schema = (
        "doc_id long, text_hash long, start int, end int, size int, known array<int>"
    )
    return map_batches(
        select_texts(docs).withColumn("text_hash", xxhash64("text")),
        find_passages,
        schema,
    )


def _iter_candidate_passages(text: str, catalog: _Catalog) -> Iterator[tuple]:
    """Yield the start, end, distinct bigram count and known bigram ids of each passage that could match."""
    bigrams = list(pairwise(_normalize_words(_WORD_PATTERN.findall(text))))
    bigram_ids = list(map(catalog.numbers.get, bigrams))
    positions = defaultdict(list)
    for i, bigram_id in enumerate(bigram_ids):
        if bigram_id is not None:
            positions[bigram_id].append(i)
    words, windows = [], set()
    for template in catalog.candidates(positions):
        hits = sorted(
            chain.from_iterable(
                positions[bigram_id]
                for bigram_id in positions.keys() & template.bigrams
            )
        )
        for first, end in _split_at_gaps(hits, bigrams, template):
            words = words or list(_WORD_PATTERN.finditer(text))
            word_pairs = pairwise(words[first : end + 1])
            has_break = np.array(
                [
                    bool(_BREAK_PATTERN.search(text, left.end(), right.start()))
                    for left, right in word_pairs
                ]
            )
            in_template = np.array(
                [bigram_id in template.bigrams for bigram_id in bigram_ids[first:end]]
            )
            prev_positions = _previous_occurrences(bigrams[first:end])
            ranked = _rank_windows(
                in_template, has_break, prev_positions, template, catalog.threshold
            )
            windows |= {
                (first + window["start"], first + window["end"] - 1)
                for window in _iter_non_overlapping_matches(ranked)
            }
    for start, last in windows:
        known_ids = set(bigram_ids[start:last]) - {None}
        yield words[start].start(), words[last].end(), len(
            set(bigrams[start:last])
        ), list(known_ids)


def _split_at_gaps(
    hits: Sequence[int], bigrams: Sequence[Bigram], template: _Template
) -> list[tuple[int, int]]:
    """Split the positions of a template's bigrams at gaps that no match can span.

    Even a passage containing the whole template allows only ``max_extra`` other distinct bigrams. A missed
    split affects only performance, so it is enough to count them at the start of each gap.
    """
    max_extra = template.most - len(template.bigrams)

    def is_too_wide(left: int, right: int) -> bool:
        return (
            right - left > max_extra
            and len(set(bigrams[left : min(right, left + template.most)])) > max_extra
        )

    splits = [
        0,
        *[i for i in range(1, len(hits)) if is_too_wide(hits[i - 1] + 1, hits[i])],
        len(hits),
    ]
    return [
        (hits[first], hits[end - 1] + 1)
        for first, end in pairwise(splits)
        if end - first >= template.least
    ]


def _previous_occurrences(bigrams: Sequence[Bigram]) -> np.ndarray:
    prev_positions, last_seen = [], {}
    for i, bigram in enumerate(bigrams):
        prev_positions.append(last_seen.get(bigram, -1))
        last_seen[bigram] = i
    return np.array(prev_positions)


def _rank_windows(
    in_template: np.ndarray,
    has_break: np.ndarray,
    prev_positions: np.ndarray,
    template: _Template,
    threshold: float,
) -> list[dict]:
    """Return the windows that meet the threshold and outscore all shorter windows with the same start.

    A window's ``start`` and ``end`` fall on template bigrams, next to a non-template bigram or a line or
    sentence break. Windows are sorted by descending margin, defined as ``2 * shared - threshold * size``.
    """
    continues_run = in_template & ~has_break
    run_starts = np.flatnonzero(
        in_template & ~np.append(False, continues_run[:-1])
    ).tolist()
    run_ends = np.flatnonzero(in_template & ~np.append(continues_run[1:], False))
    min_margin = threshold * len(template.bigrams) - 1e-9
    # Only a bigram's first occurrence in a window changes the margin, so long repetitions add no work.
    first_positions, windows = np.arange(0), []
    for next_start, start in pairwise([len(in_template), *reversed(run_starts)]):
        first_positions = np.concatenate(
            [np.arange(start, next_start), first_positions]
        )
        first_positions = first_positions[prev_positions[first_positions] < start][
            : template.most + 1
        ]
        is_shared = in_template[first_positions]
        window_ends = run_ends[run_ends.searchsorted(first_positions[is_shared])]
        if len(window_ends) < template.least:
            continue
        sizes = first_positions.searchsorted(window_ends, "right")
        margins = 2 * is_shared.cumsum()[sizes - 1] - threshold * sizes
        is_new_best = margins > np.maximum.accumulate(
            np.append(min_margin, margins[:-1])
        )
        for margin, last in zip(
            margins[is_new_best].tolist(), window_ends[is_new_best].tolist()
        ):
            windows.append({"margin": margin, "start": start, "end": last + 2})
    return sorted(
        windows,
        key=lambda window: (
            -window["margin"],
            window["end"] - window["start"],
            window["start"],
        ),
    )


def _drop_overlapping_matches(ranked: DataFrame) -> DataFrame:
    """Return ``doc_id`` and its ranked ``matches``, dropping any that overlap a higher-ranked retained match."""

    def drop_overlaps(batches: Batches) -> Batches:
        for batch in batches:
            retained = [
                list(_iter_non_overlapping_matches(matches))
                for matches in batch["matches"].to_pylist()
            ]
            yield batch.select(["doc_id"]).append_column(
                "matches", pa.array(retained, pa.list_(_MATCH_TYPE))
            )

    schema = "doc_id long, matches array<struct<start: int, end: int, license: string, dice: double>>"
    return map_batches(ranked, drop_overlaps, schema)


def _iter_non_overlapping_matches(ranked: Sequence[dict]) -> Iterator[dict]:
    # Sorted starts and ends of the accepted matches. An odd insertion index means a position is inside one.
    bounds = []
    for match in ranked:
        index = bisect(bounds, match["start"])
        if index % 2 == 0 and index == bisect(bounds, match["end"] - 1):
            bounds[index:index] = match["start"], match["end"]
            yield match
