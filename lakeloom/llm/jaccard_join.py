"""An exact self-join on the Jaccard similarity of word shingles, based on PPJoin+ (Xiao et al., 2008).

With every set sorted by ascending shingle frequency, two similar sets share a shingle within their short prefixes.
Those shingles are the join keys. The length, positional and bitmap (Sandes et al., 2020) filters prune
candidates within the join. The suffix filter and the verification run once per distinct pair.

Exact duplicates share one set. Grouping also avoids comparing all pairs of near duplicates: sets that share a
prefix shingle are first compared with one pivot, and only pairs still in different components are joined afterwards.

Texts are never truncated, and the threshold is inclusive. A null or wordless text has an empty set and
matches nothing, not even its exact duplicates. Duplicate rows each get a result, a null ``doc_id`` is
ignored where ids are compared, other columns are ignored, and an empty table gives an empty result.
"""

from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lakeloom.llm.components import connected_components
from lakeloom.llm.corpus import (
    document_id,
    skew_join,
    store,
    text_digest,
    row_struct,
    text_or_empty,
)
from lakeloom.llm.exact_dedup import deduplicate_by_key
from lakeloom.llm.shingles import BITMAP_LONGS, build_shingle_sets
from lakeloom.llm.text_statistics import WORD_PATTERN
from lakeloom.llm.workers import Batches, map_batches
from lakeloom.operators.joins import find_hot_keys, salted_join

_SUFFIX_DEPTH = 2
_CELL_ROWS = 1000
_CROWD_ROWS = 32
_SET_COLUMNS = ("set_id", "size", "rest", "sketch")


def find_near_duplicate_groups(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's minimum id) for each input row."""
    groups = store(
        _PrefixJoin(docs, words, threshold)
        .groups()
        .select("doc_id", "n_shingles", "root")
    )
    min_ids = groups.groupBy("root").agg(F.min("doc_id").alias("first_id"))
    component = expr("if(n_shingles > 0, first_id, doc_id) AS component_id")
    return skew_join(groups, min_ids, "root", row_id="doc_id").select(
        "doc_id", "n_shingles", component
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each group, with all its columns. Wordless texts are all kept."""
    groups = _PrefixJoin(docs, words, threshold).groups()
    first_doc = F.min(struct(col("doc_id").isNull(), "doc_id", "digest")).alias("first")
    key = concat(
        "digest", coalesce(col("doc_id").cast("string"), lit("")).cast("binary")
    ).alias("key")
    retained_keys = groups.groupBy("root").agg(first_doc).select("first.*").select(key)
    has_words = text_or_empty().rlike(WORD_PATTERN)
    rows = (
        docs.filter(has_words)
        .select(row_struct(), document_id(), text_digest())
        .select("row", "doc_id", key)
    )
    return (
        deduplicate_by_key(rows, "key")
        .join(retained_keys, "key", "left_semi")
        .select("row.*")
        .union(docs.filter(~has_words))
    )


def find_similar_pairs(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a membership table that maps texts back to documents.

    A text is identified by its minimum ``doc_id``. The pairs have ``left_id``, ``right_id`` and ``similarity``; the
    membership has ``doc_id`` and ``text_id``. A group of near duplicates has quadratically many pairs, so prefer
    :func:`find_near_duplicate_groups` unless the pairs themselves are needed.
    """
    prefix_join = _PrefixJoin(docs, words, threshold)
    texts = store(
        prefix_join.members.groupBy("digest").agg(F.min("doc_id").alias("text_id"))
    )
    id_lookup = texts.join(prefix_join.sets, "digest")
    pairs = store(prefix_join.all_links())
    for side, other in (("left", "right"), ("right", "left")):
        side_ids = id_lookup.select(
            col("set_id").alias(side), col("text_id").alias(f"{side}_id")
        )
        pairs = skew_join(pairs, side_ids, side, row_id=other)
    ids = sort_array(array("left_id", "right_id"))
    membership = skew_join(prefix_join.members, texts, "digest", row_id="doc_id").drop(
        "digest"
    )
    return (
        pairs.select(ids[0].alias("left_id"), ids[1].alias("right_id"), "similarity"),
        membership,
    )


class _PrefixJoin:
    """A prefix-filtered self-join over the sorted shingle sets of a corpus.

    A prefix posting has the ``token``, the ``set_id``, the set's ``size``, and ``rest``: the number of shingles
    at or after the token's position. Its ``sketch`` holds the set's bitmap and its number of unshared shingles.
    Matching pairs have the set ids ``left`` and ``right`` and their ``similarity``.
    """

    def __init__(self, docs: DataFrame, words: int, threshold: float):
        if words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must be above 0 and at most 1."
            )
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        shingled = build_shingle_sets(docs, words, self._threshold)
        self.members = shingled.members
        self.sets = shingled.sets
        self._linkable = self.sets.filter(size("tokens") > 0)

        numer, denom = self._threshold.as_integer_ratio()
        prefix = expr(
            f"slice(tokens, 1, int(size(tokens) - (size * {numer} + {denom - 1}) DIV {denom} + 1))"
        )
        sketch = expr("struct(bitmap, size - size(tokens) AS unshared) AS sketch")
        prefixes = self._linkable.select(
            "set_id", "size", sketch, prefix.alias("prefix")
        )
        exploded = prefixes.select(
            "set_id", "size", "sketch", posexplode("prefix").alias("at", "token")
        )
        self._postings = exploded.selectExpr(
            "token", "set_id", "size", "size - sketch.unshared - at AS rest", "sketch"
        )
        self._hot_tokens = find_hot_keys(self._postings, "token")

    def groups(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``digest`` and ``n_shingles``, and the ``root`` set of its group."""
        texts = self.sets.select("digest", "set_id", col("size").alias("n_shingles"))
        return skew_join(
            self.members, _with_root(texts, self._forest()), "digest", row_id="doc_id"
        )

    def all_links(self) -> DataFrame:
        """Return every pair of sets that meets the threshold."""
        singleton_postings = self._postings.withColumns(
            {"root": col("set_id"), "settled": lit(False)}
        )
        return self._verify(store(self._unsettled_pairs(singleton_postings)))

    def _forest(self) -> DataFrame:
        """Compute the connected components of the similarity graph without enumerating every edge."""
        pivot_pairs = store(self._pivot_pairs())
        components = connected_components(
            self._verify(pivot_pairs).select("left", "right")
        )

        labelled = _with_root(self._postings, components)
        root_counts = labelled.groupBy("token", "root").count().groupBy("token")
        token_stats = root_counts.agg(
            F.max(struct("count", "root"))["root"].alias("main"),
            count("*").alias("roots"),
        )
        postings = self._join_on_token(
            labelled, token_stats.filter("roots > 1").drop("roots")
        )
        postings = store(
            postings.withColumn("settled", col("root") == col("main")).drop("main")
        )
        remaining_pairs = store(
            self._unsettled_pairs(postings).join(
                pivot_pairs, ["left", "right"], "left_anti"
            )
        )
        return connected_components(
            components.union(self._verify(remaining_pairs).select("left", "right"))
        )

    def _pivot_pairs(self) -> DataFrame:
        """Pair each token's sets with a pivot: the set where it occurs earliest (the least edited near duplicate)."""
        earliest = F.max(
            struct((col("rest") / col("size")).alias("lead"), *_SET_COLUMNS)
        )
        pivots = (
            self._postings.groupBy("token")
            .agg(earliest.alias("pivot"))
            .select("token", "pivot.*")
        )
        joined = self._join_on_token(
            self._postings, _with_other_prefix(pivots, *_SET_COLUMNS)
        )
        return self._candidates(
            joined.filter("set_id != other_set_id").filter(self._may_link())
        )

    def _unsettled_pairs(self, postings: DataFrame) -> DataFrame:
        """Return candidate pairs with different roots, assuming a token's ``settled`` postings share one ``root``.

        The filters depend only on ``size`` and ``rest``, so they are applied to buckets (``cell``) of postings equal
        in both, pruning a large group without scanning its members. A root with many such postings gets a
        dedicated bucket, which its own members skip. Large buckets are split into partitions.
        """
        bucket_cols = ["token", "size", "rest"]
        group_key = xxhash64(*bucket_cols, "root").alias("seat")
        groups = postings.groupBy(*bucket_cols, "root").count()
        groups = groups.withColumn(
            "crowd", when(col("count") >= _CROWD_ROWS, col("root"))
        )
        groups = store(
            groups.select("*", group_key, xxhash64(*bucket_cols, "crowd").alias("cell"))
        )
        buckets = groups.groupBy("cell", *bucket_cols, "crowd").agg(
            F.ceil(F.sum("count") / _CELL_ROWS).alias("parts")
        )

        token_matches = self._join_on_token(
            postings.filter("NOT settled"), _with_other_prefix(buckets, "size", "rest")
        )
        probes = token_matches.filter(
            self._may_link() & ~col("root").eqNullSafe(col("crowd"))
        )
        probes = probes.selectExpr(
            *_SET_COLUMNS, "root", "cell", "explode(sequence(0, parts - 1)) AS part"
        )
        bucket_lookup = skew_join(
            groups.select("seat", "cell"),
            buckets.select("cell", "parts"),
            "cell",
            row_id="seat",
        )
        bucketed = skew_join(
            postings.select(group_key, *_SET_COLUMNS, "root"),
            bucket_lookup,
            "seat",
            row_id="set_id",
        )
        bucketed = bucketed.withColumn("part", pmod(xxhash64("set_id"), "parts"))
        joined = probes.join(
            _with_other_prefix(bucketed, *_SET_COLUMNS, "root"), ["cell", "part"]
        )
        return self._candidates(joined.filter("root != other_root"))

    def _may_link(self) -> Column:
        """Build the length and positional filters. The positional bound holds at the first token two sets share."""
        numer, denom = self._threshold.as_integer_ratio()
        length_filter = (
            f"least(size, other_size) * {denom} >= greatest(size, other_size) * {numer}"
        )
        positional_filter = f"least(rest, other_rest) * {numer + denom} >= (size + other_size) * {numer}"
        return expr(f"{length_filter} AND {positional_filter}")

    def _candidates(self, joined: DataFrame) -> DataFrame:
        """Apply the bitmap filter: return the distinct pairs whose sketches differ no more than the threshold allows."""
        numer, denom = self._threshold.as_integer_ratio()
        bit_counts = [
            f"bit_count(sketch.bitmap[{i}] ^ other_sketch.bitmap[{i}])"
            for i in range(BITMAP_LONGS)
        ]
        min_distance = " + ".join(
            ["sketch.unshared", "other_sketch.unshared", *bit_counts]
        )
        candidates = joined.filter(
            f"({min_distance}) * {denom + numer} <= (size + other_size) * {denom - numer}"
        )
        id_cols = "set_id", "other_set_id"
        return candidates.select(
            least(*id_cols).alias("left"), greatest(*id_cols).alias("right")
        ).distinct()

    def _join_on_token(self, postings: DataFrame, other: DataFrame) -> DataFrame:
        return salted_join(
            postings, other, "token", "inner", row_id="set_id", hot=self._hot_tokens
        )

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Filter the stored candidate pairs to those that meet the threshold, and add their ``similarity``."""
        threshold, enriched = self._threshold, pairs
        for side, other in (("left", "right"), ("right", "left")):
            sets = self._linkable.selectExpr(
                f"set_id AS `{side}`",
                f"size AS {side}_size",
                f"tokens AS {side}_tokens",
            )
            enriched = skew_join(enriched, sets, side, row_id=other, probe=pairs)

        def verify_batches(batches: Batches) -> Batches:
            for batch in batches:
                rows = zip(
                    batch["left_tokens"],
                    batch["right_tokens"],
                    batch["sizes"].to_pylist(),
                )
                scores = [
                    jaccard(a.values.to_numpy(), b.values.to_numpy(), sizes, threshold)
                    for a, b, sizes in rows
                ]
                scored = batch.select(["left", "right"]).append_column(
                    "similarity", pa.array(scores, pa.float64())
                )
                yield scored.drop_null()

        inputs = enriched.selectExpr(
            "left",
            "right",
            "left_tokens",
            "right_tokens",
            "left_size + right_size AS sizes",
        )
        return map_batches(
            inputs, verify_batches, "left long, right long, similarity double"
        )


def jaccard(
    left: np.ndarray, right: np.ndarray, total_size: int, threshold: Fraction
) -> float | None:
    """Return the Jaccard similarity of two sets, or None if it is below the threshold.

    The arrays hold tokens in ascending order. ``total_size`` sums both set sizes, including shingles not in the arrays.
    """
    min_overlap = ceil(total_size * threshold / (1 + threshold))
    if min(len(left), len(right)) < min_overlap:
        return None
    boundary_token = min(left[-min_overlap], right[-min_overlap])
    left_split = left.searchsorted(boundary_token, "right")
    right_split = right.searchsorted(boundary_token, "right")
    overlap = _intersection_size(left[:left_split], right[:right_split])
    left = left[left_split:]
    right = right[right_split:]
    if hamming_lower_bound(left, right, _SUFFIX_DEPTH) > len(left) + len(right) - 2 * (
        min_overlap - overlap
    ):
        return None
    overlap += _intersection_size(left, right)
    return overlap / (total_size - overlap) if overlap >= min_overlap else None


def hamming_lower_bound(left: np.ndarray, right: np.ndarray, depth: int) -> int:
    """Compute the suffix filter's lower bound on the size of the symmetric difference, using a few binary searches."""
    if not (depth and len(left) and len(right)):
        return abs(len(left) - len(right))
    middle = len(right) // 2
    split = left.searchsorted(right[middle])
    found = int(split < len(left) and left[split] == right[middle])
    first_half_bound = hamming_lower_bound(left[:split], right[:middle], depth - 1)
    return (
        first_half_bound
        + 1
        - found
        + hamming_lower_bound(left[split + found :], right[middle + 1 :], depth - 1)
    )


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return len(np.intersect1d(left, right, assume_unique=True))


def _with_other_prefix(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.withColumnsRenamed({column: f"other_{column}" for column in columns})


def _with_root(rows: DataFrame, components: DataFrame) -> DataFrame:
    labelled = rows.join(
        components.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    return labelled.withColumn("root", coalesce("root", "set_id"))
