"""Build the shingle set of each distinct text, sorted by ascending corpus frequency.

Exploding to one row per shingle would shuffle several times the size of the corpus. Instead, texts are
hash-partitioned into blocks of a few megabytes, and each block looks up the frequencies of its distinct
shingles using packed arrays:

1. Each block sends its shingles and their local counts to the matching hash buckets, at a few bytes each.
2. Each bucket sums the counts across blocks and returns a one-byte quantized frequency per shingle.
3. Each block sorts its sets by the returned frequencies.

Counts are pre-aggregated per block, so frequent shingles do not cause skew.
Shingles are 56-bit hashes, and only their leading bits are used for counting. Collisions can overestimate a
shingle's frequency, but the order is consistent across all sets, which is all that prefix filtering requires.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, pmod, xxhash64
from xxhash import xxh3_64_intdigest

from lakeloom.llm.corpus import store, text_digest, select_texts
from lakeloom.llm.exact_dedup import find_heavy_hitters, drop_heavy_hitter_duplicates
from lakeloom.llm.workers import ship_library
from lakeloom.operators.joins import get_shuffle_partitions

BITMAP_LONGS = 4

_BLOCK_BYTES = 8 * 2**20
_ROW_BYTES = 64
_HASH_BITS = 56
_SENT_BITS = 32
# The odd multipliers of the SplitMix64 generator.
_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class ShingleSets:
    """The materialized document-to-digest mapping and shingle sets.

    ``members`` has ``doc_id`` and ``digest`` for every input row. ``sets`` has one row per ``digest``, with a
    unique ``set_id``, the set's ``size``, and ``tokens``: the shingles shared with other texts, encoded as longs
    and sorted by ascending frequency. ``tokens`` is empty if too few are shared to reach the similarity threshold.
    Each token flips one bit of ``bitmap``, so the Hamming distance between two bitmaps is a lower bound on the
    number of tokens in which the sets differ.
    """

    members: DataFrame
    sets: DataFrame


def build_shingle_sets(
    docs: DataFrame, shingle_size: int, threshold: Fraction
) -> ShingleSets:
    """Shingle each distinct text once, in full, and sort each set by frequency across all distinct texts."""
    ship_library(docs.sparkSession)
    texts = select_texts(docs).select("*", text_digest())
    members = store(
        texts.select("doc_id", "digest", octet_length("text").alias("n_bytes"))
    )
    total_bytes = members.agg(F.sum(col("n_bytes") + _ROW_BYTES)).first()[0] or 0
    n_blocks = max(
        total_bytes // _BLOCK_BYTES + 1, get_shuffle_partitions(docs.sparkSession)
    )
    dropped_bits = max(_HASH_BITS - _SENT_BITS - (n_blocks - 1).bit_length(), 0)

    def build_requests(block: pa.Table) -> pa.Table:
        return _build_frequency_requests(block, shingle_size, dropped_bits)

    def build_sets(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_ordered_sets(
            block, responses, shingle_size, dropped_bits, threshold
        )

    blocks = (
        drop_heavy_hitter_duplicates(texts, find_heavy_hitters(members))
        .select(pmod(xxhash64("digest"), n_blocks).alias("block"), "digest", "text")
        .repartition("block")
        .dropDuplicates(["block", "digest"])
        .groupBy("block")
    )
    requests = blocks.applyInArrow(
        build_requests, "asker long, bucket long, keys binary, counts binary"
    )
    responses = requests.groupBy("bucket").applyInArrow(
        _compute_rarity_responses, "asker long, bucket long, rarity binary"
    )
    schema = (
        "digest binary, set_id long, size long, tokens array<long>, bitmap array<long>"
    )
    sets = blocks.cogroup(responses.groupBy("asker")).applyInArrow(build_sets, schema)
    return ShingleSets(members.drop("n_bytes"), store(sets))


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as parallel arrays of ascending indices into ``texts`` and hashes.

    A-Z are lowercased and words are split on ASCII whitespace. A text with fewer than ``shingle_size`` words
    yields a single shingle of all its words, and a text with no words yields none.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(split.flatten(), "")
    encoded = split.flatten().filter(is_word).dictionary_encode()
    text_indices = (
        pc.list_parent_indices(split).filter(is_word).to_numpy().astype(np.int32)
    )
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()
    ]

    hashes = word_hashes.copy()
    span_lengths = np.ones(len(text_indices), np.int32)
    for offset in range(1, shingle_size):
        same_text = text_indices[offset:] == text_indices[:-offset]
        np.copyto(
            hashes[:-offset],
            hashes[:-offset] * _MULTIPLIERS[0] + word_hashes[offset:],
            where=same_text,
        )
        span_lengths[:-offset] += same_text
    is_shingle = (span_lengths == shingle_size) | _run_starts(text_indices)
    text_indices = text_indices[is_shingle]
    hashes = hashes[is_shingle]
    hashes = ((hashes ^ hashes >> 32) * _MULTIPLIERS[1] >> 64 - _HASH_BITS).view(
        np.int64
    )

    _sort_segments(hashes, np.searchsorted(text_indices, np.arange(len(texts) + 1)))
    is_distinct = _run_starts(text_indices) | _run_starts(hashes)
    return text_indices[is_distinct], hashes[is_distinct]


def _build_frequency_requests(
    block: pa.Table, shingle_size: int, dropped_bits: int
) -> pa.Table:
    _, hashes = hash_shingles(block["text"].combine_chunks(), shingle_size)
    keys, counts = np.unique(hashes >> dropped_bits, return_counts=True)
    bucket_starts = np.flatnonzero(_run_starts(keys >> _SENT_BITS))
    offsets = np.append(bucket_starts, len(keys))
    return pa.table(
        {
            "asker": pa.repeat(block["block"][0], len(bucket_starts)),
            "bucket": keys[bucket_starts] >> _SENT_BITS,
            "keys": _pack(keys.astype(np.uint32), offsets),
            "counts": _pack(counts.astype(np.uint32), offsets),
        }
    )


def _compute_rarity_responses(requests: pa.Table) -> pa.Table:
    """Quantize shingle frequencies into ``rarity``: 0 for a shingle in one text, plus four per doubling."""
    _, key_indices = np.unique(
        _unpack(requests["keys"], np.uint32), return_inverse=True
    )
    frequencies = np.bincount(key_indices, _unpack(requests["counts"], np.uint32))
    rarity = np.minimum(4 * np.log2(frequencies), 127).astype(np.uint8)
    offsets = np.cumsum(
        [0, *pc.binary_length(requests["keys"]).to_numpy() * 8 // _SENT_BITS]
    )
    return requests.select(["asker", "bucket"]).append_column(
        "rarity", _pack(rarity[key_indices], offsets)
    )


def _build_ordered_sets(
    block: pa.Table,
    responses: pa.Table,
    shingle_size: int,
    dropped_bits: int,
    threshold: Fraction,
) -> pa.Table:
    # Sort so that set ids are deterministic regardless of the row order after the shuffle.
    block = block.sort_by("digest")
    text_indices, hashes = hash_shingles(block["text"].combine_chunks(), shingle_size)
    _, key_indices = np.unique(hashes >> dropped_bits, return_inverse=True)
    rarity = _unpack(responses.sort_by("bucket")["rarity"], np.uint8)[key_indices]

    sizes = np.bincount(text_indices, minlength=len(block))
    shared_counts = np.bincount(text_indices[rarity > 0], minlength=len(block))
    is_candidate = shared_counts * threshold.denominator >= sizes * threshold.numerator
    token_mask = (rarity > 0) & is_candidate[text_indices]
    tokens = rarity[token_mask].astype(np.int64) << _HASH_BITS | hashes[token_mask]
    bitmaps = np.zeros(len(block) * BITMAP_LONGS, np.int64)
    np.bitwise_xor.at(
        bitmaps,
        text_indices[token_mask] * BITMAP_LONGS + tokens // 64 % BITMAP_LONGS,
        1 << tokens % 64,
    )
    offsets = np.append(0, np.cumsum(shared_counts * is_candidate))
    _sort_segments(tokens, offsets)
    return pa.table(
        {
            "digest": block["digest"],
            "set_id": (block["block"][0].as_py() << 32) + np.arange(len(block)),
            "size": sizes,
            "tokens": pa.ListArray.from_arrays(offsets.astype(np.int32), tokens),
            "bitmap": pa.FixedSizeListArray.from_arrays(bitmaps, BITMAP_LONGS).cast(
                pa.list_(pa.int64())
            ),
        }
    )


def _run_starts(values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def _sort_segments(values: np.ndarray, offsets: np.ndarray) -> None:
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [values[start:end].tobytes() for start, end in pairwise(offsets.tolist())],
        pa.binary(),
    )


def _unpack(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)
