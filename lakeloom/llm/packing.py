"""Pack documents into training sequences by minimum bin slack (Gupta and Ho, 1999; Fleszar and Hindi, 2002).

Each sequence starts with the longest remaining piece. A bitset subset-sum search over the available lengths
finds the combination with the least slack, and those pieces are removed. Pieces of equal length are
interchangeable, so the search needs only the histogram of lengths: at most ``capacity`` entries for any
corpus. Spark then ranks the pieces within each length and joins them to their slots in the plan.

Many combinations usually tie on slack, and the tie-break determines which pieces remain at the end. So
planning runs in several passes, each prioritising the lengths whose sequences had slack in earlier passes.

A null text is treated as empty and gives one piece containing only the end token. Duplicate rows are each packed, a
null ``doc_id`` is preserved, other document columns are ignored, and an empty table gives an empty result.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from functools import cache
from itertools import pairwise

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lakeloom.llm.corpus import store, select_texts, row_struct
from lakeloom.llm.transducer import StreamingEncoder
from lakeloom.llm.vocabulary import ID_BYTES, Vocabulary
from lakeloom.llm.workers import Batches, map_batches
from lakeloom.operators.joins import get_shuffle_partitions
from lakeloom.operators.ranking import with_exclusive_prefix_sum

# The byte-level split pattern. Alternatives without lookahead are grouped, which tiktoken matches much faster.
_PIECE_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""
# tiktoken is the faster encoder, but its stack overflows on runs of about a million characters.
_STREAMING_THRESHOLD_CHARS = 200_000
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "token_ids": pa.binary(),
    }
)
_PLANNING_PASSES = 8
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_and_split(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize into ``doc_id``, ``piece``, ``start``, ``length`` and packed ``token_ids``, appending ``end_id``.

    Only documents longer than ``capacity`` are split. All their pieces except the first are filled to capacity.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def tokenize_batches(batches: Batches) -> Batches:
        tokens = {
            "mergeable_ranks": broadcast_vocab.value.ordinary_ids(),
            "special_tokens": broadcast_vocab.value.special_ids,
        }
        encoding = tiktoken.Encoding("pieces", pat_str=_PIECE_PATTERN, **tokens)
        get_streaming_encoder = cache(lambda: StreamingEncoder(broadcast_vocab.value))
        for batch in batches:
            rows = []
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            ):
                if len(text) < _STREAMING_THRESHOLD_CHARS:
                    ids = (
                        encoding.encode_to_numpy(text, allowed_special="all")
                        .astype("<u4")
                        .tobytes()
                    )
                else:
                    ids = b"".join(get_streaming_encoder().encode([text]))
                ids += end_id.to_bytes(ID_BYTES, "little")
                ends = reversed(range(len(ids) // ID_BYTES, 0, -capacity))
                for piece, (start, end) in enumerate(pairwise([0, *ends])):
                    rows.append(
                        (
                            doc_id,
                            piece,
                            start,
                            end - start,
                            ids[start * ID_BYTES : end * ID_BYTES],
                        )
                    )
            yield pa.record_batch(list(zip(*rows)), schema=_PIECE_SCHEMA)

    return map_batches(
        select_texts(docs),
        tokenize_batches,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id``, numbered from 0, and ``offset`` to rows whose ``length`` is from 1 to ``capacity``.

    The placement depends on the rows and the number of shuffle partitions, but not on row order.
    """
    spark = pieces.sparkSession
    stored = store(
        pieces.drop("sequence_id", "offset").select(
            row_struct(), "length", xxhash64("*").alias("lot")
        )
    )
    histogram_df = stored.groupBy(
        when(col("length").between(1, capacity), col("length"))
    ).count()
    histogram = dict(histogram_df.collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )

    sharded = stored.withColumn("shard", pmod("lot", get_shuffle_partitions(spark)))
    ranked = with_exclusive_prefix_sum(
        sharded, "rank", lit(1), group="length", shard="shard", order=["lot"]
    )
    slots = spark.createDataFrame(_build_slot_table(histogram, capacity))
    assigned = ranked.join(broadcast(slots), "length").filter(
        "first_rank <= rank AND rank < end_rank"
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``: concatenated ``token_ids``, and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids"))).alias(
        "pieces"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate(
                "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def optimize_packing_plan(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[Counter, int]]:
    """Return the :func:`minimum_slack_patterns` plan with the fewest sequences over several value correction passes.

    Each length's priority starts at its token count. Each pass adds twice its pieces' average share of sequence slack.
    """
    lower_bound = -(
        -sum(length * count for length, count in histogram.items()) // capacity
    )
    priorities = {length: float(length) for length in histogram}
    plans = {}
    for _ in range(_PLANNING_PASSES):
        plan = list(minimum_slack_patterns(histogram, capacity, priorities.get))
        plans[sum(repeats for _, repeats in plan)] = plan
        if lower_bound in plans:
            break
        for pattern, repeats in plan:
            slack_per_token = capacity / sum(pattern.elements()) - 1
            for length, count in pattern.items():
                priorities[length] += (
                    2 * length * slack_per_token * count * repeats / histogram[length]
                )
    return plans[min(plans)]


def minimum_slack_patterns(
    histogram: Mapping[int, int],
    capacity: int,
    priority: Callable[[int], float] = float,
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns (combinations of lengths) and their repeat counts, covering every piece in ``histogram``.

    A pattern stays optimal while enough of its pieces remain, so it is repeated without searching again. That
    leaves one of its lengths with too few pieces for another repeat, and at most half its previous count, so there
    are only about ``capacity * log(capacity)`` patterns at worst. ``priority`` only breaks ties.
    """
    histogram = +Counter(
        {
            length: histogram[length]
            for length in sorted(sorted(histogram), key=priority)
        }
    )
    while histogram:
        longest = max(histogram)
        pattern = solve_subset_sum(
            {**histogram, longest: histogram[longest] - 1}, capacity - longest
        )
        pattern[longest] += 1
        repeats = min(histogram[length] // count for length, count in pattern.items())
        histogram -= Counter(
            {length: count * repeats for length, count in pattern.items()}
        )
        yield pattern, repeats


def solve_subset_sum(histogram: Mapping[int, int], capacity: int) -> Counter:
    """Return the lengths, with their counts, that give the largest sum not exceeding ``capacity``.

    Bit ``n`` of ``reachable`` is set if some subset sums to ``n``. Ties are broken by taking as many pieces as
    possible of the last length in ``histogram``, then of the one before it, and so on.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in histogram.items():
        for _ in range(min(count, capacity // length)):
            history.append((length, reachable))
            reachable |= (reachable << length) & capacity_mask
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        if length <= total and prev_reachable >> (total - length) & 1:
            selected[length] += 1
            total -= length
    return selected


def _build_slot_table(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Build a lookup table with one row per pattern and length, mapping a range of ranks to sequences and offsets."""
    slots, next_rank, next_sequence = [], Counter(), 0
    for pattern, repeats in optimize_packing_plan(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * repeats,
                    count,
                    next_sequence,
                    offset,
                )
            )
            next_rank[length] += count * repeats
            offset += count * length
        next_sequence += repeats
    return pa.table(
        {
            name: pa.array([slot[i] for slot in slots], pa.int64())
            for i, name in enumerate(_SLOT_COLUMNS)
        }
    )
