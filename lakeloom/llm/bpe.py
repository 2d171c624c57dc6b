"""Byte-level BPE encoding and decoding of documents, matching the ``tokenizers`` library.

Each step streams rows within their partition, without a shuffle. Only the vocabulary is broadcast.
``token_ids`` is binary: little-endian unsigned 32-bit integers. No special tokens are added, but any that
appear literally in a text are encoded with their own id and preserved when decoding.

Null texts and null token ids are treated as empty, and long texts are never truncated. Every input row produces
one output row with the same ``doc_id``, even if it is null or duplicated. Other columns are ignored, and empty
input produces an empty result.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from lakeloom.llm.corpus import document_id, select_texts
from lakeloom.llm.transducer import StreamingDecoder, StreamingEncoder
from lakeloom.llm.vocabulary import Vocabulary
from lakeloom.llm.workers import Batches, map_batches


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each document's full ``text``, returning ``doc_id`` and ``token_ids``."""
    return _run_tokenizer_steps(
        select_texts(docs),
        vocabulary,
        [_encode_batches],
        "doc_id long, token_ids binary",
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each document's ``token_ids``, returning ``doc_id`` and ``text``."""
    df = encoded.select(
        document_id(),
        coalesce(col("token_ids").cast("binary"), lit(b"")).alias("token_ids"),
    )
    return _run_tokenizer_steps(
        df, vocabulary, [_decode_batches], "doc_id long, token_ids binary, text string"
    ).drop("token_ids")


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and the decoded ``text`` in one pass, to verify that encoding is lossless."""
    return _run_tokenizer_steps(
        select_texts(docs),
        vocabulary,
        [_encode_batches, _decode_batches],
        "doc_id long, token_ids binary, text string",
    )


def _run_tokenizer_steps(
    df: DataFrame,
    vocabulary: Vocabulary,
    steps: list[Callable[[Batches, Vocabulary], Batches]],
    schema: str,
) -> DataFrame:
    broadcast_vocabulary = df.sparkSession.sparkContext.broadcast(vocabulary)

    def apply_steps(batches: Batches) -> Batches:
        for step in steps:
            batches = step(batches, broadcast_vocabulary.value)
        return batches

    return map_batches(df, apply_steps, schema)


def _encode_batches(batches: Batches, vocabulary: Vocabulary) -> Batches:
    encoder = StreamingEncoder(vocabulary)
    for batch in batches:
        ids = [b"".join(encoder.encode([text])) for text in batch["text"].to_pylist()]
        yield batch.select(["doc_id"]).append_column(
            "token_ids", pa.array(ids, pa.binary())
        )


def _decode_batches(batches: Batches, vocabulary: Vocabulary) -> Batches:
    decoder = StreamingDecoder(vocabulary)
    for batch in batches:
        texts = [
            "".join(decoder.decode([ids])) for ids in batch["token_ids"].to_pylist()
        ]
        yield batch.append_column("text", pa.array(texts, pa.string()))
