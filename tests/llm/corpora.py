"""Helpers for building small synthetic corpora."""

import random
import re
import struct
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "digest",
    "key",
    "case",
    "kept",
    "spans",
    "entities",
    "words",
    "length",
    "score",
    "root",
    "place",
    "token_ids",
    "group",
    "label",
    "host",
    "_salt",
    "a.b",
)

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va".split()


def prose(seed: object, words: int = 120) -> str:
    """Generate synthetic text with up to three sentences per line. Different seeds share almost no word n-grams."""
    rng = random.Random(str(seed))
    random_words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    ]
    sentences = [
        " ".join(random_words[start : start + 10]).capitalize() + "."
        for start in range(0, words, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def apply_random_edits(text: str, seed: object, num_edits: int) -> str:
    """Return the text with randomly chosen words replaced or removed."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], [rng.choice(_SYLLABLES)], [f"new{rng.randrange(10**6)}"]]
        )
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def pack_token_ids(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` tuples.

    The result always includes extra columns whose names collide with the operators' internal columns.
    """
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    rows_with_lengths = [
        (*row, None if row[1] is None else len(row[1])) for row in padded_rows
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    return with_conflicting_columns(
        make_df(spark, schema, rows_with_lengths).repartition(4)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def run_duckdb_query(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        return conn.sql(query).to_arrow_table()
