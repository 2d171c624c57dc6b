"""Predefined corpus jobs. Each takes a SparkSession and the directory of ``documents``, ``labels`` and ``pages``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from lakeloom.llm import bpe
from lakeloom.llm.corpus import read_table
from lakeloom.llm.exact_dedup import find_exact_duplicates
from lakeloom.llm.identifiers import IDENTIFIERS
from lakeloom.llm.jaccard_join import find_near_duplicate_groups
from lakeloom.llm.licenses import scan_licenses
from lakeloom.llm.packing import tokenize_and_split, pack_pieces
from lakeloom.llm.pii import find_personal_data
from lakeloom.llm.quality_classifier import score_quality
from lakeloom.llm.quality_rules import evaluate_quality
from lakeloom.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from lakeloom.llm.vocabulary import ID_BYTES, Vocabulary, get_tokenizer_path

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
MIN_QUALITY_SCORE = 0.3
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

# DuckDB reference queries for exact_dedup and jaccard_groups.
EXACT_DEDUP_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""
JACCARD_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 1, 2)), lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2])
    )) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 90 * (a.n_shingles + b.n_shingles - n)
), reached (doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reached JOIN links ON one = member
)
SELECT doc_id, n_shingles, min(member) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text digest, its duplicate group's size and the id of the copy to keep."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def compute_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Labels for 20% of the ids are held out for model evaluation."""
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
    scores = score_quality(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "labels").filter(~is_held_out),
    )
    prediction = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", prediction.alias("predicted")
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents linked by a Jaccard similarity of at least 0.9 over three-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), words=3, threshold=0.9
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence and all its matches as ``license:start:end``, best first."""
    scan_results = scan_licenses(read_table(spark, data_dir, "documents"))
    return scan_results.withColumn("matches", _listed(col("matches"), "license"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    round_tripped = bpe.round_trip(
        read_table(spark, data_dir, "documents"),
        Vocabulary.from_file(get_tokenizer_path(TOKENIZER)),
    )
    return round_tripped.selectExpr(
        "doc_id",
        f"length(token_ids) DIV {ID_BYTES} AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document identifier counts by kind, a digest of their spans, and all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    kinds = [identifier.kind for identifier in IDENTIFIERS]
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        sha2(_listed(filter_spans(*kinds), "kind"), 256).alias("base_sha256"),
        _listed(col("spans"), "kind").alias("spans"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with its token id checksum and its position in a packed 1,024-token sequence."""
    return pack_pieces(
        build_training_pieces(read_table(spark, data_dir, "documents")).drop(
            "token_ids"
        ),
        SEQUENCE_TOKENS,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and the results of the fixed rules and outlier detection."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    verdicts = evaluate_quality(read_table(spark, data_dir, "documents"))
    return verdicts.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by its matching rule, falling back to models trained on the rules."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into pieces using the default tokenizer and sequence length, and add checksum ``ids_crc32``."""
    pieces = tokenize_and_split(
        docs,
        Vocabulary.from_file(get_tokenizer_path(TOKENIZER)),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
    return pieces.withColumn("ids_crc32", crc32("token_ids"))


def _listed(spans: Column, label_field: str) -> Column:
    return array_join(
        transform(
            spans,
            lambda span: concat_ws(":", span[label_field], span["start"], span["end"]),
        ),
        ",",
    )
