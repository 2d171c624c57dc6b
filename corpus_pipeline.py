"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. Its result is
checkpointed as Parquet in the shared directory, so losing an executor recomputes at most one stage.

The first stage drops null and empty texts. Duplicate rows are deduplicated, extra columns are preserved
until the packing stage, and an empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession

from lakeloom.llm.corpus import read_table, store
from lakeloom.llm.exact_dedup import drop_exact_duplicates
from lakeloom.llm.jaccard_join import drop_near_duplicates
from lakeloom.llm.packing import pack_pieces
from lakeloom.llm.pii import sanitise
from lakeloom.llm.quality_rules import drop_low_quality
from lakeloom.llm.queries import SEQUENCE_TOKENS, build_training_pieces


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, too repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster.

    Uses a Jaccard similarity threshold of 0.8 over five-word shingles. Texts with no words are always kept.
    """
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and the terms that disclose it, and update ``n_chars``. No rows are dropped."""
    return sanitise(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences.

    Returns one row per document piece, with its position and token ids. Null text is treated as empty.
    """
    packed_df = pack_pieces(build_training_pieces(docs), SEQUENCE_TOKENS)
    return packed_df.selectExpr("* EXCEPT (token_ids)", "token_ids")


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("pii", pii),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final checkpointed result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
