"""Entry point for answering user questions from the extract in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from lakeloom.assistant.answers import answer_questions
from lakeloom.medallion.gold import CUSTOMER_360, SALES_SUMMARY
from lakeloom.medallion.tables import Medallion
from lakeloom.sources.extract import Extract
from lakeloom.sources.scratch import MaterializedSource


def ask_free_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each free-text question subject to the user's permissions, or refuse it with a reason."""
    source = Extract(spark, data_dir)
    gold = MaterializedSource(spark, Medallion(source), [SALES_SUMMARY, CUSTOMER_360])
    role_members = source.read("role_members")
    owner_map = source.read("account_owner_map")
    return answer_questions(
        source.read("user_questions"), gold, role_members, owner_map
    )
