"""Per-persona SQL views of customer 360."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from lakeloom.functions.money import exact_sum
from lakeloom.medallion.gold import CUSTOMER_360
from lakeloom.operators.combine import union_with_label
from lakeloom.security.policy import (
    DENIED_COLUMN,
    MASKED_COLUMN,
    MASKED_TAG,
    PERSONAS,
    Access,
)

# Matches a masked name: an optional three-character prefix followed by four asterisks.
_MASKED_NAME_PATTERN = r"(?s)\A(.{3})?\*{4}\z"


def get_view_name(persona: str) -> str:
    """The name of a persona's view, such as ``customer_360_for_analysts``."""
    return f"{CUSTOMER_360}_for_{persona.lower()}"


def publish_views(profiles: DataFrame, row_policy_on: bool = True) -> None:
    """Create or replace a temporary view for each persona. Call again to toggle the row policy."""
    for persona in PERSONAS:
        access = Access.of_roles([persona], row_policy_on)
        access.restrict(CUSTOMER_360, profiles).createOrReplaceTempView(
            get_view_name(persona)
        )


def inspect_views(spark: SparkSession) -> DataFrame:
    """Summarize the data each persona can access through the currently published views.

    Names are reported as masked only if the column is tagged as masked and every non-null value matches the mask.
    """
    all_masked = count_if(~col(MASKED_COLUMN).rlike(_MASKED_NAME_PATTERN)) == 0

    def summarize_view(view: DataFrame) -> DataFrame:
        return view.agg(
            count("*").alias("visible_rows"),
            exact_sum("lifetime_sales").alias("visible_sales"),
            (all_masked & lit(MASKED_TAG in view.schema[MASKED_COLUMN].metadata)).alias(
                "names_masked"
            ),
            lit(DENIED_COLUMN in view.columns).alias("tier_readable"),
        )

    return union_with_label(
        "persona",
        {
            persona: summarize_view(spark.table(get_view_name(persona)))
            for persona in PERSONAS
        },
    )
