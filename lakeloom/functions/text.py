"""String masking and cleaning expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, left, length, lit, nullif, right, when


def partial_mask(
    column: str, prefix: int = 3, padding: str = "****", suffix: int = 0
) -> Column:
    """Show only the first ``prefix`` and last ``suffix`` characters, with ``padding`` between them.

    Values too short to mask partially are replaced entirely by ``padding``. Nulls are preserved.
    """
    text = col(column)
    masked = concat(left(text, lit(prefix)), lit(padding), right(text, lit(suffix)))
    return when(length(text) <= prefix + suffix, lit(padding)).otherwise(masked)


def empty_to_null(column: str) -> Column:
    """Convert empty strings to null, since CSV cannot distinguish them from missing values."""
    return nullif(col(column), lit(""))
