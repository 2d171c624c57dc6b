"""Top-N and ranking operators. Ranks are added as the ``rank_no`` column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc_nulls_last,
    lit,
    spark_partition_id,
)

from lakeloom.operators.joins import null_safe_join
from lakeloom.sources.scratch import materialize

RANK = "rank_no"


def top(rows: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows. Each task keeps only its local top ``n``, which avoids a global sort."""
    return (
        rows.orderBy(*order)
        .limit(n)
        .withColumn(RANK, F.row_number().over(Window.orderBy(*order)))
    )


def top_n_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group.

    Spark also applies the row number limit before the shuffle (``WindowGroupLimit``), so even a very large
    group shuffles only ``n`` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn(RANK, row_number).filter(col(RANK) <= n)


def rank_with_ties(rows: DataFrame, score: Column, *, descending: bool) -> DataFrame:
    """Rank all rows by ``score``, nulls last; ties share a rank and leave a gap.

    Intended for aggregated report data. The running total is computed in a single task, which processes
    only one count per distinct score rather than the full rows.
    """
    scored_df = rows.withColumn("_score", score)
    order = desc_nulls_last("_score") if descending else asc_nulls_last("_score")
    preceding_count = F.sum("count").over(Window.orderBy(order)) - col("count")
    ranks = (
        scored_df.groupBy("_score")
        .count()
        .select("_score", (preceding_count + 1).cast("int").alias(RANK))
    )
    return null_safe_join(scored_df, ranks, ["_score"]).select(RANK, *rows.columns)


def rank_per_group(rows: DataFrame, group: str, order: Sequence[Column]) -> DataFrame:
    """Assign row numbers within groups of any size using range partitioning. ``order`` must be a total order.

    Range boundaries come from a sample, so the partitions are materialized before they are counted.
    """
    partitioned_df = materialize(
        rows.repartitionByRange(group, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    numbered_df = with_exclusive_prefix_sum(
        partitioned_df, RANK, lit(1), group=group, shard="_range", order=order
    )
    return numbered_df.select(*rows.columns, (col(RANK) + 1).alias(RANK))


def with_exclusive_prefix_sum(
    rows: DataFrame,
    name: str,
    weight: Column,
    *,
    group: str,
    shard: str,
    order: Sequence[str | Column]
) -> DataFrame:
    """Add column ``name`` with the sum of ``weight`` over the group's preceding rows, by ``shard`` then ``order``.

    No task holds more than one shard of a group. Each shard's offset is derived from the shard subtotals.
    ``rows`` is read twice, so it should be materialized.
    """

    def sum_preceding(window) -> Column:
        return coalesce(
            F.sum("_weight").over(window.rowsBetween(Window.unboundedPreceding, -1)),
            lit(0),
        )

    weighted_df = rows.withColumn("_weight", weight)
    subtotals = weighted_df.groupBy(group, shard).agg(F.sum("_weight").alias("_weight"))
    offsets = subtotals.select(
        group,
        shard,
        sum_preceding(Window.partitionBy(group).orderBy(shard)).alias("_start"),
    )
    local_sum = sum_preceding(Window.partitionBy(group, shard).orderBy(*order))
    return (
        weighted_df.join(offsets, [group, shard])
        .withColumn(name, col("_start") + local_sum)
        .drop("_weight", "_start")
    )
