"""Support ticket backlog and resolution time metrics.

Both jobs pre-aggregate tickets by day before sorting, so their windows process one row per day and group
regardless of ticket volume. Tickets with a null opening date, or closed before they were opened, are excluded.
A null closing date means the ticket is still open.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    lead,
    lit,
)

_PERCENTILES = (50, 90, 99)


def compute_daily_backlog(
    tickets_df: DataFrame, group_col: str = "priority"
) -> DataFrame:
    """Return the ``opened``, ``closed`` and end-of-day ``open_tickets`` counts per group and day.

    Each group has a row for every day from its first to its last ticket event, including days with no activity.
    """
    events_df = _filter_valid_dates(tickets_df).selectExpr(
        group_col, "stack(2, opened_date, 1, closed_date, -1) AS (day, step)"
    )
    daily_df = (
        events_df.dropna(subset="day")
        .groupBy(group_col, "day")
        .agg(
            count_if(col("step") > 0).alias("opened"),
            count_if(col("step") < 0).alias("closed"),
        )
    )
    day_window = Window.partitionBy(group_col).orderBy("day")
    gap_days = coalesce(datediff(lead("day").over(day_window), "day") - 1, lit(0))
    backlog_df = daily_df.withColumns(
        {
            "open_tickets": F.sum(col("opened") - col("closed")).over(day_window),
            "quiet_days": gap_days,
        }
    )
    return backlog_df.selectExpr(
        "*", "explode(sequence(0, quiet_days)) AS later"
    ).selectExpr(
        group_col,
        "date_add(day, later) AS day",
        "if(later = 0, opened, 0) AS opened",
        "if(later = 0, closed, 0) AS closed",
        "open_tickets",
    )


def compute_resolution_times(
    tickets_df: DataFrame, group_col: str = "priority"
) -> DataFrame:
    """Compute the mean and exact percentiles of days to close per group, using a histogram.

    ``p90_days`` is the minimum number of days within which 90% of tickets were closed. Open tickets are excluded.
    """
    resolution_days = datediff("closed_date", "opened_date").alias("days")
    histogram_df = (
        _filter_valid_dates(tickets_df)
        .dropna(subset="closed_date")
        .groupBy(group_col, resolution_days)
        .agg(count("*").alias("tickets"))
    )
    group_window = Window.partitionBy(group_col)
    cumulative_df = histogram_df.withColumns(
        {
            "so_far": F.sum("tickets").over(group_window.orderBy("days")),
            "total": F.sum("tickets").over(group_window),
        }
    )
    percentile_exprs = [
        expr(
            f"min(days) FILTER (WHERE 100 * so_far >= {percentile} * total) AS p{percentile}_days"
        )
        for percentile in _PERCENTILES
    ]
    return cumulative_df.groupBy(group_col).agg(
        F.sum("tickets").alias("closed_tickets"),
        expr("sum(days * tickets) / sum(tickets) AS average_days"),
        *percentile_exprs,
    )


def _filter_valid_dates(tickets_df: DataFrame) -> DataFrame:
    return tickets_df.filter(
        col("opened_date") <= coalesce("closed_date", "opened_date")
    )
