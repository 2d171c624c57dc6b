"""A shared monthly date spine, so that results include months without sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    explode,
    lit,
    make_date,
    month,
    months_between,
    sequence,
    year,
)

from lakeloom.medallion.gold import SALES_SUMMARY
from lakeloom.metrics.model import MetricModel
from lakeloom.sources.scratch import materialize

_MONTH_KEY = ["sales_year", "sales_month"]


def build_month_calendar(df: DataFrame) -> DataFrame:
    """Generate one row per month from the earliest to the latest ``sales_year`` and ``sales_month`` in ``df``."""
    first_day = make_date(*_MONTH_KEY, lit(1))
    bounds_df = df.agg(
        F.min(first_day).alias("earliest"), F.max(first_day).alias("latest")
    )
    offsets = sequence(lit(0), months_between("latest", "earliest").cast("int"))
    month_start = add_months("earliest", "offset")
    return bounds_df.withColumn("offset", explode(offsets)).select(
        month_start.alias("month_start"),
        year(month_start).alias("sales_year"),
        month(month_start).alias("sales_month"),
    )


def aggregate_by_calendar_month(
    model: MetricModel, measures: Sequence[str]
) -> DataFrame:
    """Compute sales measures for every month from the first sale to the last, with nulls for months without sales."""
    monthly_df = materialize(model.query(SALES_SUMMARY, _MONTH_KEY, measures))
    return (
        build_month_calendar(monthly_df)
        .join(monthly_df, _MONTH_KEY, "left")
        .select("month_start", *_MONTH_KEY, *measures)
    )
