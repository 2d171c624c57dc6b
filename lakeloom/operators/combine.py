"""Union and join helpers for combining multiple DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import first, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, tagging each row with its DataFrame's name in a leading ``label_column``."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def full_outer_join_all(
    dfs: Iterable[DataFrame], join_keys: Iterable[str] = ()
) -> DataFrame:
    """Perform a null-safe full outer join of any number of DataFrames in a single shuffle.

    Each input must have at most one row per key and share no columns other than ``join_keys``. Without
    join keys, single-row DataFrames are combined into one row.
    """
    union_df, join_keys = union_all(dfs), list(join_keys)
    agg_exprs = [
        first(column, ignorenulls=True).alias(column)
        for column in union_df.columns
        if column not in join_keys
    ]
    return union_df.groupBy(*join_keys).agg(*agg_exprs)
