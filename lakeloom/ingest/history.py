"""Slowly changing dimension (SCD) Type 2 history: every version of a mirrored row with its validity period.

A version depends on the changes before and after it, but the change feed may be heavily skewed toward one key.
Each key's changes are therefore split into chunks by log position (the ``stretch`` column). Window functions
run within each chunk, then over one summary row per chunk to carry state across chunk boundaries.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    last,
    lead,
    lit,
    md5,
    row_number,
    struct,
    to_json,
    unhex,
    when,
)

from lakeloom.ingest.mirror import CHANGE_FEEDS
from lakeloom.ingest.versions import DELETE_OPERATION
from lakeloom.operators.combine import union_all
from lakeloom.operators.dedup import deduplicate_by_key
from lakeloom.sources import TableSource
from lakeloom.sources.keyed_table import DELETED, KeyedTable
from lakeloom.sources.schemas import BRONZE, select_declared_columns

POSITIONS_PER_CHUNK = 2**20


def upsert_history(source: TableSource, table: str, history_table: KeyedTable) -> None:
    """Upsert into a history table keyed by ID and ``version_no``, writing only versions that differ.

    A late-arriving change can renumber subsequent versions or remove one of them.
    """
    versions_df = build_version_history(source, table)
    if not history_table.exists():
        history_table.replace(versions_df)
        return
    existing_df = history_table.read()
    tombstones_df = existing_df.join(
        versions_df, list(history_table.key), "left_anti"
    ).withColumn(DELETED, lit(True))
    history_table.upsert(
        versions_df.subtract(existing_df)
        .withColumn(DELETED, lit(False))
        .unionByName(tombstones_df)
    )
    history_table.compact_if_due()


def build_version_history(
    source: TableSource, table: str, positions_per_chunk: int = POSITIONS_PER_CHUNK
) -> DataFrame:
    """Return each version's key, ``version_no``, raw columns, ``valid_from``, ``valid_to`` and ``is_current``.

    Changes are applied in log order, and no-op changes are ignored. Snapshot rows have a null
    ``valid_from``. A delete closes a version, and reinserting the key starts a new one.
    """
    key = BRONZE[table].key
    columns = BRONZE[table].columns
    snapshot_df = deduplicate_by_key(
        select_declared_columns(table, source.read(table)), key
    )
    changes_df = source.read(CHANGE_FEEDS[table]).drop("landed_at").distinct()
    is_not_delete = ~col("operation").eqNullSafe(DELETE_OPERATION)
    events_df = union_all([snapshot_df, changes_df]).withColumns(
        {
            "stretch": coalesce(
                expr(f"change_seq DIV {positions_per_chunk}"), lit(-(2**63))
            ),
            "state": when(is_not_delete, unhex(md5(to_json(struct(*columns))))),
        }
    )

    chunk_window = Window.partitionBy(key, "stretch").orderBy(
        asc_nulls_first("change_seq")
    )
    is_first = row_number().over(chunk_window) == 1
    has_changed = ~col("state").eqNullSafe(lag("state").over(chunk_window))
    candidates_df = events_df.withColumns(
        {"opens": is_first, "differs": has_changed}
    ).filter("opens OR differs")
    transitions_df = candidates_df.join(
        _compute_chunk_boundaries(candidates_df, key), [key, "stretch"]
    ).filter("opening_counts OR NOT opens")
    periods_df = transitions_df.withColumns(
        {
            "version_no": (
                col("earlier_versions") + count("state").over(chunk_window)
            ).cast("int"),
            "valid_to": coalesce(
                lead("committed_at").over(chunk_window), "next_change_at"
            ),
        }
    )
    return periods_df.filter("state IS NOT NULL").selectExpr(
        key,
        "version_no",
        *columns[1:],
        "committed_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def _compute_chunk_boundaries(candidates_df: DataFrame, key: str) -> DataFrame:
    """Return, per chunk, whether its first event changes the row, the prior version count and the next change time."""
    chunks_df = candidates_df.groupBy(key, "stretch").agg(
        expr("max(state) FILTER (WHERE opens) AS first_state"),
        expr("max(struct(change_seq, state)).state AS last_state"),
        expr("count(state) FILTER (WHERE NOT opens) AS later_versions"),
        expr("max(committed_at) FILTER (WHERE opens) AS opened_at"),
        expr("min_by(committed_at, change_seq) FILTER (WHERE NOT opens) AS second_at"),
    )
    key_window = Window.partitionBy(key).orderBy("stretch")
    later_chunks_window = (
        Window.partitionBy(key)
        .orderBy(desc("stretch"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_boundary_change = ~col("first_state").eqNullSafe(
        lag("last_state").over(key_window)
    )
    version_count = expr(
        "later_versions + int(opening_counts AND first_state IS NOT NULL)"
    )
    first_change_at = expr("if(opening_counts, opened_at, second_at)")
    return chunks_df.withColumn("opening_counts", is_boundary_change).select(
        key,
        "stretch",
        "opening_counts",
        (F.sum(version_count).over(key_window) - version_count).alias(
            "earlier_versions"
        ),
        last(first_change_at, ignorenulls=True)
        .over(later_chunks_window)
        .alias("next_change_at"),
    )
