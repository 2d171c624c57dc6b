"""Publish entities as views, join them through their relationships, and validate their constraints.

Declared keys are not assumed to be unique. One side of every join is first reduced to one row per join key,
so duplicate keys are reported as a count and never cause join fan-out.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, zeroifnull

from lakeloom.entities.declaration import EntitySchema, Entity, Relationship
from lakeloom.errors import ModelError
from lakeloom.operators.combine import union_with_label
from lakeloom.operators.joins import dimension_join
from lakeloom.sources import TableSource
from lakeloom.sources.scratch import materialize

MATCHES = "matches"


def view_name(entity: Entity) -> str:
    """Return the entity's SQL view name, such as ``entity_salesfact``."""
    return f"entity_{entity.name.lower()}"


@dataclass(frozen=True)
class EntityModel:
    """An entity model backed by ``tables``, which may be a stored or secured layer."""

    tables: TableSource

    def rows(self, entity: Entity) -> DataFrame:
        """Return the entity's rows. Raise ``ModelError`` if its table is missing a declared column."""
        entity_df = self._bind(entity)
        return entity_df.distinct() if entity.embedded else entity_df

    def occurrences(self, entity: Entity) -> DataFrame:
        """Return each distinct entity row with the ``count`` of its occurrences in the table."""
        return self._bind(entity).groupBy(entity.columns).count()

    def publish(self, schema: EntitySchema) -> None:
        """Create a temporary view for every entity. No views are created if any mapping is invalid."""
        views = {view_name(entity): self.rows(entity) for entity in schema.entities}
        for name, df in views.items():
            df.createOrReplaceTempView(name)

    def look_up(
        self, rel: Relationship, columns: Sequence[str], probe: DataFrame | None = None
    ) -> DataFrame:
        """Enrich source rows with a ``matches`` count and the target's ``columns``, each the minimum over all matches.

        ``rel`` must have a single join key. ``probe`` is passed to :func:`~lakeloom.operators.joins.dimension_join`.
        """
        (join_key,) = rel.on
        agg_exprs = [F.min(name).alias(name) for name in columns]
        lookup_df = (
            self.rows(rel.target)
            .groupBy(join_key)
            .agg(count("*").alias(MATCHES), *agg_exprs)
        )
        if rel.target.embedded:
            # The lookup is small, but the optimizer cannot infer that from the size of its source table.
            lookup_df = materialize(lookup_df)
        joined_df = dimension_join(
            self.rows(rel.source),
            lookup_df,
            join_key,
            "left",
            row_id=rel.source.key[0],
            probe=probe,
        )
        return joined_df.select(*rel.source.columns, MATCHES, *columns).fillna(
            0, MATCHES
        )

    def roll_up(self, rel: Relationship, agg_exprs: Sequence[Column]) -> DataFrame:
        """Return each target row with a ``matches`` count and ``agg_exprs`` computed over its matching source rows."""
        totals_df = (
            self.rows(rel.source)
            .groupBy(*rel.on)
            .agg(count("*").alias(MATCHES), *agg_exprs)
        )
        agg_columns = totals_df.columns[len(rel.on) :]
        if rel.groups_its_own_table:
            joined_df = totals_df.withColumns(
                {
                    name: when(_has_non_null_join_keys(rel), col(name))
                    for name in agg_columns
                }
            )
        else:
            joined_df = self.rows(rel.target).join(totals_df, list(rel.on), "left")
        return joined_df.select(*rel.target.columns, *agg_columns).fillna(0, MATCHES)

    def key_violations(self, entity: Entity) -> DataFrame:
        """Return non-null keys with multiple ``variants``, with row counts in ``total`` and for the ``largest`` one."""
        grouped_by_key = (
            self.occurrences(entity)
            .dropna(subset=list(entity.key))
            .groupBy(*entity.key)
        )
        return grouped_by_key.agg(
            count("*").alias("variants"),
            F.sum("count").alias("total"),
            F.max("count").alias("largest"),
        ).filter("variants > 1")

    def audit_keys(self, schema: EntitySchema) -> DataFrame:
        """Return each entity's row count, distinct key count and key uniqueness. Null counts as one value."""

        def count_rows_and_keys(entity: Entity) -> DataFrame:
            key_counts_df = self.rows(entity).groupBy(*entity.key).count()
            return key_counts_df.agg(
                zeroifnull(F.sum("count")).alias("row_count"),
                count("*").alias("key_count"),
            )

        audit_df = union_with_label(
            "entity",
            {entity.name: count_rows_and_keys(entity) for entity in schema.entities},
        )
        return audit_df.withColumn("key_unique", col("row_count") == col("key_count"))

    def audit_relationships(self, schema: EntitySchema) -> DataFrame:
        """For each relationship, count the source rows with no target match and those with multiple matches."""

        def count_violations(rel: Relationship) -> DataFrame:
            dfs_by_side = {
                "source": self.rows(rel.source),
                "target": self.rows(rel.target),
            }
            key_counts_df = (
                union_with_label(
                    "end",
                    {side: df.select(*rel.on) for side, df in dfs_by_side.items()},
                )
                .groupBy(*rel.on)
                .agg(
                    count_if(col("end") == "source").alias("rows"),
                    count_if(
                        (col("end") == "target") & _has_non_null_join_keys(rel)
                    ).alias(MATCHES),
                )
            )
            return key_counts_df.agg(
                F.sum("rows").alias("from_rows"),
                F.sum(when(col(MATCHES) == 0, col("rows"))).alias("unmatched_rows"),
                F.sum(when(col(MATCHES) > 1, col("rows"))).alias("ambiguous_rows"),
            )

        audit_df = union_with_label(
            "relationship",
            {rel.name: count_violations(rel) for rel in schema.relationships},
        ).fillna(0)
        return audit_df.withColumn(
            "holds", col("unmatched_rows") + col("ambiguous_rows") == 0
        )

    def _bind(self, entity: Entity) -> DataFrame:
        table_df = self.tables.read(entity.table)
        if missing_columns := [
            column for column in entity.columns if column not in table_df.columns
        ]:
            raise ModelError(
                f"{entity.name} is bound to {missing_columns}, which {entity.table} does not have."
            )
        return table_df.select(entity.columns)


def _has_non_null_join_keys(rel: Relationship) -> Column:
    return reduce(and_, [col(column).isNotNull() for column in rel.on])
