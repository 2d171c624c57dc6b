"""Tests for the synthetic dataset used in dry runs."""

import pytest
from pyspark.sql.functions import avg, expr

from lakeloom.audit.conformed import find_orphans
from lakeloom.audit.landed import count_constraint_violations
from lakeloom.ingest.synthetic import SyntheticSnapshot
from lakeloom.medallion.silver import reconcile_order_amounts
from lakeloom.medallion.tables import Medallion
from lakeloom.operators.combine import union_all
from lakeloom.sources.schemas import BRONZE
from tests.support import collect_sorted_rows


def test_tables_have_requested_row_counts_and_declared_schemas(spark):
    snapshot = SyntheticSnapshot(spark, customers=7, orders=30, tickets=0)
    assert [snapshot.read(table).count() for table in BRONZE] == [5, 6, 7, 30, 0]
    assert all(
        snapshot.read(table).dtypes == list(schema.types.items())
        for table, schema in BRONZE.items()
    )


def test_rows_depend_on_seed_but_not_parallelism(spark):
    def generate_orders(seed: int, parallelism: int) -> list[tuple]:
        session = spark.newSession()
        session.conf.set("spark.sql.leafNodeDefaultParallelism", parallelism)
        return collect_sorted_rows(SyntheticSnapshot(session, seed=seed).read("orders"))

    assert (
        generate_orders(seed=1, parallelism=1)
        == generate_orders(seed=1, parallelism=7)
        != generate_orders(seed=2, parallelism=7)
    )


def test_synthetic_data_passes_audits(spark):
    snapshot = SyntheticSnapshot(spark)
    tables = Medallion(snapshot)
    violations_df = union_all(
        count_constraint_violations(snapshot.read(table), schema)
        for table, schema in BRONZE.items()
    )
    assert violations_df.filter("violations > 0").isEmpty()
    assert find_orphans(tables).isEmpty()
    assert collect_sorted_rows(
        reconcile_order_amounts(tables.orders, tables.products)
        .groupBy("differs")
        .count()
    ) == [(False, 1200)]


def test_discounts_open_tickets_and_missing_scores_occur_at_expected_rates(spark):
    snapshot = SyntheticSnapshot(spark, orders=20_000, tickets=20_000)

    def compute_rate(table: str, condition: str) -> float:
        return snapshot.read(table).agg(avg(expr(condition).cast("int"))).first()[0]

    assert compute_rate("orders", "discount_pct = 0") == pytest.approx(1 / 2, abs=0.015)
    assert compute_rate("support_tickets", "closed_date IS NULL") == pytest.approx(
        1 / 7, abs=0.015
    )
    assert compute_rate(
        "support_tickets", "satisfaction_score IS NULL"
    ) == pytest.approx(1 / 6, abs=0.015)
