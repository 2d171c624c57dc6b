"""Tests for SCD Type 2 customer history, checked against a sequential replay of the change log."""

import random
from pathlib import Path

import pytest

from lakeloom.ingest.history import upsert_history, build_version_history
from lakeloom.sources.keyed_table import KeyedTable
from tests.rows import at, change, customer
from tests.support import InMemorySource, collect_sorted_rows

VERSION_COLUMNS = (
    "customer_id",
    "version_no",
    "country",
    "valid_from",
    "valid_to",
    "is_current",
)


def make_country_update(change_seq: int, customer_id: str, country: str | None) -> dict:
    return change(
        change_seq,
        "update",
        customer(customer_id, country=country),
        committed=change_seq,
    )


def make_customer_delete(change_seq: int, customer_id: str) -> dict:
    return change(
        change_seq, "delete", {"customer_id": customer_id}, committed=change_seq
    )


def replay_changes(snapshot: list[dict], changes: list[dict]) -> list[list]:
    versions_by_id = {
        row["customer_id"]: [[row["customer_id"], 1, row["country"], None, None, True]]
        for row in snapshot
    }
    for row in changes:
        versions, is_upsert = (
            versions_by_id.setdefault(row["customer_id"], []),
            row["operation"] != "delete",
        )
        if versions and versions[-1][-1]:
            if is_upsert and versions[-1][2] == row["country"]:
                continue
            versions[-1][-2:] = row["committed_at"], False
        if is_upsert:
            versions.append(
                [
                    row["customer_id"],
                    len(versions) + 1,
                    row["country"],
                    row["committed_at"],
                    None,
                    True,
                ]
            )
    return [version for versions in versions_by_id.values() for version in versions]


@pytest.mark.parametrize("stretch_positions", [1, 7, 40, 10**6])
def test_version_history_is_independent_of_change_log_chunk_size(
    spark, stretch_positions
):
    rng, changes = random.Random(0), []
    for seq in range(400):
        customer_id = rng.choice(["C1", "C1", "C1", "C2", "C3"])
        country = rng.choice(["A", "A", "B", None])
        changes.append(
            make_customer_delete(seq, customer_id)
            if rng.random() < 0.3
            else make_country_update(seq, customer_id, country)
        )
    snapshot = [
        customer("C1", country="A"),
        customer("C2", country=None),
        customer("untouched"),
    ]
    source = InMemorySource(
        spark, customers=snapshot, customer_changes=changes[::-1] + changes[::5]
    )
    versions_df = build_version_history(source, "customers", stretch_positions)
    assert collect_sorted_rows(versions_df, *VERSION_COLUMNS) == collect_sorted_rows(
        replay_changes(snapshot, changes)
    )


def test_upsert_history_applies_late_arriving_changes_and_is_idempotent(
    spark, tmp_path
):
    history = KeyedTable(spark, str(tmp_path), ["customer_id", "version_no"])
    changes = [make_country_update(5, "C1", "A")]

    def upsert_and_collect() -> list[tuple]:
        source = InMemorySource(
            spark, customers=[customer("C1", country="A")], customer_changes=changes
        )
        upsert_history(source, "customers", history)
        return collect_sorted_rows(history.read(), *VERSION_COLUMNS)

    assert upsert_and_collect() == [("C1", 1, "A", None, None, True)]
    changes.append(make_customer_delete(3, "C1"))
    for _ in range(2):
        assert upsert_and_collect() == [
            ("C1", 1, "A", None, at(3), False),
            ("C1", 2, "A", at(5), None, True),
        ]
    assert spark.read.parquet(
        str(max(Path(history.path).rglob("_SUCCESS")).parent)
    ).isEmpty()
