"""Tests for entities and relationships, using the ``business`` fixture data."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from lakeloom.entities import declaration as declared
from lakeloom.entities.model import EntityModel
from lakeloom.errors import ModelError
from lakeloom.medallion.tables import Medallion
from lakeloom.security.policy import US_ONLY, SecuredTables
from tests.rows import customer, region
from tests.support import InMemorySource, collect_sorted_rows


@pytest.fixture
def entities(stored_gold) -> EntityModel:
    return EntityModel(stored_gold)


def test_published_entities_can_be_queried_by_name(spark, entities):
    entities.publish(declared.GOLD_ENTITIES)
    expected = {
        "customer": 5,
        "region": 3,
        "supportticket": 5,
        "salesfact": 5,
        "product": 3,
    }
    assert {
        name: spark.table(f"entity_{name}").count() for name in expected
    } == expected


def test_invalid_binding_prevents_publishing_any_entity(spark, entities):
    valid = replace(declared.CUSTOMER, name="Client")
    invalid = replace(declared.REGION, attributes=("continent",))
    with pytest.raises(ModelError, match="Region is bound to .*continent"):
        entities.publish(
            declared.EntitySchema(
                (declared.Relationship("in", valid, invalid, ("region_id",)),)
            )
        )
    assert not spark.catalog.tableExists("entity_client")


def test_null_join_keys_do_not_match(entities):
    totals_df = entities.roll_up(
        declared.SALES_OF_PRODUCT, [F.sum("total_sales").alias("sales")]
    )
    assert collect_sorted_rows(totals_df) == [
        ("Devices", 3, 250.0),
        ("Training", 1, 200.0),
        (None, 0, None),
    ]
    assert collect_sorted_rows(
        entities.audit_relationships(declared.GOLD_ENTITIES)
    ) == [
        ("customer_has_tickets", 5, 0, 0, True),
        ("customer_located_in", 5, 1, 0, False),
        ("sales_in_region", 5, 0, 0, True),
        ("sales_of_product", 5, 1, 0, False),
    ]


def test_duplicate_key_is_reported_without_join_fanout(spark):
    customers = [
        customer("C1"),
        customer("C2", country=None),
        customer("C3", country="U.S."),
    ]
    entities = EntityModel(
        Medallion(InMemorySource(spark, regions=[region("R1")], customers=customers))
    )
    assert collect_sorted_rows(entities.key_violations(declared.REGION)) == [
        ("R1", 2, 3, 2)
    ]
    enriched_df = entities.look_up(declared.CUSTOMER_LOCATED_IN, ["sales_region"])
    assert (
        collect_sorted_rows(enriched_df, "matches", "sales_region")
        == [(2, "Coast")] * 3
    )


def test_entities_inherit_row_level_security(stored_gold):
    secured_model = EntityModel(SecuredTables(stored_gold, [US_ONLY]))
    assert collect_sorted_rows(secured_model.rows(declared.REGION)) == [
        ("R1", "West Arc", "Coast", "United States")
    ]
