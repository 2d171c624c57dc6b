"""Tests for row-level security, masking and column-level security, using the small business dataset."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, concat, lit

from lakeloom.errors import ModelError
from lakeloom.medallion.gold import CUSTOMER_360
from lakeloom.metrics.measures import get_measure_names
from lakeloom.metrics.model import MetricModel
from lakeloom.security import owners, policy
from lakeloom.security.policy import (
    US_ONLY,
    Access,
    SecuredTables,
    build_access_audit,
    resolve_user_access,
)
from lakeloom.security.queries import publish_secured_views, role_account_owner_rows
from lakeloom.security.views import publish_views
from tests.small_business import SMALL_BUSINESS
from tests.support import collect_sorted_rows

ANALYST_ACCESS = Access.of_roles(["Analysts"])


@pytest.fixture
def profiles(stored_gold):
    return stored_gold.read(CUSTOMER_360)


def test_analysts_see_only_us_rows_with_masked_names(profiles):
    restricted_df = ANALYST_ACCESS.restrict(CUSTOMER_360, profiles)
    assert collect_sorted_rows(restricted_df, "customer_id", "customer_name") == [
        ("C1", "Acm****"),
        ("C2", "Acm****"),
        ("C4", "****"),
    ]


def test_filters_cannot_access_unmasked_names(profiles):
    restricted_df = ANALYST_ACCESS.restrict(CUSTOMER_360, profiles)
    assert restricted_df.filter("customer_name = 'Acme'").isEmpty()
    assert restricted_df.filter("customer_name = 'Acm****'").count() == 2
    with pytest.raises(AnalysisException):
        restricted_df.filter(profiles["customer_name"] == "Acme")


@pytest.mark.parametrize("operation", ["select", "where", "orderBy"])
def test_denied_column_cannot_be_resolved_from_dataframe(profiles, operation):
    with pytest.raises(AnalysisException, match="sensitivity_tier"):
        getattr(ANALYST_ACCESS.restrict(CUSTOMER_360, profiles), operation)(
            col("sensitivity_tier") == "Open"
        )


@pytest.mark.parametrize(("row_policy_on", "visible"), [(True, 3), (False, 5)])
def test_toggling_row_policy_preserves_other_restrictions(
    spark, profiles, row_policy_on, visible
):
    publish_views(profiles, row_policy_on)
    assert spark.table("customer_360_for_analysts").count() == visible
    assert spark.sql(
        "SELECT * FROM customer_360_for_analysts WHERE customer_name = 'Acme'"
    ).isEmpty()
    with pytest.raises(AnalysisException, match="sensitivity_tier"):
        spark.sql("SELECT sensitivity_tier FROM customer_360_for_analysts")
    assert collect_sorted_rows(
        spark.table("customer_360_for_salesmanagers")
    ) == collect_sorted_rows(profiles)


def test_view_audit_detects_broken_mask(spark, odd_extract, monkeypatch):
    def get_masked_personas() -> set[tuple]:
        return set(
            collect_sorted_rows(
                publish_secured_views(spark, odd_extract).filter("names_masked"),
                "persona",
            )
        )

    assert get_masked_personas() == {("Analysts",)}
    monkeypatch.setattr(
        policy, "partial_mask", lambda column: concat(column, lit("****"))
    )
    assert get_masked_personas() == set()


def test_deny_takes_precedence_over_other_roles(profiles, business):
    assert collect_sorted_rows(
        build_access_audit(profiles, business.read("role_members"))
    ) == [
        ("analyst", 3, 320.0, True, False),
        ("boss", 5, 520.0, False, True),
        ("lead", 5, 520.0, False, False),
        ("reader", 3, 320.0, True, True),
    ]


def test_bulk_access_resolution_matches_per_user_resolution(business):
    for user, *restrictions in collect_sorted_rows(
        resolve_user_access(business.read("role_members"))
    ):
        roles = [
            row["role_name"]
            for row in SMALL_BUSINESS["role_members"]
            if row[owners.USER] == user
        ]
        assert Access.of_roles(roles) == Access(*restrictions)


def test_static_role_does_not_filter_sales_summary(model):
    assert collect_sorted_rows(
        model.totals(["lifetime_sales", "total_sales"], role=US_ONLY)
    ) == [(320.0, 520.0)]


def test_model_over_secured_tables_inherits_all_restrictions(stored_gold, business):
    roles = [
        ANALYST_ACCESS,
        owners.AccountOwnerRole(business.read("account_owner_map"), "ann"),
    ]
    secured_model = MetricModel(SecuredTables(stored_gold, roles))
    assert collect_sorted_rows(
        secured_model.query(CUSTOMER_360, ["customer_name"], ["lifetime_sales"])
    ) == [("Acm****", 180.0)]
    with pytest.raises(ModelError, match="sensitivity_tier"):
        secured_model.query(
            CUSTOMER_360,
            measures=["customer_count"],
            filters={"sensitivity_tier": ["Open"]},
        )


@pytest.mark.parametrize(
    ("user", "customers"),
    [
        ("ann", ["C1", "C3"]),
        ("lead", ["C1", "C2", "C3", "C4"]),
        ("ANN", []),
        ("idle", []),
        (None, []),
    ],
)
def test_signed_in_user_sees_only_their_own_accounts(
    profiles, business, user, customers
):
    restricted_df = owners.AccountOwnerRole(
        business.read("account_owner_map"), user
    ).restrict(CUSTOMER_360, profiles)
    assert restricted_df.columns == profiles.columns
    assert collect_sorted_rows(restricted_df, "customer_id") == list(zip(customers))


def test_account_owner_query_filters_by_user(spark, odd_extract):
    # Synthetic user principal names: the extract maps only the first to an account owner.
    user_accounts_df = role_account_owner_rows(
        spark, odd_extract, user="ann@test.example"
    )
    assert set(collect_sorted_rows(user_accounts_df, owners.USER, owners.OWNER)) == {
        ("ann@test.example", "Ann")
    }
    assert role_account_owner_rows(
        spark, odd_extract, user="nobody@test.example"
    ).isEmpty()


def test_bulk_user_measures_match_per_user_totals(model, profiles, business):
    owner_map_df = business.read("account_owner_map")
    per_user_rows = collect_sorted_rows(
        owners.measures_per_user(profiles, owner_map_df)
    )
    assert [row[0] for row in per_user_rows] == ["ann", "idle", "lead"]
    for user, *measure_values in per_user_rows:
        user_totals_df = model.totals(
            get_measure_names(CUSTOMER_360),
            role=owners.AccountOwnerRole(owner_map_df, user),
        )
        assert collect_sorted_rows(user_totals_df) == [tuple(measure_values)]
