"""Central definition of the security policy. It applies only to customer 360; other Gold tables are unrestricted."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count, explode, lit, when

from lakeloom.functions.money import exact_sum
from lakeloom.functions.text import partial_mask
from lakeloom.medallion.gold import CUSTOMER_360
from lakeloom.sources import TableSource

# Privileged database roles see all rows and unmasked names. Everyone else sees only home-country rows, with
# masked names. Analysts are also denied access to one column, regardless of their other roles.
PRIVILEGED_ROLES = ("SalesManagers", "db_owner")
ANALYST_ROLE = "Analysts"
PERSONAS = (*PRIVILEGED_ROLES, ANALYST_ROLE)
HOME_COUNTRY = "United States"
MASKED_COLUMN = "customer_name"
DENIED_COLUMN = "sensitivity_tier"

# Column metadata key that tells downstream consumers the values are masked.
MASKED_TAG = "masked"


class Role(Protocol):
    """An access rule that restricts the data a user can read."""

    def restrict(self, table: str, rows: DataFrame) -> DataFrame:
        """Apply this role's restrictions to a Gold table."""


def in_home_country() -> Column:
    """Return the home-country filter predicate. Nulls and alternative spellings do not match."""
    return col("country").eqNullSafe(HOME_COUNTRY)


@dataclass(frozen=True)
class Access:
    """The restrictions that apply to a user: row filtering, name masking and column denial."""

    home_only: bool = False
    names_masked: bool = False
    tier_denied: bool = False

    @classmethod
    def of_roles(
        cls, roles: Collection[str], row_policy_enabled: bool = True
    ) -> "Access":
        """Resolve access for a member of ``roles``. Disabling the row policy removes only the row filter."""
        is_unprivileged = set(roles).isdisjoint(PRIVILEGED_ROLES)
        return cls(
            is_unprivileged and row_policy_enabled,
            names_masked=is_unprivileged,
            tier_denied=ANALYST_ROLE in roles,
        )

    def restrict(self, table: str, rows: DataFrame) -> DataFrame:
        if table != CUSTOMER_360:
            return rows
        if self.home_only:
            rows = rows.filter(in_home_country())
        if self.names_masked:
            rows = rows.withColumn(MASKED_COLUMN, partial_mask(MASKED_COLUMN))
            rows = rows.withMetadata(MASKED_COLUMN, {MASKED_TAG: True})
        if self.tier_denied:
            rows = rows.drop(DENIED_COLUMN)
        # Without the alias, Spark could still resolve the dropped column in a downstream filter or sort.
        return rows.alias(table)


# The model's static role: home-country customers only, with nothing masked or denied.
STATIC_ROLE = "US Only"
US_ONLY = Access(home_only=True)


@dataclass(frozen=True)
class SecuredTables:
    """A table source that applies all ``roles`` to ``tables``. Reports and entities built on it inherit the policy."""

    tables: TableSource
    roles: Sequence[Role]

    def read(self, table: str) -> DataFrame:
        rows = self.tables.read(table)
        for role in self.roles:
            rows = role.restrict(table, rows)
        return rows


def resolve_user_access(role_members: DataFrame) -> DataFrame:
    """Resolve access for all users as in :meth:`Access.of_roles`, with one column per :class:`Access` field."""
    is_unprivileged = ~bool_or(col("role_name").isin(*PRIVILEGED_ROLES))
    return role_members.groupBy("user_principal_name").agg(
        is_unprivileged.alias("home_only"),
        is_unprivileged.alias("names_masked"),
        bool_or(col("role_name") == ANALYST_ROLE).alias("tier_denied"),
    )


def build_access_audit(profiles: DataFrame, role_members: DataFrame) -> DataFrame:
    """Summarize each user's effective access to customer 360.

    There are only two possible sets of visible rows, so each is aggregated once and joined to the users.
    """
    home_only_flags = when(in_home_country(), lit([False, True])).otherwise(
        lit([False])
    )
    by_scope = profiles.select(
        explode(home_only_flags).alias("home_only"), "lifetime_sales"
    ).groupBy("home_only")
    totals = by_scope.agg(
        count("*").alias("visible_rows"),
        exact_sum("lifetime_sales").alias("visible_sales"),
    )
    return (
        resolve_user_access(role_members)
        .join(totals, "home_only", "left")
        .selectExpr(
            "user_principal_name",
            "coalesce(visible_rows, 0) AS visible_rows",
            "visible_sales",
            "names_masked",
            "NOT tier_denied AS tier_readable",
        )
    )
