"""Dynamic row-level security, based on a table that maps users to the owners whose accounts they can access.

When computing measures for all users, customers are pre-aggregated by owner so only the small aggregate fans out.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lakeloom.medallion.gold import CUSTOMER_360
from lakeloom.metrics.measures import look_up, get_measure_names, subtotal_columns
from lakeloom.operators.joins import broadcast_if_small

USER = "user_principal_name"
OWNER = "account_owner"
OWNER_ROLE = "Account Owner"


def get_distinct_grants(owner_map: DataFrame) -> DataFrame:
    """Return the distinct (user, owner) pairs. Null owners are kept but match no customers."""
    return owner_map.select(USER, OWNER).dropna(subset=USER).distinct()


@dataclass(frozen=True)
class AccountOwnerRole:
    """Row-level security role for a signed-in user. An unmapped user sees no customers."""

    owner_map: DataFrame
    user: str

    def restrict(self, table: str, rows: DataFrame) -> DataFrame:
        if table != CUSTOMER_360:
            return rows
        user_grants = self.owner_map.filter(col(USER) == self.user)
        return rows.join(broadcast_if_small(user_grants), OWNER, "left_semi").select(
            rows.columns
        )


def rows_per_user(profiles: DataFrame, owner_map: DataFrame) -> DataFrame:
    """Return one row per user and customer they can access."""
    return profiles.join(
        broadcast_if_small(get_distinct_grants(owner_map)), OWNER
    ).select(USER, *profiles.columns)


def measures_per_user(profiles: DataFrame, owner_map: DataFrame) -> DataFrame:
    """Compute the customer measures over the accounts each mapped user can access."""
    measures = look_up(get_measure_names(CUSTOMER_360))
    owner_subtotals = profiles.groupBy(OWNER).agg(*subtotal_columns(measures))
    grouped_by_user = (
        get_distinct_grants(owner_map)
        .join(owner_subtotals, OWNER, "left")
        .groupBy(USER)
    )
    return grouped_by_user.agg(
        *[measure.of_subtotals().alias(measure.name) for measure in measures]
    )
