"""Access control rules, expressed so that a join can apply them to all users at once.

Every rule matching a user applies: the row filter, column mask and column denial from their database roles,
plus a restriction to their own accounts if they are in the owner map. Users in neither table are refused.

An *audience* is a set of customers these rules can select: all accounts or a single owner's, either
worldwide or in the home country only.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_distinct, col, concat, explode, lit, when

from lakeloom.operators.joins import broadcast_if_small
from lakeloom.security.owners import OWNER, USER, get_distinct_grants
from lakeloom.security.policy import DENIED_COLUMN, resolve_user_access, in_home_country

# The columns that identify an audience, and the customer attributes that determine audience membership.
AUDIENCE_COLUMNS = ["accounts", "home_only"]
VISIBILITY_COLUMNS = [OWNER, "at_home"]


def authorize_requests(
    requests: DataFrame, role_members: DataFrame, owner_map: DataFrame
) -> DataFrame:
    """Add each user's permissions, and refuse requests from unknown users or for a denied column."""
    mapped_users = get_distinct_grants(owner_map).select(
        USER, lit("").alias("role_name")
    )
    permissions = resolve_user_access(
        role_members.select(USER, "role_name").union(mapped_users)
    )
    refusal = (
        when(col("tier_denied").isNull(), "This user has no access.")
        .when(
            col("tier_denied") & (col("dimension") == DENIED_COLUMN),
            f"This user may not read {DENIED_COLUMN}.",
        )
        .otherwise(col("refusal"))
    )
    return requests.join(broadcast_if_small(permissions), USER, "left").withColumn(
        "refusal", refusal
    )


def resolve_user_audiences(requests: DataFrame, owner_map: DataFrame) -> DataFrame:
    """Expand each request from :func:`authorize_requests` to one row per audience. A user's audiences are disjoint."""
    grants = get_distinct_grants(owner_map).withColumn("mapped", lit(True))
    account_scope = when(col("mapped"), _owner_accounts_scope()).otherwise(
        _all_accounts_scope()
    )
    return (
        requests.join(broadcast_if_small(grants), USER, "left")
        .withColumn("accounts", account_scope)
        .drop(OWNER)
    )


def with_visibility(profiles: DataFrame) -> DataFrame:
    """Add ``at_home`` to customer 360 so that it has all the :data:`VISIBILITY_COLUMNS`."""
    return profiles.withColumn("at_home", in_home_country())


def explode_by_audience(df: DataFrame) -> DataFrame:
    """Explode each row into one per audience it belongs to (up to four), based on :data:`VISIBILITY_COLUMNS`."""
    scoped_df = df.withColumn(
        "accounts", explode(array(_all_accounts_scope(), _owner_accounts_scope()))
    )
    return scoped_df.withColumn(
        "home_only", explode(array_distinct(array(lit(False), "at_home")))
    )


def _all_accounts_scope() -> Column:
    return lit("all")


def _owner_accounts_scope() -> Column:
    return concat(lit("of "), OWNER)
