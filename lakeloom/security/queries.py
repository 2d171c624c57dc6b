"""Access-controlled queries by persona, role and user over the Gold tables built from the extract in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from lakeloom.medallion.gold import CUSTOMER_360, SALES_SUMMARY
from lakeloom.medallion.tables import Medallion
from lakeloom.metrics.measures import get_measure_names
from lakeloom.metrics.model import MetricModel
from lakeloom.operators.combine import union_with_label, union_all
from lakeloom.security import owners, views
from lakeloom.security.policy import (
    ANALYST_ROLE,
    PERSONAS,
    US_ONLY,
    Access,
    build_access_audit,
)
from lakeloom.sources.extract import Extract
from lakeloom.sources.scratch import materialize


def secure_analyst_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer 360 for analysts: United States rows, masked names and no sensitivity tier."""
    profiles = Medallion.of_extract(spark, data_dir).customer_360
    return Access.of_roles([ANALYST_ROLE]).restrict(CUSTOMER_360, profiles)


def secure_rows_by_persona(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers visible to each persona, with that persona's name masking applied."""
    customers = Medallion.of_extract(spark, data_dir).customers.select(
        "customer_id", "customer_name", "country"
    )
    return union_with_label(
        "persona",
        {
            name: Access.of_roles([name]).restrict(CUSTOMER_360, customers)
            for name in PERSONAS
        },
    )


def publish_secured_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the persona views over materialized customer 360 and inspect them with the row policy off and on."""
    profiles = materialize(Medallion.of_extract(spark, data_dir).customer_360)
    summaries = []
    for policy_on in (False, True):
        views.publish_views(profiles, policy_on)
        summary = views.inspect_views(spark)
        summaries.append(
            summary.selectExpr(
                "persona", f"{policy_on} AS policy_on", *summary.columns[1:]
            )
        )
    return union_all(summaries)


def user_access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's effective access to customer 360, based on their roles."""
    source = Extract(spark, data_dir)
    return build_access_audit(
        Medallion(source).customer_360, source.read("role_members")
    )


def role_us_only_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ten measures under the static United States role, which does not touch the sales summary."""
    measures = get_measure_names(CUSTOMER_360) + get_measure_names(SALES_SUMMARY)
    return MetricModel.of_extract(spark, data_dir).totals(measures, role=US_ONLY)


def role_account_owner_rows(
    spark: SparkSession, data_dir: str, *, user: str | None = None
) -> DataFrame:
    """Return the customers visible to each user under the owner mapping, optionally filtered to one ``user``."""
    source = Extract(spark, data_dir)
    profiles = Medallion(source).customer_360.select(
        "customer_id", "customer_name", "account_owner", "lifetime_sales"
    )
    visible_df = owners.rows_per_user(profiles, source.read("account_owner_map"))
    return (
        visible_df
        if user is None
        else visible_df.filter(visible_df[owners.USER] == user)
    )


def role_account_owner_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five customer measures over the accounts each mapped user owns."""
    source = Extract(spark, data_dir)
    return owners.measures_per_user(
        Medallion(source).customer_360, source.read("account_owner_map")
    )
