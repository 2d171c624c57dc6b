"""Entity and relationship queries over the tables built from the extract in ``data_dir``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeloom.entities import declaration as declared
from lakeloom.entities.model import MATCHES, EntityModel
from lakeloom.functions.money import exact_sum
from lakeloom.medallion.gold import SALES_SUMMARY
from lakeloom.medallion.tables import Medallion
from lakeloom.metrics.measures import look_up
from lakeloom.operators.counting import count_distinct_per_group


def _load_model(spark: SparkSession, data_dir: str) -> EntityModel:
    return EntityModel(Medallion.of_extract(spark, data_dir))


def _sales_measures(*names: str) -> list[Column]:
    return [
        measure.of_rows().alias(measure.name)
        for measure in look_up(names, SALES_SUMMARY)
    ]


def publish_entity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five entities as views over Gold and check that their keys are unique."""
    model = _load_model(spark, data_dir)
    model.publish(declared.GOLD_ENTITIES)
    return model.audit_keys(declared.GOLD_ENTITIES)


def entity_relationship_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the Gold data against the declared cardinality of each relationship."""
    return _load_model(spark, data_dir).audit_relationships(declared.GOLD_ENTITIES)


def entity_native_relationship_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each order and ticket matches exactly one customer, and each order exactly one product."""
    return _load_model(spark, data_dir).audit_relationships(declared.SILVER_ENTITIES)


def entity_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Region variant found in the customer records, with its customer count."""
    return (
        _load_model(spark, data_dir)
        .occurrences(declared.REGION)
        .withColumnRenamed("count", "customer_count")
    )


def entity_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return region IDs that have multiple variants because a customer's country overrides the region's."""
    return (
        _load_model(spark, data_dir)
        .key_violations(declared.REGION)
        .selectExpr(
            "region_id",
            "variants AS variant_count",
            "total AS customer_count",
            "total - largest AS minority_customers",
        )
    )


def entity_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Customer entity with its support metrics and region."""
    tables = Medallion.of_extract(spark, data_dir)
    label_column = declared.REGION.label
    customers_df = EntityModel(tables).look_up(
        declared.CUSTOMER_LOCATED_IN, [label_column], tables.bronze.read("customers")
    )
    return customers_df.selectExpr(
        *declared.CUSTOMER.columns,
        f"{label_column} AS region_label",
        f"{MATCHES} AS region_matches",
    )


def entity_sales_in_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales facts for each Region row, joining on both sales region and country."""
    regions_df = _load_model(spark, data_dir).roll_up(
        declared.SALES_IN_REGION, _sales_measures("total_sales", "order_count")
    )
    return regions_df.withColumnRenamed(MATCHES, "fact_rows")


def entity_sales_of_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales facts by product category."""
    measures = _sales_measures(*declared.SALES_FACT.figures)
    return (
        _load_model(spark, data_dir)
        .roll_up(declared.SALES_OF_PRODUCT, measures)
        .withColumnRenamed(MATCHES, "fact_rows")
    )


def entity_ticket_native(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single support tickets, each with its customer and that customer's region."""
    tables = Medallion.of_extract(spark, data_dir)
    customer_columns = ["customer_name", "region_id", "sales_region", "country"]
    tickets_df = EntityModel(tables).look_up(
        declared.TICKET_RAISED_BY,
        customer_columns,
        tables.bronze.read("support_tickets"),
    )
    return tickets_df.selectExpr(
        *declared.NATIVE_TICKET.columns,
        f"{MATCHES} > 0 AS customer_known",
        *customer_columns,
    )


def entity_product_native(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product with its order count, distinct buyer count and total sales."""
    model = _load_model(spark, data_dir)
    rel = declared.ORDER_OF_PRODUCT
    totals_df = model.roll_up(rel, [exact_sum("sales_amount").alias("total_sales")])
    buyer_counts_df = count_distinct_per_group(
        model.rows(rel.source), "product_id", "customer_id", "buyer_count"
    )
    products_df = totals_df.join(buyer_counts_df, "product_id", "left").fillna(
        0, "buyer_count"
    )
    return products_df.select(
        *rel.target.columns,
        col(MATCHES).alias("order_count"),
        "buyer_count",
        "total_sales",
    )
