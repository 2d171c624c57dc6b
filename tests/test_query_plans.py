"""Tests for physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql.functions import col, explode, lit, sequence, when
from lakeloom.medallion import gold, silver
from lakeloom.medallion.tables import Medallion
from lakeloom.reports.queries import (
    ask_top_customers,
    report_sales_by_region,
    report_support_cards,
)
from lakeloom.sources.extract import Extract
from lakeloom.sources.keyed_table import KeyedTable
from tests.rows import customer, order, product
from tests.support import (
    InMemorySource,
    max_partition_fraction,
    physical_plan,
    collect_sorted_rows,
)


@pytest.fixture(autouse=True)
def whole_scan_descriptions(set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "10000")


def get_scanned_tables(plan: str) -> set[str]:
    return set(re.findall(r"/(\w+)\.parquet\]", plan))


def test_visual_scans_only_tables_required_by_its_measures(spark, odd_extract):
    assert "bronze_orders" not in get_scanned_tables(
        physical_plan(report_support_cards(spark, odd_extract))
    )
    sales_by_region_plan = physical_plan(report_sales_by_region(spark, odd_extract))
    assert get_scanned_tables(sales_by_region_plan) == {
        "bronze_orders",
        "bronze_customers",
        "bronze_regions",
    }


def test_top_customers_avoids_global_sort(spark, odd_extract):
    plan = physical_plan(ask_top_customers(spark, odd_extract))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_customer_360_shuffles_each_input_once_and_then_only_aggregates(
    spark, cluster_sized, odd_extract
):
    plan = physical_plan(Medallion.of_extract(spark, odd_extract).customer_360)
    shuffle_keys = sorted(re.findall(r"hashpartitioning\((\w+)#", plan))
    assert shuffle_keys == ["customer_id"] * 3 + ["order_id", "region_id", "ticket_id"]
    assert plan.count("BroadcastExchange") == 1


def test_sales_summary_distinct_counts_avoid_expand(spark, odd_extract):
    assert "Expand" not in physical_plan(
        Medallion.of_extract(spark, odd_extract).sales_summary
    )


def test_keyed_bronze_tables_are_not_deduplicated_again(spark, odd_extract):
    assert "Exchange" not in physical_plan(
        Medallion(Extract(spark, odd_extract), keyed=["orders"]).orders
    )


def test_metric_query_pushes_down_filters_and_prunes_columns(model):
    plan = physical_plan(
        model.query(
            gold.CUSTOMER_360,
            ["industry"],
            ["lifetime_sales"],
            {"country": ["Kestria"]},
        )
    )
    assert "EqualTo(country,Kestria)" in plan
    assert (
        "ReadSchema: struct<industry:string,country:string,lifetime_sales:double>"
        in plan
    )


def test_keyed_table_filters_out_small_set_of_changed_keys_during_scan(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(10).withColumn("owner", col("id") % 2))
    table.upsert(spark.range(3).withColumn("owner", lit(1)))
    filtered_df = table.read(
        lambda df: df.join(spark.range(1).toDF("owner"), "owner", "left_semi")
    )
    plan = physical_plan(filtered_df)
    assert plan.index("LeftAnti") < plan.index("LeftSemi") < plan.index("-full")
    assert collect_sorted_rows(filtered_df, "id") == [(4,), (6,), (8,)]


def test_hot_customer_key_does_not_skew_fact_partitions(spark, cluster_sized):
    tables = Medallion(
        InMemorySource(
            spark,
            customers=[customer("C")],
            orders=[order("O")],
            products=[product("P1")],
        )
    )
    generated_id = explode(sequence(lit(0), lit(89_999)))
    skewed_customer_id = when(col("order_id") % 3 == 0, 0).otherwise(col("order_id"))
    orders_df = tables.orders.withColumn("order_id", generated_id).withColumn(
        "customer_id", skewed_customer_id
    )
    fact_df = silver.customer_orders(
        orders_df,
        tables.customers.withColumn("customer_id", generated_id),
        tables.products,
    )
    assert max_partition_fraction(fact_df) < 1 / 5
