"""Physical plans: built-in operators only, pruned scans, pushed filters."""

from __future__ import annotations

import re

import pytest

from ledgerline.plans import catalog, quality, sales, shop

LAZY_QUERIES = [
    sales.lines_above_average, sales.customer_max_lines, sales.customer_totals,
    sales.customer_max_value, sales.single_order_customers, sales.top_ranked_customers,
    sales.top_customers, sales.bottom_customers, sales.normalize_orders,
    shop.status_summary, shop.order_lines, shop.customers_orders_full_join, shop.category_avg_price,
    catalog.catalog_high_rating, catalog.catalog_null_profile, catalog.catalog_drop_duplicates,
    quality.shop_quality_report,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def full_metadata(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=[q.__name__ for q in LAZY_QUERIES])
def test_no_python_evaluation(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert marker not in plan


def test_customer_totals_reads_only_needed_columns(spark, sf0001):
    plan = _plan(sales.customer_totals(spark, sf0001))
    assert "ReadSchema: struct<row_id:bigint,customer_id:string,sales:double>" in plan
    assert "ReadSchema: struct<customer_id:string,customer_name:string>" in plan


def test_date_range_filters_reach_the_scan(spark, sf0001):
    plan = _plan(shop.orders_date_between(spark, sf0001))
    assert "GreaterThanOrEqual(order_date,2024-08-10)" in plan and "LessThanOrEqual(order_date,2024-08-25)" in plan
    plan = _plan(shop.state_year_customers(spark, sf0001))
    assert "EqualTo(state,Aldora)" in plan and "LessThan(join_date,2025-01-01)" in plan


def test_top_k_is_a_partial_sort(spark, sf0001):
    assert "TakeOrderedAndProject" in _plan(sales.top_customers(spark, sf0001))
    assert "TakeOrderedAndProject" in _plan(catalog.catalog_head(spark, sf0001))


def test_aggregates_combine_before_the_shuffle(spark, sf0001):
    plan = _plan(sales.customer_totals(spark, sf0001))
    assert "partial_sum" in plan


def test_full_join_shuffles_whole_orders_once(spark, sf0001):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        plan = shop.customers_orders_full_join(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert "FullOuter" not in plan
    assert plan.count("ReadSchema: struct<order_id:bigint,customer_id:bigint,order_date:date>") == 1


def test_a_customers_lines_are_never_shuffled_to_one_task(spark):
    # Made-up lines: one customer holds nearly all of them.
    lines = spark.range(2000).selectExpr("id", "if(id < 1900, 'A', 'B') as customer_id", "'o' || id as order_id", "double(id % 90) as sales")
    names = spark.createDataFrame([("A", "Ann"), ("A", "Anne"), ("B", "Bo")], "customer_id string, customer_name string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        numbered = sales.customer_line_numbers_of(lines, names)
        explained = spark._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(numbered._jdf.queryExecution(), "formatted")
        assert numbered.where("customer_id = 'A'").agg({"order_rank": "max"}).first()[0] == 3800
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffles = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\((.*?), \d+\)?,", explained)
    by = [keys for columns, keys in shuffles if "sales#" in columns]
    assert by and all("," in keys for keys in by)  # never by the customer alone
