"""Check that physical plans include the expected optimizations and avoid operators that do not scale."""

import re

import pytest

from tillhouse.cli import named_queries
from tillhouse.plans import gold
from tillhouse.plans.fact import build_weighted_fact
from tillhouse.reports import queries as reports
from tillhouse.sources.export import Export

pytestmark = pytest.mark.usefixtures("as_if_large")


def get_formatted_plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def columns_read(plan: str) -> set[frozenset]:
    """Return the stored columns read by each scan, excluding the generated row index used to salt hot keys."""
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return {
        frozenset(re.findall(r"(\w+):", schema)) - {"_tmp_metadata_row_index"}
        for schema in schemas
    }


@pytest.mark.parametrize(
    "name",
    [
        "sales_enriched",
        "join_fanout_audit",
        "unbilled_orders",
        "drop_completeness",
        "orders_customer_as_of",
        "monthly_customer_flow",
        "rolling_daily_revenue",
        "product_pairs",
        "revenue_cube",
    ],
)
def test_plan_uses_equi_joins_and_no_python_udfs(spark, awkward, name):
    plan = get_formatted_plan(named_queries()[name](spark, awkward))
    assert not re.search("CartesianProduct|NestedLoopJoin|Python", plan)


def test_daily_summary_prunes_unused_columns(spark, awkward):
    plan = get_formatted_plan(
        gold.daily_metrics(build_weighted_fact(Export(spark, awkward).raw))
    )
    assert columns_read(plan) == {
        frozenset({"order_id", "discount"}),
        frozenset({"order_id", "customer_id", "order_date", "price"}),
        frozenset({"customer_id"}),
    }
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan


def test_top_customers_query_avoids_full_sort(spark, awkward):
    ltv = gold.customer_ltv(
        build_weighted_fact(Export(spark, awkward).raw, "customer_name")
    )
    assert "TakeOrderedAndProject" in get_formatted_plan(gold.high_value_customers(ltv))


def test_top_customers_by_country_applies_group_limit_before_shuffle(spark, awkward):
    assert re.search(
        r"row_number\(\), 20, Partial",
        get_formatted_plan(reports.top_customers_by_country(spark, awkward)),
    )


@pytest.mark.parametrize(
    "name", ["customer_revenue_rank", "rfm_scores", "price_outliers"]
)
def test_rankings_avoid_single_partition_shuffle(spark, awkward, name):
    assert "SinglePartition" not in get_formatted_plan(
        named_queries()[name](spark, awkward)
    )
