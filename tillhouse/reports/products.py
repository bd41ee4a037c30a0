"""Product sales and market basket reports.

These reports only include products in the product list. Basket sizes and monthly rankings are
therefore bounded by the size of that list, regardless of how many orders an account places.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.entities import ORDERS
from tillhouse.functions.arrays import elements_after
from tillhouse.functions.dates import month_start, year_bounds
from tillhouse.functions.money import TOTAL_TYPE, or_zero, order_value, safe_divide
from tillhouse.functions.parsing import is_cancelled
from tillhouse.operators.joins import lookup_join, with_products
from tillhouse.operators.latest import get_latest_typed_rows
from tillhouse.operators.ranking import with_running_totals
from tillhouse.plans.fact import revenue_or_zero
from tillhouse.runtime import materialize, shuffle_partitions, union_by_name

_WEEKS = 52
_PRODUCTS_PER_CHUNK = 64


def monthly_ranks(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Rank products by order count per month, with the rank change from the previous month."""
    product_orders = with_products(
        fact.where(F.col("order_date").isNotNull()), products, "inner"
    )
    monthly_totals = product_orders.groupBy(
        month_start("order_date").alias("order_month"), "product_id"
    ).agg(
        F.sum("copies").alias("order_count"), revenue_or_zero().alias("total_revenue")
    )
    rank_window = Window.partitionBy("order_month").orderBy(
        F.desc("order_count"), "product_id"
    )
    product_window = Window.partitionBy("product_id").orderBy("order_month")
    is_consecutive_month = F.lag("order_month").over(product_window) == F.add_months(
        "order_month", -1
    )
    return (
        monthly_totals.withColumn("popularity_rank", F.row_number().over(rank_window))
        .withColumn(
            "previous_rank",
            F.when(is_consecutive_month, F.lag("popularity_rank").over(product_window)),
        )
        .withColumn("rank_gain", F.col("previous_rank") - F.col("popularity_rank"))
    )


def demand_classes(orders: DataFrame, products: DataFrame, year: int) -> DataFrame:
    """Classify listed products by order value (ABC) and demand variability (XYZ) for inventory planning.

    Class A covers the first 80% of the year's order value, and B the next 15%. The coefficient of
    variation of weekly units is at most 0.5 for class X and at most 1 for Y; weeks without orders
    count as 0. Cancelled orders and the partial week at the end of the year are excluded.
    """
    start_date, _ = year_bounds(year)
    week = F.floor(F.datediff("order_date", F.lit(start_date)) / 7)
    valid_orders = get_latest_typed_rows(orders, ORDERS).where(
        week.between(0, _WEEKS - 1) & (F.col("quantity") > 0) & ~is_cancelled()
    )
    weekly_totals = (
        with_products(valid_orders, products, "inner")
        .groupBy("product_id", week)
        .agg(F.sum("quantity").alias("units"), F.sum(order_value()).alias("value"))
    )
    totals = weekly_totals.groupBy("product_id").agg(
        F.sum("units").alias("units"),
        F.sum(F.pow("units", 2)).alias("squares"),
        F.sum("value").alias("value"),
    )
    product_totals = products.join(totals, "product_id", "left").withColumn(
        "order_value", or_zero("value").cast(TOTAL_TYPE)
    )
    ranked = with_running_totals(
        product_totals,
        [F.desc("order_value"), F.asc("product_id")],
        {"so_far": F.col("order_value")},
    )

    preceding_share = safe_divide(
        F.col("so_far") - F.col("order_value"), "so_far_total"
    )
    variation = F.sqrt(
        F.greatest(_WEEKS * F.col("squares") / F.pow("units", 2) - 1, F.lit(0.0))
    )
    variation = F.when(F.col("units").isNotNull(), variation)
    return ranked.select(
        "product_id",
        "product",
        or_zero("units").alias("units"),
        "order_value",
        variation.alias("weekly_variation"),
        F.when(preceding_share < 0.8, "A")
        .when(preceding_share < 0.95, "B")
        .otherwise("C")
        .alias("value_class"),
        F.when(variation <= 0.5, "X")
        .when(variation <= 1, "Y")
        .otherwise("Z")
        .alias("demand_class"),
    )


def get_purchases(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return order rows that have a customer id and a listed product, regardless of status."""
    purchases = with_products(
        ORDERS.typed(orders).where(F.col("customer_id").isNotNull()), products, "inner"
    )
    return purchases.select("customer_id", "order_date", "product_id")


def build_baskets(purchases: DataFrame, *group_cols: str) -> DataFrame:
    """Collect each group's distinct product ids into a sorted ``basket`` array."""
    return purchases.groupBy(*group_cols).agg(
        F.sort_array(F.collect_set("product_id")).alias("basket")
    )


def deduplicate_baskets(baskets: DataFrame) -> DataFrame:
    """Deduplicate baskets so that each is exploded only once, keeping its frequency in ``owners``."""
    return baskets.groupBy("basket").agg(F.count("*").alias("owners"))


def count_single_items(basket_counts: DataFrame) -> DataFrame:
    """Return the support count (``owners``) of each product ``a``."""
    return (
        basket_counts.select(F.explode("basket").alias("a"), "owners")
        .groupBy("a")
        .agg(F.sum("owners").alias("owners"))
    )


def count_item_pairs(basket_counts: DataFrame) -> DataFrame:
    """Return the support count (``owners``) of each product pair ``a`` < ``b``, using map-side aggregation.

    Baskets are split into chunks of ``a`` values, so a very large basket is distributed across many tasks.
    """
    chunk_start = F.explode(
        F.sequence(F.lit(1), F.size("basket"), F.lit(_PRODUCTS_PER_CHUNK))
    )
    chunks = basket_counts.where(F.size("basket") > 1).withColumn("start", chunk_start)
    suffixes = chunks.select(
        F.slice("basket", "start", F.size("basket")).alias("basket"), "owners"
    )
    repartitioned = suffixes.repartition(
        shuffle_partitions(basket_counts.sparkSession), "basket"
    )
    first_items = repartitioned.select(
        "*", F.posexplode(F.slice("basket", 1, _PRODUCTS_PER_CHUNK)).alias("place", "a")
    )
    pairs = first_items.select(
        "a", F.explode(elements_after("basket", F.col("place"))).alias("b"), "owners"
    )
    return pairs.groupBy("a", "b").agg(F.sum("owners").alias("owners"))


def same_day_pairs(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return product pairs ordered by the same customer on the same day, with their lift."""
    dated_purchases = get_purchases(orders, products).where(
        F.col("order_date").isNotNull()
    )
    basket_counts = materialize(
        deduplicate_baskets(build_baskets(dated_purchases, "customer_id", "order_date"))
    )
    total_baskets = basket_counts.agg(F.sum("owners")).scalar().cast("double")
    item_counts = count_single_items(basket_counts)
    pairs = count_item_pairs(basket_counts).toDF(
        "product_a", "product_b", "pair_baskets"
    )
    for side in "ab":
        pairs = pairs.join(
            item_counts.toDF(f"product_{side}", f"baskets_{side}"), f"product_{side}"
        )
    lift = (
        F.col("pair_baskets")
        * total_baskets
        / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    )
    return pairs.select(
        "product_a",
        "product_b",
        "pair_baskets",
        "baskets_a",
        "baskets_b",
        lift.alias("lift"),
    )


def find_frequent_itemsets(
    orders: DataFrame,
    products: DataFrame,
    min_support: Fraction = Fraction(1, 500),
    min_customers: int = 2,
) -> DataFrame:
    """Find frequent itemsets of up to three products, with exact customer counts.

    Uses an Apriori-style level-wise search: a triple is only generated if its three pairs are frequent. FP-growth
    cannot cap the itemset size, and two accounts that bought everything would make it enumerate every subset.
    """
    basket_counts = materialize(
        deduplicate_baskets(
            build_baskets(get_purchases(orders, products), "customer_id")
        )
    )
    total_customers = basket_counts.agg(F.sum("owners")).first()[0] or 0
    is_frequent = F.col("owners") >= max(
        min_customers, math.ceil(min_support * total_customers)
    )

    # Repartition before exploding, because a stored basket is much smaller than the triples it generates.
    repartitioned = basket_counts.repartition(
        shuffle_partitions(orders.sparkSession), "basket"
    )
    pairs = materialize(count_item_pairs(basket_counts).where(is_frequent))
    pair_lookup = materialize(
        pairs.groupBy("a").agg(F.collect_list("b").alias("partners"))
    )

    def extend_itemsets(df: DataFrame, item_col: str) -> DataFrame:
        """Explode ``basket`` into ``item_col``, then prune it to later items that form a frequent pair with that item."""
        candidates = lookup_join(
            df.withColumn(item_col, F.explode("basket")),
            pair_lookup.toDF(item_col, "partners"),
            item_col,
            "inner",
            2000,
        )
        return candidates.withColumn(
            "basket", F.array_intersect("partners", "basket")
        ).drop("partners")

    triples = (
        extend_itemsets(
            extend_itemsets(repartitioned.where(F.size("basket") >= 3), "a"), "b"
        )
        .withColumn("c", F.explode("basket"))
        .groupBy("a", "b", "c")
        .agg(F.sum("owners").alias("owners"))
    )
    return (
        union_by_name([count_single_items(basket_counts), pairs, triples])
        .where(is_frequent)
        .select(
            *(
                F.col(name).alias(f"product_{position}")
                for position, name in enumerate("abc", 1)
            ),
            F.col("owners").alias("customer_count"),
            (F.col("owners") / max(total_customers, 1)).alias("support"),
        )
    )
