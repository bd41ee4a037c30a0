"""Item-to-item product recommendations based on co-purchases."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import or_zero, safe_divide
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import top_per_group, with_running_totals
from tillhouse.reports.products import (
    deduplicate_baskets,
    count_item_pairs,
    count_single_items,
)
from tillhouse.runtime import materialize, shuffle_partitions, union_by_name

# Pseudo-count that smooths each product's co-purchase counts toward overall popularity.
_PRIOR_PAIRS = 30
# Additive smoothing, so that products with no sales can still be recommended.
_UNSOLD_BUYERS = 0.1
_MAX_BROADCAST_PAIRS = 1_000_000
# Shortlists are built from each product's top BEST_PARTNERS neighbours and hold _SHORTLIST_FACTOR * k candidates.
BEST_PARTNERS = 32
_SHORTLIST_FACTOR = 3
_ITEMS_PER_PIECE = 256
# Comparison tolerance, larger than the error introduced by rounding scores.
_SCORE_MARGIN = 1e-11


def split_purchases(purchases: DataFrame, cutoff: date) -> DataFrame:
    """Split each customer's products into ``basket`` (bought through ``cutoff``) and ``later`` (first bought after).

    Customers with no purchases through ``cutoff`` are excluded.
    """
    order_date = F.col("order_date")
    product_id = F.col("product_id")
    customers = purchases.groupBy("customer_id").agg(
        F.sort_array(F.collect_set(F.when(order_date <= cutoff, product_id))).alias(
            "basket"
        ),
        F.collect_set(F.when(order_date > cutoff, product_id)).alias("later"),
    )
    return materialize(
        customers.where(F.size("basket") > 0).withColumn(
            "later", F.array_except("later", "basket")
        )
    )


def recommend(
    customers: DataFrame, products: DataFrame, k: int = 5, partners: int = BEST_PARTNERS
) -> DataFrame:
    """Return the top ``k`` catalog products for each customer, excluding those already in their ``basket``.

    A product's score is its co-purchase probability given a random item from the basket. The model is a
    sparse table of all product pairs, so the catalog can be any size.

    The result is exact, but most baskets are joined to only a few pairs. Each product's top ``partners``
    neighbours yield a shortlist and an upper bound on the score of any other product. A basket is scored
    against all its pairs only if its top ``k`` scores do not all exceed that bound.
    """
    distinct_baskets = materialize(deduplicate_baskets(customers))
    popularity = _compute_popularity(distinct_baskets, products)
    pairs, priors = _compute_pair_probabilities(distinct_baskets, popularity)

    # A basket's weight on the popularity prior is the mean of its items' prior weights.
    basket_items = customers.select("customer_id", F.explode("basket").alias("a"))
    priors_by_customer = (
        lookup_join(basket_items, priors, "a")
        .fillna(1.0, "prior")
        .groupBy("customer_id")
    )
    baskets = materialize(
        priors_by_customer.agg(
            F.collect_list("a").alias("basket"), F.avg("prior").alias("prior")
        )
    )

    top_k, fallback_ids = _recommend_from_shortlists(
        baskets, pairs, popularity, k, partners
    )
    fallback_top_k = _recommend_from_pairs(
        baskets.join(fallback_ids, "customer_id", "semi"), pairs, popularity, k
    )
    return union_by_name(
        [top_k.join(fallback_ids, "customer_id", "anti"), fallback_top_k]
    )


def hit_rates(
    customers: DataFrame, products: DataFrame, recommendations: DataFrame, k: int = 5
) -> DataFrame:
    """Compute the hit rates of the recommendations and a top-``k`` popularity baseline on holdout purchases."""
    holdout = customers.where(F.size("later") > 0)
    popularity = _compute_popularity(deduplicate_baskets(customers), products)
    popular = _best_sellers(holdout.drop("later"), popularity, k).groupBy("customer_id")
    ranked = popular.agg(
        F.sort_array(F.collect_list(F.struct("popularity_rank", "product_id"))).alias(
            "ranked"
        )
    )
    recommended = recommendations.groupBy("customer_id").agg(
        F.collect_list("product_id").alias("offered")
    )
    best_sellers = F.slice("ranked.product_id", 1, k)
    return (
        holdout.join(recommended, "customer_id")
        .join(ranked, "customer_id")
        .agg(
            F.count("*").alias("customers"),
            safe_divide(
                F.count_if(F.arrays_overlap("later", "offered")), F.count("*")
            ).alias("hit_rate"),
            safe_divide(
                F.count_if(F.arrays_overlap("later", best_sellers)), F.count("*")
            ).alias("baseline_hit_rate"),
        )
    )


def _recommend_from_shortlists(
    baskets: DataFrame, pairs: DataFrame, popularity: DataFrame, k: int, partners: int
) -> tuple[DataFrame, DataFrame]:
    """Return the top ``k`` of each basket's shortlist, and the customers for whom a pruned product could rank higher.

    A product's ``floor`` bounds the probability of every pair outside its top ``partners`` neighbours. A score
    is therefore at most the basket's mean floor plus the score computed from the top pairs' excess over their floors.
    """
    is_self_pair = F.col("a") == F.col("product_id")
    shortlist_size = _SHORTLIST_FACTOR * k
    ranked = materialize(
        top_per_group(
            pairs, "place", [F.desc("chance"), F.asc("product_id")], ["a"], partners + 1
        )
    )
    floors = ranked.where(F.col("place") > partners).select(
        "a", F.col("chance").alias("floor")
    )
    excess = (
        ranked.where(~is_self_pair)
        .join(floors, "a", "left")
        .withColumn("chance", F.col("chance") - or_zero("floor"))
    )
    pruned_pairs = materialize(
        union_by_name([excess.select(*pairs.columns), pairs.where(is_self_pair)])
    )

    last_score = F.min(
        F.when(F.col("rec_rank") == shortlist_size, F.col("score"))
    ).alias("last_score")
    candidates = _recommend_from_pairs(
        baskets, pruned_pairs, popularity, shortlist_size
    ).groupBy("customer_id")
    shortlists = materialize(
        candidates.agg(F.collect_list("product_id").alias("shortlist"), last_score)
    )

    items = lookup_join(
        _explode_baskets(baskets.join(shortlists, "customer_id")), floors, "a"
    )
    pair_key = F.concat_ws(" ", "a", "product_id").alias("pair")
    candidate_pairs = (
        items.withColumn("product_id", F.explode("shortlist"))
        .drop("shortlist")
        .select("*", pair_key)
    )
    pair_probs = lookup_join(
        candidate_pairs,
        pairs.select(pair_key, "chance"),
        "pair",
        max_rows=_MAX_BROADCAST_PAIRS,
    )
    score_terms = pair_probs.groupBy("customer_id", "product_id").agg(
        F.sum(or_zero("chance") / F.col("size")).alias("alongside"),
        F.max("prior").alias("prior"),
        (F.sum(F.col("floor") / F.col("size")) + F.max("last_score")).alias("bound"),
    )
    score = F.col("alongside") + F.col("prior") * F.col("share")
    exact_scores = materialize(
        lookup_join(score_terms, popularity, "product_id").withColumn("score", score)
    )

    # The bound is null if the shortlist covers all products or no pairs were pruned.
    num_above_bound = F.count_if(
        F.col("bound").isNull() | (F.col("score") > F.col("bound") + _SCORE_MARGIN)
    )
    fallback = (
        exact_scores.groupBy("customer_id")
        .agg(num_above_bound.alias("passing"))
        .where(F.col("passing") < k)
    )
    return _select_top_k(exact_scores, k), materialize(fallback.select("customer_id"))


def _recommend_from_pairs(
    baskets: DataFrame, pairs: DataFrame, popularity: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` products per basket, scored against ``pairs``.

    Only co-purchased products and best sellers outside the basket can reach the top ``k``.
    """
    item_pairs = lookup_join(
        _explode_baskets(baskets), pairs, "a", "inner", _MAX_BROADCAST_PAIRS
    )
    popularity_score = F.col("prior") * F.col("share")
    score = (F.sum(F.col("chance") / F.col("size")) + F.max(popularity_score)).alias(
        "score"
    )
    in_basket = F.bool_or(F.col("a") == F.col("product_id")).alias("owned")
    co_purchased = _select_top_k(
        item_pairs.groupBy("customer_id", "product_id")
        .agg(score, in_basket)
        .where("NOT owned"),
        k,
    )

    # Popularity alone underestimates a co-purchased best seller, but any that can reach the top k is fully scored above.
    popular = _best_sellers(baskets, popularity, k).withColumn(
        "score", popularity_score
    )
    candidates = (
        union_by_name([co_purchased, popular])
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"))
    )
    return _select_top_k(candidates, k)


def _explode_baskets(baskets: DataFrame) -> DataFrame:
    """Explode baskets to one row per product ``a``. Typical baskets stay in one partition; very large ones are split."""
    with_size = baskets.withColumn("size", F.size("basket"))
    items = with_size.select("*", F.posexplode("basket").alias("place", "a")).drop(
        "basket"
    )
    chunk_id = F.floor(F.col("place") / _ITEMS_PER_PIECE)
    return items.repartition(
        shuffle_partitions(baskets.sparkSession), "customer_id", chunk_id
    ).drop("place")


def _compute_popularity(distinct_baskets: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each catalog product's smoothed ``share`` of buyers and its popularity rank."""
    buyer_counts = count_single_items(distinct_baskets).toDF("product_id", "buyers")
    catalog_counts = products.select("product_id").join(
        buyer_counts, "product_id", "left"
    )
    buyers = F.coalesce("buyers", F.lit(0)) + _UNSOLD_BUYERS
    order_by = [F.desc_nulls_last("buyers"), F.asc("product_id")]
    ranked = with_running_totals(
        catalog_counts, order_by, {"popularity_rank": F.lit(1), "sold": buyers}
    )
    return materialize(
        ranked.select(
            "product_id",
            "popularity_rank",
            (buyers / F.col("sold_total")).alias("share"),
        )
    )


def _select_top_k(scored: DataFrame, k: int) -> DataFrame:
    # Round off floating-point error so that ties break by product id regardless of summation order.
    rounded = scored.select(
        "customer_id", "product_id", F.round("score", 12).alias("score")
    )
    top_k = top_per_group(
        rounded, "rec_rank", [F.desc("score"), F.asc("product_id")], ["customer_id"], k
    )
    return top_k.select("customer_id", "rec_rank", "product_id", "score")


def _best_sellers(customers: DataFrame, popularity: DataFrame, k: int) -> DataFrame:
    """Return at least the ``k`` most popular products that are not in each customer's basket."""
    ranks = F.explode(F.sequence(F.lit(1).cast("bigint"), F.size("basket") + k)).alias(
        "popularity_rank"
    )
    candidates = lookup_join(
        customers.select("*", ranks).drop("basket"),
        popularity,
        "popularity_rank",
        "inner",
    )
    purchased = customers.select("customer_id", F.explode("basket").alias("product_id"))
    return candidates.join(purchased, ["customer_id", "product_id"], "anti")


def _compute_pair_probabilities(
    distinct_baskets: DataFrame, popularity: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compute the co-purchase probabilities (``chance``) and popularity weight (``prior``) of each product ``a``.

    Every product with pairs also gets a zero-probability self-pair, used to detect that it is already in a basket.
    """
    # Down-weight large baskets: an account that buys everything is weak evidence for any one pair.
    weighted = distinct_baskets.withColumn(
        "owners", F.col("owners") / F.sqrt(F.greatest(F.size("basket") - 1, F.lit(1)))
    )
    pairs = count_item_pairs(weighted).selectExpr(
        "stack(2, a, b, b, a) AS (a, product_id)", "owners"
    )
    # A product has at most one row per other product, so the catalog size bounds each window partition.
    with_totals = materialize(
        pairs.withColumn(
            "evidence", F.sum("owners").over(Window.partitionBy("a")) + _PRIOR_PAIRS
        )
    )
    priors = materialize(
        with_totals.groupBy("a").agg((_PRIOR_PAIRS / F.max("evidence")).alias("prior"))
    )
    cross_pairs = with_totals.select(
        "a", "product_id", (F.col("owners") / F.col("evidence")).alias("chance")
    )
    self_pairs = priors.select(
        "a", F.col("a").alias("product_id"), F.lit(0.0).alias("chance")
    )
    pair_probs = lookup_join(
        union_by_name([cross_pairs, self_pairs]),
        popularity.select("product_id", "share"),
        "product_id",
        "inner",
    )
    return materialize(pair_probs), priors
