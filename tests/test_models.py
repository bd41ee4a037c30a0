"""Evaluate models on holdout data and synthetic effects, recomputing the quality metrics in pandas."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import awkward_export
from tests.builders import make_raw_df
from tests.comparison import assert_same_rows, query_duckdb, collect_sorted_rows
from tillhouse.entities import CUSTOMERS, ORDERS, SALES, RawTables
from tillhouse.models import (
    cancellations,
    daily_forecast,
    next_quarter,
    publish,
    queries,
    recommendations,
)
from tillhouse.models.discounts import discount_effects, offer_effects
from tillhouse.models.regression import fit_logistic, rank_correlation
from tillhouse.models.unusual_orders import score_orders
from tillhouse.operators.latest import get_latest_rows
from tillhouse.periods import FORECAST_CUTOFF, TRAINING_CUTOFF
from tillhouse.reports.products import get_purchases
from tillhouse.runtime import create_literal_df
from tillhouse.sources.export import Export
from tillhouse.sources.synthetic import default_products

MODELS = [
    name
    for name, query in vars(queries).items()
    if getattr(query, "__module__", None) == queries.__name__
]


@pytest.fixture(scope="module")
def export(spark, shop) -> Export:
    return Export(spark, shop)


def discounted_sale(order_id: str, rate: float) -> dict:
    return {
        "sale_id": order_id,
        "order_id": order_id,
        "total_amount": "1000",
        "discount": f"{1000 * rate:.2f}",
    }


def reference_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_churn_model_matches_recency_baseline_auc_and_is_calibrated(export, warehouse):
    predictions = publish.publish_churn(warehouse, export.orders, TRAINING_CUTOFF)
    assert_same_rows(
        collect_sorted_rows(predictions.drop("churn_probability")),
        query_duckdb(
            export.folder,
            """SELECT customer_id, DATE '2024-09-30' - max(order_date) FILTER (month(order_date) < 10) AS recency,
                max(month(order_date)) < 10
            FROM latest_orders WHERE customer_id IS NOT NULL AND year(order_date) = 2024
            GROUP BY customer_id HAVING recency IS NOT NULL""",
        ),
    )
    scored = predictions.toPandas()
    auc = reference_roc_auc(scored.churn_probability, scored.churned)
    brier_score = ((scored.churn_probability - scored.churned) ** 2).mean()
    assert auc >= reference_roc_auc(scored.recency_days, scored.churned) - 0.02
    assert brier_score < scored.churned.var(ddof=0)
    metrics = warehouse.read("gold", "churn_prediction_quality").first()
    assert (metrics.churn_probability_auc, metrics.squared_error) == pytest.approx(
        (auc, brier_score), abs=1e-3
    )


def test_revenue_forecast_beats_past_revenue_baseline(export, warehouse):
    forecasts = publish.publish_clv_forecast(warehouse, export.orders, TRAINING_CUTOFF)
    assert_same_rows(
        collect_sorted_rows(forecasts.drop("predicted_revenue")),
        query_duckdb(
            export.folder,
            """SELECT customer_id, coalesce(sum(price) FILTER (month(order_date) < 10), 0),
                coalesce(sum(price) FILTER (month(order_date) >= 10), 0)
            FROM latest_orders WHERE customer_id IS NOT NULL AND year(order_date) = 2024
            GROUP BY customer_id HAVING min(month(order_date)) < 10""",
        ),
    )
    scored = forecasts.toPandas().astype(float)
    spearman_corr = scored.rank().corr().actual_revenue
    assert spearman_corr.predicted_revenue > spearman_corr.past_revenue
    mae = (scored.predicted_revenue - scored.actual_revenue).abs().mean()
    assert mae < (scored.past_revenue / 3 - scored.actual_revenue).abs().mean()
    assert warehouse.read(
        "gold", "clv_forecast_quality"
    ).first().absolute_error == pytest.approx(mae)


def test_recommendations_match_or_beat_popularity_baseline(export, warehouse):
    recs = publish.publish_recommendations(
        warehouse, export.orders, export.products, TRAINING_CUTOFF
    ).toPandas()
    purchases = get_purchases(export.orders, export.products).dropna().toPandas()
    is_train = purchases.order_date <= TRAINING_CUTOFF
    history, holdout = (
        purchases[mask].groupby("customer_id").product_id.agg(set)
        for mask in (is_train, ~is_train)
    )
    ranked = recs.sort_values("rec_rank").groupby("customer_id")
    recs_by_customer = ranked.product_id.agg(set)
    assert set(recs_by_customer.index) == set(history.index)
    assert (
        ranked.score.is_monotonic_decreasing.all()
        and (ranked.rec_rank.agg(tuple) == (1, 2, 3, 4, 5)).all()
    )
    assert all(
        len(recs_by_customer[customer] - basket) == 5
        for customer, basket in history.items()
    )

    buyer_counts = history.explode().value_counts()
    popular = sorted(
        buyer_counts.index, key=lambda product: (-buyer_counts[product], product)
    )
    targets = {
        customer: new
        for customer, basket in history.items()
        if (new := holdout.get(customer, set()) - basket)
    }
    hit_rate = np.mean(
        [bool(new & recs_by_customer[customer]) for customer, new in targets.items()]
    )
    candidates = {
        customer: [product for product in popular if product not in history[customer]]
        for customer in targets
    }
    baseline_hit_rate = np.mean(
        [bool(new & set(candidates[customer][:5])) for customer, new in targets.items()]
    )
    assert hit_rate >= baseline_hit_rate
    metrics = warehouse.read("gold", "product_recommendations_quality").first()
    assert metrics == pytest.approx((len(targets), hit_rate, baseline_hit_rate))


def test_daily_forecast_error_is_within_tolerance_of_weekday_median_baseline(
    export, warehouse
):
    forecasts = publish.publish_daily_forecast(
        warehouse, export.orders, export.products, FORECAST_CUTOFF
    ).toPandas()
    revenue_sql = """SELECT category, order_date, sum(price)::DOUBLE
        FROM latest_orders JOIN product_list USING (product) GROUP BY ALL"""
    daily_revenue = {
        (category, day): revenue or 0.0
        for category, day, revenue in query_duckdb(export.folder, revenue_sql)
    }
    assert len(forecasts) == 5 * 28

    error = baseline_error = 0.0
    for row in forecasts.itertuples():
        actual = daily_revenue.get((row.category, row.order_date), 0.0)
        weekdays = [
            day
            for week in range(1, 13)
            if (day := row.order_date - timedelta(weeks=week)) <= FORECAST_CUTOFF
        ]
        baseline = np.median(
            [daily_revenue.get((row.category, day), 0.0) for day in weekdays[:8]]
        )
        assert (float(row.actual_revenue), row.baseline_revenue) == pytest.approx(
            (actual, baseline)
        )
        error = error + abs(row.forecast_revenue - actual)
        baseline_error = baseline_error + abs(baseline - actual)
    assert error <= 1.15 * baseline_error


def test_cancellation_risk_beats_base_rate(export, warehouse):
    predictions = publish.publish_cancellation_risk(
        warehouse, export.orders, export.products, TRAINING_CUTOFF
    )
    labels_sql = "SELECT order_id, status IS NOT DISTINCT FROM 'CANCELLED' FROM latest_orders WHERE order_date"
    holdout = query_duckdb(export.folder, f"{labels_sql} >= '2024-10-01'")
    assert_same_rows(
        collect_sorted_rows(predictions.select("order_id", "cancelled")), holdout
    )
    base_rate = np.mean(
        [
            cancelled
            for _, cancelled in query_duckdb(
                export.folder, f"{labels_sql} < '2024-10-01'"
            )
        ]
    )
    scored = predictions.toPandas()
    assert ((scored.cancel_probability - scored.cancelled) ** 2).mean() < (
        (base_rate - scored.cancelled) ** 2
    ).mean()


def test_segments_are_compact(spark, shop):
    customers = (
        queries.customer_segments(spark, shop)
        .toPandas()
        .sort_values(["revenue", "customer_id"])
    )
    features = np.log1p(
        customers[["recency_days", "order_count", "revenue"]]
        .astype(float)
        .clip(lower=0)
    )
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(customers.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)

    def compute_inertia(labels) -> float:
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.revenue.is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.97
    assert compute_inertia(customers.segment) < compute_inertia(
        np.arange(len(features)) * 5 // len(features)
    )


LEAKAGE_CASES = {
    "churn": lambda orders, _: next_quarter.predict_churn(orders, TRAINING_CUTOFF).drop(
        "churned"
    ),
    "revenue": lambda orders, _: next_quarter.forecast_revenue(
        orders, TRAINING_CUTOFF
    ).drop("actual_revenue"),
    "recommendations": lambda orders, products: recommendations.recommend(
        recommendations.split_purchases(
            get_purchases(orders, products), TRAINING_CUTOFF
        ),
        products,
    ),
    "daily": lambda *tables: daily_forecast.forecast_daily_revenue(
        *tables, TRAINING_CUTOFF
    ).drop("actual_revenue"),
}


@pytest.mark.parametrize("model", LEAKAGE_CASES)
def test_orders_after_cutoff_do_not_leak_into_predictions(export, model):
    orders = get_latest_rows(export.orders, ORDERS)
    train_orders = orders.where(ORDERS.values(orders)["order_date"] <= TRAINING_CUTOFF)
    assert_same_rows(
        *(
            collect_sorted_rows(LEAKAGE_CASES[model](df, export.products))
            for df in (orders, train_orders)
        )
    )


def test_cancellation_risk_ignores_status_of_scored_orders(export):
    orders = get_latest_rows(export.orders, ORDERS)
    is_holdout = ORDERS.values(orders)["order_date"] > TRAINING_CUTOFF
    relabeled = orders.withColumn(
        "order_status", F.when(is_holdout, "CANCELLED").otherwise(F.col("order_status"))
    )

    def predict_risks(df) -> list[tuple]:
        return collect_sorted_rows(
            cancellations.predict_cancellations(
                df, export.products, TRAINING_CUTOFF
            ).drop("cancelled")
        )

    assert_same_rows(predict_risks(orders), predict_risks(relabeled))


def test_discount_effect_is_recovered_despite_sale_day_confounding(spark):
    rng, orders, sales = random.Random(2), [], []
    for i in range(4000):
        product = rng.choice(["Laptop", "Phone", "Tablet", "Monitor"])
        is_sale_day = rng.random() < 0.3
        rate = rng.uniform(0, 0.1) + 0.1 * is_sale_day
        quantity = (
            1
            + is_sale_day
            + (rng.random() < 0.2)
            + (product == "Phone" and rng.random() < 10 * (rate % 0.1))
        )
        day = "2024-11-29" if is_sale_day else f"2024-05-{rng.randint(10, 19)}"
        orders.append(
            {
                "order_id": str(i),
                "order_date": day,
                "product": product,
                "quantity": str(quantity),
            }
        )
        sales.append(discounted_sale(str(i), rate))

    tables = make_raw_df(spark, SALES, *sales), make_raw_df(spark, ORDERS, *orders)
    effects = discount_effects(*tables, default_products(spark))
    estimates = {row.product: row for row in effects.collect()}
    # Ten percentage points of discount add one unit to a mean quantity of two.
    assert (
        estimates["Phone"].lift_low < 0.5 < estimates["Phone"].lift_high
        and estimates["Phone"].verdict == "pays"
    )
    for product in ("Laptop", "Tablet", "Monitor"):
        assert (
            abs(estimates[product].lift) < 0.1 and estimates[product].verdict != "pays"
        )


def test_offer_effect_is_recovered_despite_campaign_confounding(spark):
    rng, offers = random.Random(3), []
    for offer_id in range(12_000):
        campaign, base_rate, discount_levels = rng.choice(
            [("keen", 0.4, (0, 5, 10)), ("reluctant", 0.1, (10, 15, 20))]
        )
        product = rng.choice((1, 2))
        discount_pct = rng.choice(discount_levels)
        converted = rng.random() < base_rate + (product == 1) * discount_pct / 100
        offers.append(
            (offer_id, product, campaign, "100", discount_pct, int(converted))
        )

    schema = "offer_id bigint, product_id bigint, campaign string, list_price string, discount_pct int, units int"
    effects = offer_effects(
        create_literal_df(spark, offers + offers[:99], schema), default_products(spark)
    )
    estimates = {row.product_id: row for row in effects.collect()}
    assert sum(row.offer_count for row in estimates.values()) == 12_000
    # Ten percentage points of discount add 0.1 units to a mean of 0.35.
    assert (
        estimates[1].lift_low < 0.1 / 0.35 < estimates[1].lift_high
        and estimates[2].lift_low < 0 < estimates[2].lift_high
    )


def test_recommendations_support_large_product_catalog(spark):
    products = spark.range(6000).toDF("product_id")
    baskets = [(i, [i % 40, 5000 + i % 40]) for i in range(200)] + [
        (900, [7]),
        (901, [5999]),
    ]
    customers = create_literal_df(
        spark, baskets, "customer_id bigint, basket array<bigint>"
    )
    rows = recommendations.recommend(customers, products).collect()
    assert sorted(row[:2] for row in rows) == [
        (customer_id, rank) for customer_id, _ in baskets for rank in range(1, 6)
    ]
    assert {row.customer_id: row.product_id for row in rows if row.rec_rank == 1}[
        900
    ] == 5007
    assert not any(row.product_id in dict(baskets)[row.customer_id] for row in rows)


def test_recommendation_scores_include_all_cooccurring_pairs(spark):
    # Products 0 and 1 each have 60 neighbors with higher co-occurrence, but only product 2 co-occurs with both.
    pairs = [[a, 100 * (a + 1) + n] for a in (0, 1) for n in range(60)] * 3 + [
        [0, 2],
        [1, 2],
    ] * 2
    customers = create_literal_df(
        spark, enumerate([[0, 1], *pairs]), "customer_id bigint, basket array<bigint>"
    )
    recs = recommendations.recommend(
        customers, spark.range(300).toDF("product_id")
    ).where("customer_id = 0")
    ranked = recs.orderBy("rec_rank").collect()
    assert [row.product_id for row in ranked] == [2, 100, 101, 102, 103]
    # Products 0 and 1 each have 183 pairs plus a prior weight of 30. Product 2 has 4 of 730 purchases,
    # with additive smoothing of 0.1 per product.
    assert ranked[0].score == pytest.approx(2 / 213 + 30 / 213 * 4.1 / 760)


def test_candidate_pruning_matches_brute_force_recommendations(spark):
    rng, num_products = random.Random(0), 300
    weights = [1 / (product + 1) for product in range(num_products)]
    baskets = [
        sorted(set(rng.choices(range(num_products), weights, k=rng.randint(1, 12))))
        for _ in range(400)
    ]
    baskets.append(list(range(3, num_products - 20)))

    user_item = np.array(
        [[product in basket for product in range(num_products)] for basket in baskets],
        float,
    )
    cooccurrence = (
        user_item.T
        @ (user_item / np.sqrt(np.maximum(user_item.sum(axis=1, keepdims=True) - 1, 1)))
        * (1 - np.eye(num_products))
    )
    priors = (user_item.sum(axis=0) + 0.1) / (user_item.sum() + 0.1 * num_products)
    probabilities = (cooccurrence + 30 * priors) / (
        cooccurrence.sum(axis=1, keepdims=True) + 30
    )
    scores = np.where(
        user_item, -1, user_item @ probabilities / user_item.sum(axis=1, keepdims=True)
    ).round(12)
    top_products = np.argsort(-scores, axis=1, kind="stable")[:, :5]

    customers = create_literal_df(
        spark, enumerate(baskets), "customer_id bigint, basket array<bigint>"
    )
    actual = recommendations.recommend(
        customers, spark.range(num_products).toDF("product_id"), partners=6
    )
    expected = [
        (customer, rank + 1, top_products[customer, rank])
        for customer, rank in np.ndindex(top_products.shape)
    ]
    assert sorted(map(tuple, actual.collect())) == [
        (*row, pytest.approx(scores[row[0], row[2]])) for row in expected
    ]


def test_logistic_regression_fits_small_dataset(spark):
    df = create_literal_df(
        spark, [(x, x % 5 > 2 or x > 6) for x in range(10)], "x int, outcome boolean"
    )
    assert fit_logistic(df, {"x": F.col("x")}, F.col("outcome")).weights["x"] > 0


def test_rank_correlation_averages_ties(spark):
    pairs = pd.DataFrame({"x": [1, 1, 2, 5, 5, 5, 9], "y": [3, 1, 1, 4, 8, 4, 7]})
    df = create_literal_df(spark, pairs.to_numpy().tolist(), "x int, y int")
    assert rank_correlation(df, "x", "y") == pytest.approx(pairs.rank().corr().x.y)


def test_high_anomaly_scores_have_higher_reported_fraud_rate(spark, shop):
    bands = queries.fraud_review_yield(spark, shop).orderBy("least_score").collect()
    assert (bands[0].recall, bands[0].lift) == (1, 1)
    assert next(band for band in bands if band.least_score >= 3).lift > 2


def test_injected_anomalies_score_highest_with_correct_reason(spark):
    rng, orders, sales = random.Random(4), [], []

    def add_order(
        order_id: str, customer_id: int, discount: float = 0.05, **overrides: str
    ) -> None:
        day = date(2024, 1, 1) + timedelta(days=rng.randrange(100))
        defaults = {
            "order_date": str(day),
            "quantity": rng.choice("12"),
            "price": f"{rng.gauss(500, 20):.2f}",
        }
        orders.append(
            {"order_id": order_id, "customer_id": customer_id, "product": "Phone"}
            | defaults
            | overrides
        )
        sales.append(discounted_sale(order_id, discount))

    for i in range(1500):
        # Account 0 is a guest account, for which many orders a day are normal.
        add_order(
            f"usual {i}", rng.choice([0, rng.randrange(1, 100)]), rng.uniform(0, 0.1)
        )
    add_order("price", 1, price="5000")
    add_order("quantity", 2, quantity="9")
    add_order("discount", 3, discount=0.6)
    for i in range(15):
        add_order(f"timing {i}", 4, order_date="2024-06-01")

    raw = RawTables(
        make_raw_df(spark, CUSTOMERS),
        make_raw_df(spark, ORDERS, *orders),
        make_raw_df(spark, SALES, *sales),
    )
    top_orders = score_orders(raw).orderBy(F.desc("score")).take(18)
    assert [row.reason for row in top_orders] == [
        row.order_id.split()[0] for row in top_orders
    ]


@pytest.mark.parametrize("name", MODELS)
def test_edge_case_rows_produce_finite_results(spark, awkward, name):
    result = getattr(queries, name)(spark, awkward).toPandas()
    if "lift_low" in result:
        # A product with no observations has no product-level means but still gets an estimate.
        unseen = result[result.filter(like="_count").sum(axis=1) == 0]
        assert (
            len(result) == len(awkward_export.PRODUCTS)
            and len(unseen)
            and unseen.lift.notna().all()
        )
        result = result.drop(unseen.index)
    float_values = result.select_dtypes("float").drop(
        columns=["own_lift", "own_error", "customer_id"], errors="ignore"
    )
    assert len(result) and np.isfinite(float_values.to_numpy()).all()


@pytest.mark.parametrize("name", MODELS)
def test_models_handle_empty_input(spark, tmp_path, name):
    result = getattr(queries, name)(spark, awkward_export.write_empty_export(tmp_path))
    categories = {category for *_, category in awkward_export.PRODUCTS}
    expected_counts = dict.fromkeys(
        ("discount_demand_effect", "offer_discount_effect"),
        len(awkward_export.PRODUCTS),
    )
    assert result.count() == (
        expected_counts | {"daily_revenue_forecast": len(categories) * 28}
    ).get(name, 0)
