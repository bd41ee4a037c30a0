"""Revenue reports by period, country and category."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.entities import CUSTOMERS, ORDERS, SALES, RawTables
from tillhouse.functions.arrays import array_median
from tillhouse.functions.dates import explode_date_range, month_start, year_bounds
from tillhouse.functions.money import TOTAL_TYPE, or_zero, safe_divide, total
from tillhouse.functions.parsing import trim_upper, is_cancelled
from tillhouse.operators.joins import hot_keys, salted_join, with_products
from tillhouse.operators.latest import get_latest_typed_rows
from tillhouse.plans.fact import order_count, revenue, build_weighted_fact
from tillhouse.runtime import union_by_name, run_concurrently

BASELINE_WEEKS = 8


def revenue_cube(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Cube revenue, discounts, orders and exact distinct customers by country, category and month.

    ``rolled_up`` is the grouping id, a bitmask of the rolled-up dimensions (country = 4, category = 2,
    month = 1) that distinguishes subtotals from actual nulls.
    """
    dimensions = ["country", "category", "order_month"]
    # Pre-aggregate per customer so the cube does not expand every fact row eight times.
    customer_totals = (
        with_products(fact, products)
        .withColumn("order_month", month_start("order_date"))
        .groupBy(*dimensions, "customer_id")
        .agg(
            revenue().alias("revenue"),
            F.sum("discount").alias("discount"),
            order_count().alias("orders"),
        )
    )
    measures = {
        "total_revenue": total("revenue"),
        "total_discounts": total("discount"),
        "order_count": F.sum("orders"),
        "unique_customers": F.count_distinct("customer_id"),
    }
    cube = customer_totals.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    return cube.select("rolled_up", *dimensions, *measures)


def rolling_revenue(fact: DataFrame, year: int) -> DataFrame:
    """Compute rolling revenue and the exact 28-day distinct customer count for every day of the year.

    Each purchase opens an interval that ends after 28 days or at the customer's next purchase. A running
    sum of start (+1) and end (-1) events counts distinct customers without exploding each purchase into 28 rows.
    """
    start_date, end_date = year_bounds(year)
    order_date = F.col("order_date")
    customer_days = (
        fact.where(order_date.between(start_date, end_date))
        .groupBy("customer_id", "order_date")
        .agg(revenue().alias("revenue"))
    )
    span_end = F.least(
        F.date_add(order_date, 28),
        F.lead(order_date).over(Window.partitionBy("customer_id").orderBy(order_date)),
    )
    customer_delta = F.col("customer_id").isNotNull().cast("int")

    def build_event(event_date: Column, amount: Column, delta: Column) -> Column:
        return F.struct(
            event_date.alias("order_date"),
            amount.alias("revenue"),
            delta.alias("customers"),
        )

    start_event = build_event(order_date, F.col("revenue"), customer_delta)
    end_event = build_event(
        F.col("span_end"), F.lit(None).cast(TOTAL_TYPE), -customer_delta
    )
    events = customer_days.withColumn("span_end", span_end).select(
        F.inline(F.array(start_event, end_event))
    )
    date_spine = fact.sparkSession.range(1).select(
        explode_date_range(start_date, end_date).alias("order_date")
    )
    daily_totals = (
        union_by_name([events.where(order_date <= end_date), date_spine])
        .groupBy("order_date")
        .agg(
            total("revenue").alias("daily_revenue"),
            or_zero(F.sum("customers")).alias("customers"),
        )
    )

    year_window = Window.partitionBy(F.year(order_date)).orderBy(order_date)
    frame_starts = {
        "revenue_7d": -6,
        "revenue_28d": -27,
        "revenue_ytd": Window.unboundedPreceding,
    }
    return daily_totals.select(
        "order_date",
        "daily_revenue",
        *(
            F.sum("daily_revenue").over(year_window.rowsBetween(start, 0)).alias(name)
            for name, start in frame_starts.items()
        ),
        F.sum("customers").over(year_window).alias("customers_28d"),
        (
            safe_divide("daily_revenue", F.lag("daily_revenue", 7).over(year_window))
            - 1
        ).alias("week_change"),
    )


def daily_category_revenue(
    orders: DataFrame, products: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute daily ``revenue`` per listed category over a date range, filling days without orders with 0."""
    period_orders = get_latest_typed_rows(orders, ORDERS).where(
        F.col("order_date").between(start_date, end_date)
    )
    date_spine = (
        products.select("category")
        .distinct()
        .withColumn("order_date", explode_date_range(start_date, end_date))
    )
    category_orders = with_products(period_orders, products, "inner").select(
        "category", "order_date", "price"
    )
    return (
        union_by_name([category_orders, date_spine])
        .groupBy("category", "order_date")
        .agg(total("price").alias("revenue"))
    )


def revenue_anomalies(orders: DataFrame, products: DataFrame, year: int) -> DataFrame:
    """Find days when category revenue is over twice or under half the same-weekday median of the prior eight weeks."""
    start_date, end_date = year_bounds(year)
    weekday_window = Window.partitionBy("category", F.dayofweek("order_date")).orderBy(
        "order_date"
    )
    baseline_window = weekday_window.rowsBetween(-BASELINE_WEEKS, -1)
    daily_totals = daily_category_revenue(
        orders, products, start_date, end_date
    ).withColumn(
        "earlier",
        F.collect_list(F.col("revenue").cast("decimal(32,2)")).over(baseline_window),
    )
    with_baseline = daily_totals.where(
        F.col("order_date") >= start_date + timedelta(weeks=BASELINE_WEEKS)
    ).withColumn("usual", array_median(F.col("earlier")))
    actual = F.col("revenue")
    baseline = F.col("usual")
    direction = F.when(actual > baseline * 2, "high").when(actual * 2 < baseline, "low")
    return with_baseline.where((baseline > 0) & direction.isNotNull()).select(
        "category",
        "order_date",
        "revenue",
        baseline.cast("double").alias("usual_revenue"),
        direction.alias("direction"),
    )


def tax_report(raw: RawTables) -> DataFrame:
    """Sum the billed amounts of deduplicated sales by sale month and customer country, including refunds."""
    amount_cols = ("total_amount", "discount", "tax", "final_amount")
    order_customers = get_latest_typed_rows(raw.orders, ORDERS).select(
        "order_id", "customer_id"
    )
    customer_countries = get_latest_typed_rows(raw.customers, CUSTOMERS).select(
        "customer_id", trim_upper("country").alias("country")
    )
    hot_customer_ids, hot_order_ids = run_concurrently(
        order_customers.sparkSession,
        lambda: hot_keys(raw.orders, "customer_id"),
        lambda: hot_keys(raw.sales, "order_id"),
    )
    order_countries = salted_join(
        order_customers, customer_countries, "customer_id", hot_left=hot_customer_ids
    )
    sales = salted_join(
        get_latest_typed_rows(raw.sales, SALES),
        order_countries,
        "order_id",
        hot_left=hot_order_ids,
    )
    return sales.groupBy(month_start("sale_date").alias("sale_month"), "country").agg(
        F.count("*").alias("sale_count"),
        F.count_if(F.col("total_amount") < 0).alias("refund_count"),
        *(total(name).alias(name) for name in amount_cols),
    )


def join_sales_to_orders(sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Left join the latest row of each sale to its order's latest row. ``has_order`` is null if unmatched."""
    return salted_join(
        get_latest_typed_rows(sales, SALES).drop("load_date"),
        get_latest_typed_rows(orders, ORDERS)
        .drop("load_date")
        .withColumn("has_order", F.lit(True)),
        "order_id",
        hot_left=hot_keys(sales, "order_id"),
    )


def revenue_bridge(raw: RawTables) -> DataFrame:
    """Reconcile gold revenue to billed revenue per order month. The adjustments sum exactly to the difference.

    Gold sums unit prices over a fact table in which duplicate rows fan out. The adjustments remove those
    duplicates (``repeats``) and ``cancelled`` orders, replace unit prices with sale totals
    (``quantities``, which also includes refunds), apply ``discounts`` and ``tax``, and add discrepancies
    in the recorded final amounts (``miscalculated``) and sales with no matching order.
    """
    sales = join_sales_to_orders(raw.sales, raw.orders)
    price, gross, discount, tax, final = map(
        or_zero, ("price", "total_amount", "discount", "tax", "final_amount")
    )
    has_order = F.col("has_order").isNotNull()
    is_billed = has_order & ~is_cancelled()
    bridge_amounts = {
        "repeats": price,
        "cancelled": F.when(is_cancelled(), -price),
        "quantities": F.when(is_billed, gross - price),
        "discounts": F.when(is_billed, -discount),
        "tax": F.when(is_billed, tax),
        "miscalculated": F.when(is_billed, final - (gross - discount + tax)),
        "without_order": F.when(~has_order, final),
        "billed_revenue": F.when(~is_cancelled(), final),
    }
    month = month_start("order_date").alias("order_month")
    gold_revenue = F.col("price") * F.col("copies")
    entries = [
        build_weighted_fact(raw).select(
            month, gold_revenue.alias("gold_revenue"), (-gold_revenue).alias("repeats")
        ),
        sales.select(
            month, *(amount.alias(name) for name, amount in bridge_amounts.items())
        ),
    ]
    return (
        union_by_name(entries)
        .groupBy("order_month")
        .agg(*(total(name).alias(name) for name in ("gold_revenue", *bridge_amounts)))
    )


def discount_bands(
    sales: DataFrame, orders: DataFrame, products: DataFrame, width: int = 5
) -> DataFrame:
    """Aggregate sales, discounts and mean quantity by category and discount band of ``width`` percentage points."""
    positive_sales = join_sales_to_orders(sales, orders).where(
        F.col("total_amount") > 0
    )
    # Use integer division, because a rounded quotient can fall on the wrong side of a band boundary.
    numerator = or_zero("discount") * 100
    denominator = F.col("total_amount") * width
    band = (
        F.call_function("div", numerator - F.pmod(numerator, denominator), denominator)
        * width
    )
    return (
        with_products(positive_sales, products)
        .groupBy("category", band.alias("discount_band"))
        .agg(
            F.count("*").alias("sale_count"),
            total("total_amount").alias("gross_amount"),
            total("discount").alias("discount_amount"),
            F.avg("quantity").alias("mean_quantity"),
        )
    )
