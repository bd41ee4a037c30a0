"""Streaming top-k customers by revenue, with retractions for corrected or cancelled orders.

A micro-batch never rescans historical orders and usually avoids a full scan of the customer totals:

- The state store holds the versions of each order, so the version being superseded is found by a
  keyed lookup. The delta between the two versions is appended to ``silver.customer_changes``.
- Deltas are compacted into ``gold.live_customer_totals`` only periodically. The table stores the top-k
  candidates in a separate ``leaders`` partition, along with an upper bound on all other customers'
  revenue. As long as that bound and the pending deltas prove that no other customer can have entered
  the top k, the ranking is computed from the candidates alone.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.entities import ORDERS
from tillhouse.functions.money import lifetime_value, or_zero, total
from tillhouse.functions.parsing import MONEY_TYPE, is_cancelled, parse
from tillhouse.operators.latest import recency_key
from tillhouse.operators.merge import COMPACT_AT_BATCHES
from tillhouse.plans.gold import TOP_CUSTOMERS_LIMIT
from tillhouse.runtime import cached, create_literal_df, union_by_name
from tillhouse.sources.warehouse import Table
from tillhouse.streaming.runner import Runner, batch_label

CANDIDATES_PER_RANK = 500

_LEADERS, _OTHERS = "leaders", "others"


def start_top_customers(
    runner: Runner,
    orders: DataFrame,
    k: int = TOP_CUSTOMERS_LIMIT,
    leaders_per_place: int = CANDIDATES_PER_RANK,
) -> list[StreamingQuery]:
    """Start the queries that maintain ``gold.live_top_customers``, tolerating out-of-order and duplicate rows.

    ``leaders_per_place`` is the number of candidates per rank. It only affects performance: more
    candidates make full compactions less frequent.
    """
    deltas_table = runner.warehouse.table("silver", "customer_changes")
    totals_table = runner.warehouse.table("gold", "live_customer_totals")
    ranking_table = runner.warehouse.table("gold", "live_top_customers")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deltas_table.append(_sum_by_customer(batch_df), batch_label(batch_id))
        compacted_through = totals_table.notes.get("through", "")
        pending_batches = {
            label for label in deltas_table.partitions if label > compacted_through
        }
        can_defer_compaction = (
            compacted_through and len(pending_batches) < COMPACT_AT_BATCHES
        )
        top_k = (
            _try_get_exact_top_k(totals_table, deltas_table.read(pending_batches), k)
            if can_defer_compaction
            else None
        )
        if top_k is None:
            _apply_pending_deltas(
                totals_table,
                deltas_table.read(pending_batches),
                k * leaders_per_place,
                batch_label(batch_id),
            )
            deltas_table.drop_partitions(deltas_table.partitions)
            top_k = _sort_by_revenue_desc(totals_table.read([_LEADERS])).take(k)
        ranking_table.replace(_build_ranking(batch_df.sparkSession, top_k))

    keyed_df = orders.where(F.col("order_id").isNotNull()).select(
        "order_id", recency_key(ORDERS).alias("version")
    )
    # Deduplicate each micro-batch first, so an order's state grows by at most one version per batch.
    dedup_query, versions_df = runner.relay(
        "order_versions",
        keyed_df,
        lambda batch_df: batch_df.groupBy("order_id").agg(
            F.max("version").alias("version")
        ),
    )
    return [
        dedup_query,
        runner.start(
            ranking_table.name,
            _compute_order_deltas(versions_df),
            process_batch,
            "update",
        ),
    ]


def _compute_order_deltas(versions_df: DataFrame) -> DataFrame:
    """For each order in a micro-batch, emit deltas that add its latest version and retract the previous one."""
    # In a streaming query this is the micro-batch timestamp, which is stable when the batch is replayed.
    batch_ts = F.current_timestamp()
    by_order = versions_df.withColumn("seen", batch_ts).groupBy("order_id")
    history_df = by_order.agg(
        F.collect_list(F.struct("version", "seen")).alias("versions")
    ).withColumn("now", batch_ts)
    prior_versions = F.filter("versions", lambda entry: entry.seen != F.col("now"))
    signed_versions = F.array(
        F.struct(
            F.array_max("versions").version.alias("version"), F.lit(1).alias("sign")
        ),
        F.struct(
            F.array_max(prior_versions).version.alias("version"),
            F.lit(-1).alias("sign"),
        ),
    )
    is_eligible = F.col("version.customer_id").isNotNull() & ~is_cancelled(
        F.col("version.order_status")
    )
    return (
        history_df.select(F.inline(signed_versions))
        .where(is_eligible)
        .select(
            "version.customer_id",
            (or_zero(parse("version.price", MONEY_TYPE)) * F.col("sign")).alias(
                "total_revenue"
            ),
            F.col("sign").alias("total_orders"),
        )
    )


def _sum_by_customer(df: DataFrame) -> DataFrame:
    return df.groupBy("customer_id").agg(
        total("total_revenue").alias("total_revenue"),
        F.sum("total_orders").alias("total_orders"),
    )


def _sort_by_revenue_desc(totals_df: DataFrame) -> DataFrame:
    return totals_df.where(F.col("total_orders") > 0).orderBy(
        F.desc("total_revenue"), "customer_id"
    )


def _try_get_exact_top_k(
    totals_table: Table, deltas_df: DataFrame, k: int
) -> list[Row] | None:
    """Return the top ``k`` candidates with pending deltas applied, or None if a non-candidate could be in the top k."""
    candidates_df = totals_table.read([_LEADERS])
    # Safe to broadcast: the number of candidates per rank is bounded.
    flags_df = F.broadcast(
        candidates_df.select("customer_id", F.lit(True).alias("leads"))
    )
    with cached(
        _sum_by_customer(union_by_name([candidates_df, deltas_df])).join(
            flags_df, "customer_id", "left"
        )
    ) as merged_df:
        top_k = _sort_by_revenue_desc(merged_df.where("leads")).take(k)
        max_non_candidate_delta = (
            merged_df.where("leads IS NULL").agg(F.max("total_revenue")).first()[0]
        )
    upper_bound = Decimal(totals_table.notes["ceiling"]) + max(
        max_non_candidate_delta or 0, 0
    )
    return top_k if len(top_k) == k and top_k[-1].total_revenue > upper_bound else None


def _apply_pending_deltas(
    totals_table: Table, deltas_df: DataFrame, num_candidates: int, through_batch: str
) -> None:
    """Merge the pending deltas into the customer totals and reselect the top-k candidates."""
    merged_df = _sum_by_customer(
        union_by_name(
            [deltas_df, *([totals_table.read()] if totals_table.exists else [])]
        )
    )
    with cached(merged_df.where(F.col("total_orders") > 0)) as totals_df:
        revenue = F.col("total_revenue")
        customer_id = F.col("customer_id")
        cutoff_df = (
            _sort_by_revenue_desc(totals_df)
            .limit(num_candidates)
            .orderBy(revenue, customer_id.desc())
            .select(revenue, customer_id)
        )
        cutoff_revenue, cutoff_customer_id = cutoff_df.first() or (0, 0)
        is_candidate = (revenue > cutoff_revenue) | (
            (revenue == cutoff_revenue) & (customer_id <= cutoff_customer_id)
        )
        # The bound is at least 0 because customers with no orders yet start from zero revenue.
        upper_bound = (
            totals_df.where(~is_candidate)
            .agg(F.greatest(F.max(revenue), F.lit(0)))
            .first()[0]
        )
        metadata = {"through": through_batch, "ceiling": str(upper_bound)}
        totals_table.replace(
            totals_df, F.when(is_candidate, _LEADERS).otherwise(_OTHERS), metadata
        )


def _build_ranking(spark: SparkSession, top_k: list[Row]) -> DataFrame:
    ranked_df = create_literal_df(
        spark,
        [
            (rank, row.customer_id, row.total_revenue, row.total_orders)
            for rank, row in enumerate(top_k, 1)
        ],
        "revenue_rank int, customer_id bigint, total_revenue decimal(38,2), total_orders bigint",
    )
    return ranked_df.withColumn(
        "clv", lifetime_value("total_revenue", "total_orders")
    ).coalesce(1)
