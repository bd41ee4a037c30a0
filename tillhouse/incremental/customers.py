"""Maintain the current record (SCD Type 1) and version history (SCD Type 2) of each customer.

Merges are idempotent and order-independent, so batches can be replayed or arrive out of order.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.entities import CUSTOMERS, ORDERS
from tillhouse.functions.parsing import parse_sql
from tillhouse.operators.joins import salted_join
from tillhouse.operators.latest import get_latest_rows, recency_key
from tillhouse.operators.merge import MergeSpec, key_bucket
from tillhouse.sources.warehouse import Table

# A change in any of these columns creates a new version.
TRACKED_COLUMNS = ("name", "email", "country")

# Keep the raw row in ``latest``, because ties on load date are broken using raw values.
_LATEST_SQL = f"""
    SELECT
        customer_id, upper(latest.name) AS name, latest.email, latest.country,
        {parse_sql("latest.signup_date", "date")} AS signup_date,
        first_load_date, latest.load_date AS last_load_date, latest
    FROM (SELECT customer_id, max(latest) AS latest, min(first_load_date) AS first_load_date FROM sent GROUP BY 1)
"""
# ``days`` has at most one row per customer per day, so window partition size is bounded by the number of days.
_VERSIONS_SQL = f"""
    WITH days AS (
        SELECT customer_id, load_date, max(struct({", ".join(TRACKED_COLUMNS)})) AS details
        FROM (SELECT *, explode(seen_on) AS load_date FROM sent) GROUP BY customer_id, load_date
    ),
    compared AS (
        SELECT *, NOT details <=> lag(details) OVER (PARTITION BY customer_id ORDER BY load_date) AS differs FROM days
    ),
    numbered AS (
        SELECT *, int(count_if(differs) OVER (PARTITION BY customer_id ORDER BY load_date)) AS version_no FROM compared
    ),
    versions AS (
        SELECT customer_id, version_no, details, min(load_date) AS valid_from, collect_list(load_date) AS seen_on
        FROM numbered GROUP BY customer_id, version_no, details
    )
    SELECT
        customer_id, version_no, details.*, valid_from,
        lead(valid_from) OVER (PARTITION BY customer_id ORDER BY version_no) AS valid_to, sort_array(seen_on) AS seen_on
    FROM versions
"""
_MERGE_BY_ID = partial(MergeSpec, "customer_id", partial(key_bucket, "customer_id"))
_CURRENT_MERGE = _MERGE_BY_ID(_LATEST_SQL, "SELECT * EXCEPT (latest) FROM merged")
_HISTORY_MERGE = _MERGE_BY_ID(_VERSIONS_SQL, "SELECT * EXCEPT (seen_on) FROM merged")


def upsert_customers(table: Table, drops: DataFrame) -> None:
    """Upsert raw customer rows, keeping the latest row per customer, including any null values."""
    updates_df = drops.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        recency_key(CUSTOMERS).alias("latest"),
        F.col("load_date").alias("first_load_date"),
    )
    _CURRENT_MERGE.apply(table, updates_df)


def current_customers(table: Table) -> DataFrame:
    return table.read()


def merge_history(table: Table, drops: DataFrame) -> None:
    """Merge raw customer rows into an SCD Type 2 table with one row per customer and version.

    Each version stores its load dates in ``seen_on``, so that it can be split when a batch arrives
    out of order.
    """
    updates_df = drops.where(F.col("customer_id").isNotNull()).select(
        "customer_id", *TRACKED_COLUMNS, F.array("load_date").alias("seen_on")
    )
    _HISTORY_MERGE.apply(table, updates_df)


def customer_history(table: Table) -> DataFrame:
    """Read the customer version history. ``valid_to`` is exclusive, and null for the current version."""
    return table.read()


def join_customers_as_of(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Join each order row to the latest customer attributes loaded on or before its order date.

    Customer rows are converted to non-overlapping validity intervals, so the join cannot fan out.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("load_date")
    customer_versions = get_latest_rows(customers, CUSTOMERS, per=["load_date"]).select(
        "customer_id",
        F.upper("name").alias("customer_name"),
        F.col("email").alias("customer_email"),
        "country",
        F.col("load_date").alias("customer_load_date"),
        F.lead("load_date").over(customer_window).alias("replaced_on"),
    )
    order_date = F.col("order_date")
    replaced_on = F.col("replaced_on")
    typed_orders = ORDERS.typed(orders).select(
        "order_id", "customer_id", "order_date", "load_date"
    )
    as_of_condition = (F.col("customer_load_date") <= order_date) & (
        replaced_on.isNull() | (order_date < replaced_on)
    )
    return salted_join(
        typed_orders, customer_versions, "customer_id", condition=as_of_condition
    ).select(
        *typed_orders.columns,
        "customer_name",
        "customer_email",
        "country",
        "customer_load_date",
    )
