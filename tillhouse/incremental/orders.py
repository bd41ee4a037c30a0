"""Upsert orders field by field, storing one row per order so that a null never overwrites a known value.

To make merges order-independent, each stored row keeps the raw values its fields came from. ``complete`` is
the order's latest raw row in which every field is valid. ``{field}_patch`` is the latest incomplete row
in which that field is valid; for most orders all patch columns are null.
"""

from functools import partial, reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import ORDERS
from tillhouse.functions.dates import month_label
from tillhouse.functions.parsing import parse_sql
from tillhouse.operators.latest import recency_key
from tillhouse.operators.merge import MergeSpec
from tillhouse.sources.warehouse import Table

_PATCH_COLUMNS = {name: f"{name}_patch" for name in ORDERS.attributes}
_PROVENANCE_COLUMNS = ("complete", *_PATCH_COLUMNS.values())


def upsert_orders(table: Table, drops: DataFrame) -> None:
    """Upsert raw order rows. Each field takes its latest valid value, regardless of batching or arrival order.

    The table is partitioned by the month in which an order was first loaded. Updates to an order arrive
    within weeks, so compaction only rewrites the last few months.
    """
    values = ORDERS.values(drops)
    recency = recency_key(ORDERS)
    is_valid = {name: values[name].isNotNull() for name in _PATCH_COLUMNS}
    is_complete = reduce(and_, is_valid.values())
    changes = drops.where(F.col("order_id").isNotNull()).select(
        "order_id",
        F.col("load_date").alias("first_load_date"),
        F.col("load_date").alias("last_load_date"),
        F.when(is_complete, recency).alias("complete"),
        *(
            F.when(~is_complete & is_valid[name], recency).alias(patch)
            for name, patch in _PATCH_COLUMNS.items()
        ),
    )
    _MERGE.apply(table, changes)


def current_orders(table: Table) -> DataFrame:
    return table.read()


def _field_sql(name: str, data_type: str) -> str:
    raw_sql = f"greatest(complete, {_PATCH_COLUMNS[name]}).{name}"
    return f"{raw_sql if data_type == 'string' else parse_sql(f'string({raw_sql})', data_type)} AS {name}"


_COMBINE_SQL = f"""
    SELECT order_id, {", ".join(_field_sql(name, ORDERS.types[name]) for name in _PATCH_COLUMNS)}, * EXCEPT (order_id)
    FROM (
        SELECT
            order_id, min(first_load_date) AS first_load_date, max(last_load_date) AS last_load_date,
            {", ".join(f"max({column}) AS {column}" for column in _PROVENANCE_COLUMNS)}
        FROM sent GROUP BY order_id
    )
"""
_OUTPUT_SQL = f"SELECT * EXCEPT ({', '.join(_PROVENANCE_COLUMNS)}) FROM merged"
_MERGE = MergeSpec(
    "order_id",
    partial(month_label, "first_load_date"),
    _COMBINE_SQL,
    _OUTPUT_SQL,
    key_gives_partition=False,
)
