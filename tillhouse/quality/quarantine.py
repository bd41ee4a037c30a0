"""Validate raw rows for the silver layer and quarantine invalid rows with their failure reasons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import (
    ENTITIES,
    PRICE_RANGE,
    QUANTITY_RANGE,
    STATUSES,
    Entity,
    RawTables,
)
from tillhouse.operators.joins import column_named
from tillhouse.runtime import parallel_map, union_by_name
from tillhouse.sources.warehouse import Version, Warehouse

_KEY_COLUMNS = {entity.key for entity in ENTITIES}
_VALIDATION_RULES = {
    "quantity": lambda value: value.between(*QUANTITY_RANGE),
    "price": lambda value: value.between(*PRICE_RANGE),
    "order_status": lambda value: value.isin(*STATUSES),
}


class RowCountMismatch(RuntimeError):
    """Raised when the accepted and quarantined row counts do not sum to the input row count."""


def validate(raw: RawTables, warehouse: Warehouse) -> None:
    """Write valid, typed rows to ``silver.accepted_{table}`` and invalid rows to ``silver.quarantine``.

    A quarantined row is preserved in ``raw_row``, with one entry in ``faults`` per invalid cell.
    Each table is read once and split on write. Nothing is published unless the staged row count
    matches the input row count.
    """
    spark = warehouse.spark

    def stage_and_split(table: tuple[Entity, DataFrame]) -> tuple[Version, DataFrame]:
        entity, rows = table
        status = F.when(F.col("rejection").isNull(), "accepted").otherwise("faulty")
        staged = warehouse.table("silver", f"accepted_{entity.name}").stage(
            _judged(rows, entity), status
        )
        return staged.only("accepted").without("rejection"), staged.only("faulty").read(
            spark
        ).select("rejection.*")

    accepted_versions, rejected_dfs = zip(*parallel_map(spark, stage_and_split, raw))
    versions = {
        f"accepted_{entity.name}": version
        for entity, version in zip(ENTITIES, accepted_versions)
    }
    versions["quarantine"] = warehouse.table("silver", "quarantine").stage(
        union_by_name(rejected_dfs)
    )

    input_count = union_by_name(rows.select() for _, rows in raw).count()
    staged_count = union_by_name(
        version.read(spark).select() for version in versions.values()
    ).count()
    if staged_count != input_count:
        raise RowCountMismatch(
            f"{input_count} rows came in, but {staged_count} were accepted or quarantined"
        )
    for name, version in versions.items():
        warehouse.table("silver", name).publish(version)


def get_invalid_cells(warehouse: Warehouse) -> DataFrame:
    """Return one row per validation failure in the quarantine table."""
    return warehouse.read("silver", "quarantine").select(
        "table_name", "row_key", "source_file", F.inline("faults")
    )


def _judged(rows: DataFrame, entity: Entity) -> DataFrame:
    """Cast rows to the entity's schema and add a ``rejection`` struct, which is null for valid rows."""
    column_names = [
        *entity.columns,
        *(name for name in rows.columns if name not in entity.columns),
    ]
    raw_cols = (
        column_named(name) if name in rows.columns else F.lit(None)
        for name in column_names
    )
    raw_struct = F.struct(
        *(
            raw_col.cast("string").alias(name)
            for name, raw_col in zip(column_names, raw_cols)
        )
    )
    raw_row = F.col("sent")

    reasons = {
        name: reason
        for name in entity.columns
        if (reason := _failure_reason(entity, name, raw_row[name])) is not None
    }
    cell_results = (
        F.struct(
            F.lit(name).alias("column_name"),
            reason.alias("reason"),
            raw_row[name].alias("raw_value"),
        )
        for name, reason in reasons.items()
    )
    rejection = F.struct(
        F.lit(entity.name).alias("table_name"),
        raw_row[entity.key].alias("row_key"),
        raw_row["source_file"].alias("source_file"),
        F.map_from_arrays(
            F.lit(column_names), F.array(*(raw_row[name] for name in column_names))
        ).alias("raw_row"),
        F.filter(
            F.array(*cell_results), lambda result: result.reason.isNotNull()
        ).alias("faults"),
    )
    typed_rows = entity.typed(rows.withColumn("sent", raw_struct))
    return typed_rows.withColumn(
        "rejection", F.when(F.coalesce(*reasons.values()).isNotNull(), rejection)
    ).drop("sent")


def _failure_reason(entity: Entity, name: str, text: Column) -> Column | None:
    """Build an expression for a cell's failure reason (null if valid). Return None if the column has no checks."""
    value, failure_conditions = F.col(name), {}
    if name in _KEY_COLUMNS:
        failure_conditions["missing_key"] = text.isNull()
    if entity.types[name] != "string":
        failure_conditions["unreadable"] = text.isNotNull() & value.isNull()
    if name in _VALIDATION_RULES:
        failure_conditions["out_of_range"] = ~_VALIDATION_RULES[name](value)
    return (
        F.coalesce(
            *(
                F.when(condition, reason)
                for reason, condition in failure_conditions.items()
            )
        )
        if failure_conditions
        else None
    )
