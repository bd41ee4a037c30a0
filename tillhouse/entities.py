"""Schemas and type conversions for the three daily source tables: customers, orders and sales."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import MONEY_TYPE, parse

LINEAGE_COLUMNS = ("load_date", "source_file")

# Order statuses, in lifecycle order.
STATUSES = ("PLACED", "SHIPPED", "DELIVERED", "CANCELLED")

# Valid ranges for quantity and unit price (inclusive).
QUANTITY_RANGE = (1, 5)
PRICE_RANGE = (100, 2000)


@dataclass(frozen=True, eq=False)
class Entity:
    """A source table's name and column types, in file order. The first column is the business key."""

    name: str
    types: dict[str, str]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def attributes(self) -> list[str]:
        return self.columns[1:]

    @property
    def raw_schema(self) -> str:
        """DDL schema of the table in an export. All source columns except ``customer_id`` are raw strings."""
        fields = (
            f"{name} {'bigint' if name == 'customer_id' else 'string'}"
            for name in self.types
        )
        return f"{', '.join(fields)}, load_date date, source_file string"

    def values(self, df: DataFrame) -> dict[str, Column]:
        """Return a typed expression for each schema column. Unparseable values and missing columns become null."""
        conversions = self._conversions(df)
        return {
            name: conversions[name] if name in conversions else F.col(name)
            for name in self.types
        }

    def typed(self, df: DataFrame) -> DataFrame:
        """Cast schema columns to their declared types. Other columns pass through unchanged."""
        conversions = self._conversions(df)
        return df.withColumns(conversions) if conversions else df

    def _conversions(self, df: DataFrame) -> dict[str, Column]:
        source_types = {name.lower(): data_type for name, data_type in df.dtypes}

        def cast_column(name: str, data_type: str) -> Column:
            if source_types.get(name) == "string":
                return parse(name, data_type)
            return (F.col(name) if name in source_types else F.lit(None)).cast(
                data_type
            )

        return {
            name: cast_column(name, data_type)
            for name, data_type in self.types.items()
            if source_types.get(name) != data_type
        }


CUSTOMERS = Entity(
    "customers",
    {
        "customer_id": "bigint",
        "name": "string",
        "email": "string",
        "country": "string",
        "signup_date": "date",
    },
)
ORDERS = Entity(
    "orders",
    {
        "order_id": "string",
        "customer_id": "bigint",
        "order_date": "date",
        "product": "string",
        "quantity": "int",
        "price": MONEY_TYPE,
        "order_status": "string",
    },
)
SALES = Entity(
    "sales",
    {
        "sale_id": "string",
        "order_id": "string",
        "sale_date": "date",
        "total_amount": MONEY_TYPE,
        "discount": MONEY_TYPE,
        "tax": MONEY_TYPE,
        "final_amount": MONEY_TYPE,
    },
)
ENTITIES = (CUSTOMERS, ORDERS, SALES)
TABLE_NAMES = tuple(entity.name for entity in ENTITIES)


@dataclass(frozen=True)
class RawTables:
    """Raw customers, orders and sales, before cleaning and deduplication."""

    customers: DataFrame
    orders: DataFrame
    sales: DataFrame

    def __iter__(self) -> Iterator[tuple[Entity, DataFrame]]:
        return zip(ENTITIES, (self.customers, self.orders, self.sales))

    def where(self, condition: Column) -> "RawTables":
        return RawTables(*(df.where(condition) for _, df in self))
