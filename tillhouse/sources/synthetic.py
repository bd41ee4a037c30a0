"""Generate synthetic customers, orders and sales at any scale, for trial runs and load tests.

Every value is derived from the seed, date and row number, so the same arguments produce the
same rows on any cluster.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import ORDERS, PRICE_RANGE, QUANTITY_RANGE, STATUSES, RawTables
from tillhouse.functions.draws import DeterministicRandom
from tillhouse.functions.money import MAX_DISCOUNT_RATE, sale_amounts
from tillhouse.functions.parsing import MONEY_TYPE
from tillhouse.operators.joins import MAX_BROADCAST_ROWS
from tillhouse.operators.ranking import with_rank
from tillhouse.runtime import materialize, create_literal_df
from tillhouse.sources.export import PRODUCT_LIST_SCHEMA

# Default product names and customer ID range.
PRODUCTS = ("Laptop", "Phone", "Tablet", "Monitor", "Headphones")
ACCOUNT_NUMBERS = (1000, 9999)

# Sample values for synthetic customers.
_GIVEN_NAMES = "Ada Bruno Chidi Dana Emeka Farah Goran Hana Ines Jun Kofi Lena Mateo Noor Oskar Priya".split()
_FAMILY_NAMES = "Abara Berg Costa Dubois Endo Farouk Greco Haas Ito Jovic Khan Lund Moreno Novak Osei".split()
_COUNTRIES = (
    "Brazil",
    "Canada",
    "Ghana",
    "India",
    "Japan",
    "Korea, Republic of",
    "Norway",
    "Spain",
)


@dataclass(frozen=True, eq=False)
class Generator:
    """Generates rows dated from January 1 up to ``today``.

    Customer IDs are sampled from ``account_numbers``, so duplicates can occur and cause join
    fan-out. Set it to None for unique IDs, which large runs require.
    """

    today: date
    seed: int = 42
    account_numbers: tuple[int, int] | None = ACCOUNT_NUMBERS
    product_list: DataFrame | None = None

    def selling(self, product_list: DataFrame | None) -> "Generator":
        """Return a copy that uses a product list of any size, falling back to ``PRODUCTS`` if None or empty."""
        return replace(self, product_list=product_list)

    def customers(self, spark: SparkSession, count: int) -> DataFrame:
        return _generate_row_numbers(spark, count).select(
            *_alias_columns(self._customer(F.col("row_number")))
        )

    def stand_ins(self, customers: DataFrame) -> DataFrame:
        """Generate a synthetic customer for each real one, keeping ID and country to preserve joins and skew."""
        synthetic_cols = self._customer(F.coalesce(F.col("customer_id"), F.lit(-1)))
        return customers.select(
            *_alias_columns(
                synthetic_cols
                | {name: F.col(name) for name in ("customer_id", "country")}
            )
        )

    def orders(self, customers: DataFrame, count: int) -> DataFrame:
        """Generate ``count`` orders, sampling customer rows with replacement."""
        row_number = F.col("row_number")
        sampled_df = _generate_child_rows(
            customers.select("customer_id"),
            count,
            lambda customer_count: self._buyer(row_number, customer_count),
        )
        return self._placed(sampled_df, F.col("customer_id"))

    def sales(self, orders: DataFrame, count: int) -> DataFrame:
        """Generate ``count`` sales round-robin over the typed orders, so an order may have zero or several sales."""
        row_number = F.col("row_number")
        order_details_df = orders.select("order_id", "order_date", "quantity", "price")
        assigned_df = _generate_child_rows(
            order_details_df, count, lambda order_count: row_number % order_count
        )
        return assigned_df.select(
            *_alias_columns(
                self._sale(row_number, {name: F.col(name) for name in ORDERS.columns})
            )
        )

    def drop(
        self,
        spark: SparkSession,
        customers: int = 1000,
        orders: int = 5000,
        sales: int = 5000,
    ) -> RawTables:
        """Generate three tables with consistent keys. Parent values are recomputed; only a product list is joined."""
        if (orders and not customers) or (sales and not orders):
            raise ValueError("orders need customers, and sales need orders")

        def get_customer_id(row_number: Column) -> Column:
            return self._customer(self._buyer(row_number, max(customers, 1)))[
                "customer_id"
            ]

        row_number = F.col("row_number")
        order_index = row_number % max(orders, 1)
        return RawTables(
            self.customers(spark, customers),
            self._placed(
                _generate_row_numbers(spark, orders), get_customer_id(row_number)
            ),
            _generate_row_numbers(spark, sales).select(
                *_alias_columns(
                    self._sale(
                        row_number,
                        self._order(order_index, get_customer_id(order_index)),
                    )
                )
            ),
        )

    def twin(self, raw: RawTables) -> RawTables:
        """Generate synthetic tables with the same row counts as ``raw``, excluding customers with a null ID."""
        customers = self.stand_ins(
            raw.customers.where(F.col("customer_id").isNotNull())
        )
        orders = materialize(self.orders(customers, raw.orders.count()))
        return RawTables(customers, orders, self.sales(orders, raw.sales.count()))

    def _placed(self, df: DataFrame, customer_id: Column) -> DataFrame:
        """Generate an order for each numbered row, joining to the product list, if any, on a random index."""
        row_number = F.col("row_number")
        order = self._order(row_number, customer_id)
        if self.product_list is not None and (
            product_count := self.product_list.count()
        ):
            product_index = self._draws("orders", row_number).integer(
                "product", 0, product_count - 1
            )
            df = _join_by_index(
                df,
                product_index,
                self.product_list.select("product_id", "product"),
                product_count,
            )
            order["product"] = F.col("product")
        return df.select(*_alias_columns(order))

    def _draws(self, table: str, row_number: Column) -> DeterministicRandom:
        # Include the date in the seed so that each day's drop gets different IDs.
        return DeterministicRandom(f"{self.seed}:{self.today}:{table}", row_number)

    def _customer(self, row_number: Column) -> dict[str, Column]:
        rng = self._draws("customers", row_number)
        unique_id = row_number + ACCOUNT_NUMBERS[0]
        email_local_part = F.concat(
            F.lower(rng.choice("mailbox", _GIVEN_NAMES)),
            rng.integer("suffix", 1, 10**9),
        )
        return {
            "customer_id": (
                rng.integer("id", *self.account_numbers)
                if self.account_numbers
                else unique_id
            ),
            "name": F.concat_ws(
                " ",
                rng.choice("given", _GIVEN_NAMES),
                rng.choice("family", _FAMILY_NAMES),
            ),
            "email": F.concat(email_local_part, F.lit("@example.com")),
            "country": rng.choice("country", _COUNTRIES),
            "signup_date": rng.day_this_year("signup", self.today),
        }

    def _buyer(self, row_number: Column, customer_count: int) -> Column:
        return self._draws("orders", row_number).integer("buyer", 0, customer_count - 1)

    def _order(self, row_number: Column, customer_id: Column) -> dict[str, Column]:
        rng = self._draws("orders", row_number)
        cents = rng.integer("price", *(100 * bound for bound in PRICE_RANGE))
        return {
            "order_id": rng.uuid("id"),
            "customer_id": customer_id,
            "order_date": rng.day_this_year("date", self.today),
            "product": rng.choice("product", PRODUCTS),
            "quantity": rng.integer("quantity", *QUANTITY_RANGE).cast("int"),
            "price": (cents.cast(MONEY_TYPE) / 100).cast(MONEY_TYPE),
            "order_status": rng.choice("status", STATUSES),
        }

    def _sale(self, row_number: Column, order: dict[str, Column]) -> dict[str, Column]:
        rng = self._draws("sales", row_number)
        basis_points = rng.integer("discount", 0, int(MAX_DISCOUNT_RATE * 10_000))
        amounts = sale_amounts(
            order["quantity"] * order["price"], basis_points.cast(MONEY_TYPE) / 10_000
        )
        return {
            "sale_id": rng.uuid("id"),
            "order_id": order["order_id"],
            "sale_date": order["order_date"],
        } | amounts


def default_products(spark: SparkSession) -> DataFrame:
    """Return the product list for synthetic data. Each product is its own category, and IDs start at 1."""
    return create_literal_df(
        spark,
        [(product_id, name, name) for product_id, name in enumerate(PRODUCTS, 1)],
        PRODUCT_LIST_SCHEMA,
    )


def _generate_row_numbers(spark: SparkSession, count: int) -> DataFrame:
    if count < 0:
        raise ValueError("a row count cannot be negative")
    return spark.range(count).toDF("row_number")


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _generate_child_rows(
    parent_df: DataFrame, count: int, get_parent_index: Callable[[int], Column]
) -> DataFrame:
    """Generate ``count`` numbered rows, each joined to the parent at ``get_parent_index(parent_count)``."""
    child_df = _generate_row_numbers(parent_df.sparkSession, count)
    parent_count = parent_df.count()
    if count and not parent_count:
        raise ValueError("there are no rows to draw from")
    return _join_by_index(
        child_df, get_parent_index(max(parent_count, 1)), parent_df, parent_count
    )


def _join_by_index(
    df: DataFrame, index: Column, lookup_df: DataFrame, lookup_count: int
) -> DataFrame:
    """Join each row to the ``lookup_df`` row at the zero-based ``index``, ordered by all lookup columns.

    Indices are uniformly distributed, so only a small lookup table could cause hot keys, and those are broadcast.
    """
    # Duplicate rows are interchangeable. The tiebreaker only spreads them across range partitions.
    sort_order = [*map(F.asc, lookup_df.columns), F.asc("_origin")]
    ranked_df = with_rank(
        lookup_df.withColumn("_origin", F.spark_partition_id()), "_rank", sort_order
    ).drop("_origin")
    ranked_df = (
        F.broadcast(ranked_df) if lookup_count <= MAX_BROADCAST_ROWS else ranked_df
    )
    return df.withColumn("_rank", index + 1).join(ranked_df, "_rank").drop("_rank")
