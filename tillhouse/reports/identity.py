"""Identity resolution for customer accounts, using shared emails and fuzzy name matching."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.entities import CUSTOMERS
from tillhouse.functions.money import or_zero
from tillhouse.functions.parsing import trim_upper
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import salted_join
from tillhouse.operators.latest import get_latest_rows
from tillhouse.runtime import materialize

# Strings over this many bytes are shuffled as SHA-256 hex digests, which exceed the limit and so cannot collide with plain keys.
_MAX_PLAIN_KEY_LENGTH = 48
# Block size, in characters, used to build the deletion index.
_BLOCK = 64


def resolve_identity_groups(customers: DataFrame) -> DataFrame:
    """Group accounts that are linked, directly or transitively, by a current or historical email.

    Each account is linked to the lowest ID sharing its email, so n accounts yield O(n) edges, not O(n^2).
    """
    accounts = customers.where(F.col("customer_id").isNotNull())
    emails = accounts.where(F.col("email").contains("@")).select(
        "customer_id", F.lower(F.trim("email")).alias("email")
    )
    shared_emails = (
        emails.groupBy("email")
        .agg(
            F.min("customer_id").alias("least"), F.max("customer_id").alias("greatest")
        )
        .where(F.col("least") < F.col("greatest"))
    )
    edges = salted_join(emails, shared_emails, "email", "inner")
    components = connected_components(
        edges.where(F.col("customer_id") != F.col("least")).selectExpr(
            "customer_id AS a", "least AS b"
        )
    )

    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    group_members = salted_join(components, groups, "component", "inner")
    return (
        accounts.select("customer_id")
        .distinct()
        .join(
            group_members.withColumnRenamed("node", "customer_id"),
            "customer_id",
            "left",
        )
        .select(
            "customer_id",
            F.coalesce("group_id", "customer_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def find_near_duplicates(customers: DataFrame) -> DataFrame:
    """Find accounts in the same country whose latest names are within edit distance 1, ignoring case.

    Matches are counted without enumerating pairs. Identical names are deduplicated first, then
    ``_count_edit_neighbours`` sums the account counts of the names one edit away from each.
    """
    accounts = materialize(
        get_latest_rows(customers, CUSTOMERS)
        .select(
            "customer_id",
            trim_upper("country").alias("country"),
            trim_upper("name").alias("name"),
        )
        .where((F.col("country") != "") & (F.col("name") != ""))
        .withColumn(
            "name_key",
            F.concat_ws(":", F.length("country"), "country", _key(F.col("name"))),
        )
    )
    name_window = Window.partitionBy("name_key").orderBy("customer_id")
    first_two_accounts = accounts.withColumn(
        "place", F.row_number().over(name_window)
    ).where(F.col("place") <= 2)
    second_id = F.max(F.when(F.col("place") == 2, F.col("customer_id")))
    distinct_names = materialize(
        first_two_accounts.groupBy("name_key", "country", "name")
        .agg(F.min("customer_id").alias("name_id"), second_id.alias("second_id"))
        .join(
            accounts.groupBy("name_key").agg(F.count("*").alias("accounts")), "name_key"
        )
    )
    matched_names = (
        distinct_names.join(_count_edit_neighbours(distinct_names), "name_id", "left")
        .withColumn("match_count", F.col("accounts") - 1 + or_zero("near_accounts"))
        .where(F.col("match_count") > 0)
        .drop("country", "name")
    )
    exact_match_id = F.when(
        F.col("customer_id") == F.col("name_id"), F.col("second_id")
    ).otherwise(F.col("name_id"))
    return salted_join(accounts, matched_names, "name_key", "inner").select(
        "customer_id",
        "match_count",
        (F.col("accounts") - 1).alias("same_name_count"),
        F.least(exact_match_id, "near_id").alias("first_match_id"),
    )


def _count_edit_neighbours(names: DataFrame) -> DataFrame:
    """For each name, return the total account count and minimum ID of all names at edit distance 1.

    Names with the same index key and deletion position (``gap``) differ by one substitution. A name
    at position 0 is one deletion away from the others under its key. The alphabet size bounds how
    many names can share a key and position.
    """
    deletion_index = _build_deletion_index(names)
    deletion_pos = F.col("gap")
    key_window = Window.partitionBy("country", "head", "middle", "tail")
    position_window = Window.partitionBy(
        "country", "head", "middle", "tail", "gap"
    ).orderBy("name_id")
    full_position_window = position_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    min_id = F.min("name_id").over(full_position_window)
    min_other_id = F.when(
        F.col("name_id") == min_id, F.lead("name_id").over(position_window)
    ).otherwise(min_id)
    is_original = deletion_pos == 0
    is_deletion = F.col("starts_run")

    def aggregate_indel_neighbours(
        agg_func: Callable[[Column], Column], value_col: str
    ) -> Column:
        deletion_agg, original_agg = (
            agg_func(F.when(condition, F.col(value_col))).over(key_window)
            for condition in (is_deletion, is_original)
        )
        return F.when(is_original, deletion_agg).when(is_deletion, original_agg)

    neighbour_exprs = {
        "filed_together": F.count("*").over(key_window),
        "resized_accounts": aggregate_indel_neighbours(F.sum, "accounts"),
        "resized_id": aggregate_indel_neighbours(F.min, "name_id"),
    }
    candidates = deletion_index.withColumns(neighbour_exprs).where(
        F.col("filed_together") > 1
    )
    neighbour_stats = candidates.select(
        "name_id",
        (
            F.sum("accounts").over(full_position_window)
            - F.col("accounts")
            + or_zero("resized_accounts")
        ).alias("accounts"),
        F.least(min_other_id, "resized_id").alias("id"),
    )
    return (
        neighbour_stats.where(F.col("accounts") > 0)
        .groupBy("name_id")
        .agg(F.sum("accounts").alias("near_accounts"), F.min("id").alias("near_id"))
    )


def _build_deletion_index(names: DataFrame) -> DataFrame:
    """Index each name under its original text (``gap`` 0) and each single-character deletion variant.

    Names are processed in blocks, with long prefixes and suffixes replaced by digests, to avoid
    copying a long name once per character. Most names fit in a single block.
    """
    name = F.col("name")
    block_start = F.col("start")
    deletion_pos = F.col("gap")

    def slice_name(start_pos: Column, length: Column | int) -> Column:
        return name.substr(start_pos, F.lit(length))

    blocks = names.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.length(name), F.lit(_BLOCK)))
    ).select(
        "country",
        "name_id",
        "accounts",
        _key(slice_name(F.lit(1), block_start)).alias("head"),
        F.when(block_start > 0, slice_name(block_start, 1)).alias("before"),
        # Include one extra character, which shifts into the block after a deletion.
        slice_name(block_start + 1, _BLOCK + 1).alias("block"),
        _key(slice_name(block_start + _BLOCK + 1, F.length(name))).alias("whole_tail"),
        _key(slice_name(block_start + _BLOCK + 2, F.length(name))).alias("short_tail"),
    )
    block = F.col("block")
    # Deleting any character in a run such as "LL" yields the same variant, so count only the first.
    previous_char = F.when(deletion_pos == 1, F.col("before")).otherwise(
        block.substr(deletion_pos - 1, F.lit(1))
    )
    return blocks.withColumn(
        "gap", F.explode(F.sequence(F.lit(0), F.least(F.length(block), F.lit(_BLOCK))))
    ).select(
        "country",
        "head",
        F.when(deletion_pos == 0, block.substr(1, _BLOCK))
        .otherwise(F.overlay(block, F.lit(""), deletion_pos, 1))
        .alias("middle"),
        F.when(deletion_pos == 0, F.col("whole_tail"))
        .otherwise(F.col("short_tail"))
        .alias("tail"),
        "gap",
        (
            (deletion_pos > 0)
            & ~block.substr(deletion_pos, F.lit(1)).eqNullSafe(previous_char)
        ).alias("starts_run"),
        "name_id",
        "accounts",
    )


def _key(text: Column) -> Column:
    return F.when(F.octet_length(text) <= _MAX_PLAIN_KEY_LENGTH, text).otherwise(
        F.sha2(text, 256)
    )
