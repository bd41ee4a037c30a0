"""Helpers for small arrays, such as a customer's order dates or the products in a basket."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_median(values: Column) -> Column:
    """Return the exact median of a non-empty array, averaging the two middle values if its size is even."""
    sorted_values = F.sort_array(values)
    size = F.size(values)
    lower, upper = (
        F.get(sorted_values, F.shiftright(position, 1)) for position in (size - 1, size)
    )
    return (lower + upper) / 2


def adjacent_pairs(values: Column) -> Column:
    """Return each pair of adjacent elements as a struct with ``earlier`` and ``later`` fields."""
    num_pairs = F.greatest(F.size(values) - 1, F.lit(0))
    return F.zip_with(
        F.slice(values, 1, num_pairs),
        F.slice(values, 2, num_pairs),
        lambda earlier, later: F.struct(earlier.alias("earlier"), later.alias("later")),
    )


def elements_after(values: Column | str, index: Column) -> Column:
    """Return the elements after the 0-based ``index``."""
    return F.slice(values, index + 2, F.size(values))
