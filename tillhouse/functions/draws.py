"""Reproducible random values for synthetic data."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DeterministicRandom:
    """Generate pseudorandom values that depend only on a seed, a tag and the row number.

    Unlike ``rand(seed)``, the results are unaffected by partitioning and task retries.
    """

    seed: str
    row_number: Column

    def integer(self, tag: str, low: int, high: int) -> Column:
        """Return a uniformly distributed integer from ``low`` to ``high``, inclusive."""
        return (
            F.pmod(F.xxhash64(self._label(tag), self.row_number), F.lit(high - low + 1))
            + low
        )

    def choice(self, tag: str, options: Sequence[str]) -> Column:
        return F.get(
            F.lit(list(options)), self.integer(tag, 0, len(options) - 1).cast("int")
        )

    def day_this_year(self, tag: str, today: date) -> Column:
        """Return a random date from the start of the year to ``today``, inclusive."""
        days_back = self.integer(tag, 0, today.timetuple().tm_yday - 1)
        return F.date_sub(F.lit(today), days_back.cast("int"))

    def uuid(self, tag: str) -> Column:
        """Return a string formatted as a version 4 UUID."""
        digest = F.md5(F.concat_ws(":", self._label(tag), self.row_number))
        return F.regexp_replace(
            digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-8$4-$5"
        )

    def _label(self, tag: str) -> Column:
        return F.lit(f"{self.seed}:{tag}")
