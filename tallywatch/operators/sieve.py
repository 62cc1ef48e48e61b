"""Bloom filter that keeps rows with no matching join key out of a join's shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tallywatch.functions.sql import to_columns
from tallywatch.operators.frames import union_by_name
from tallywatch.periods import DaySet

# Maximum filter size in 64-bit words. With ten million keys, the false positive rate is about 5%.
SIEVE_WORDS = 1 << 20

# A filter for two tables is built only if the build-side rows are at most this fraction of their combined rows.
MAX_SELECTIVITY = 0.25


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter stored as a broadcast table whose size is bounded regardless of the number of keys.

    Rows with equal keys always get the same result, and key comparison is null-safe. If ``words`` is
    ``None``, every row passes the filter.
    """

    key: Sequence[str] = ()
    words: DataFrame | None = None

    @classmethod
    def of(cls, rows: DataFrame, key: Sequence[str]) -> "Sieve":
        """Build a Bloom filter from the keys in ``rows``."""
        word_index, bitmask = _bloom_position_exprs(key)
        return cls(
            key,
            rows.groupBy(*to_columns(f"{word_index} AS sieve_word")).agg(
                *to_columns(f"bit_or({bitmask}) AS sieve_bits")
            ),
        )

    @classmethod
    def of_shared(
        cls, left: DataFrame, right: DataFrame, key: Sequence[str], day: str
    ) -> "Sieve":
        """Build a Bloom filter containing every key that appears in both tables on the same ``day``.

        Each day's keys come from its smaller side. Returns a pass-through filter if those rows exceed
        ``MAX_SELECTIVITY`` of the total.
        """
        tagged_rows = union_by_name(
            df.selectExpr(f"{day} AS day", f"{side} AS side")
            for side, df in enumerate((left, right))
        )
        daily_counts = (
            tagged_rows.groupBy("day")
            .agg(*to_columns("count_if(side = 0)", "count_if(side = 1)"))
            .collect()
        )
        if sum(min(counts) for _, *counts in daily_counts) > MAX_SELECTIVITY * sum(
            sum(counts) for _, *counts in daily_counts
        ):
            return cls()
        left_days = DaySet(
            date
            for date, left_count, right_count in daily_counts
            if 0 < left_count <= right_count
        )
        right_days = DaySet(
            date
            for date, left_count, right_count in daily_counts
            if 0 < right_count < left_count
        )
        return cls.of(
            union_by_name(
                [
                    left.filter(left_days.has_date(day)),
                    right.filter(right_days.has_date(day)),
                ]
            ),
            key,
        )

    def hits(self, rows: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, plus any false positives."""
        return rows if self.words is None else self._joined(rows, "left_semi")

    def misses(self, rows: DataFrame) -> DataFrame:
        """Return the complement of ``hits``: rows whose key is definitely not in the filter."""
        return rows.limit(0) if self.words is None else self._joined(rows, "left_anti")

    def _joined(self, rows: DataFrame, how: str) -> DataFrame:
        word_index, bitmask = _bloom_position_exprs(self.key)
        return rows.join(
            broadcast(self.words),
            expr(f"{word_index} = sieve_word AND ({bitmask} & ~sieve_bits) = 0"),
            how,
        )


def _bloom_position_exprs(key: Sequence[str]) -> tuple[str, str]:
    """Return SQL expressions for a key's word index and the mask of its three bits in that word.

    The index and each bit position come from different parts of the key's hash.
    """
    key_hash = f"xxhash64({', '.join(f'`{name}`' for name in key)})"
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    return f"pmod({key_hash}, {SIEVE_WORDS})", f"({' | '.join(bit_exprs)})"
