"""Deterministic pseudorandom numbers derived from a row's key.

``rand`` depends on partitioning and row order, so a retried task could produce different values.
Hashing the key gives the same value on every run and on every cluster.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from tallywatch.functions.sql import literal

_DOUBLE_BITS = 53


@dataclass(frozen=True)
class RandomDraws:
    """Per-row pseudorandom number generator. Different labels give independent draws."""

    key: Sequence[str]
    seed: int

    def uniform(self, label: str, low: float = 0.0, high: float = 1.0) -> str:
        """Return a uniformly distributed value in ``[low, high)``."""
        hash_expr = (
            f"xxhash64({literal(self.seed)}, {literal(label)}, {', '.join(self.key)})"
        )
        scale = (high - low) / 2.0**_DOUBLE_BITS
        return f"(shiftrightunsigned({hash_expr}, {64 - _DOUBLE_BITS}) * {literal(scale)} + {literal(low)})"
