"""Multi-day aggregation that co-locates the rows of each business or client.

Daily groups are small, so partial aggregation saves little, and a shuffle by day and entity scatters an entity's days
across all tasks and files. The id then dominates each row, and compresses worse as the task count grows. Sorting and
partitioning by entity alone keeps equal ids adjacent, so they compress to almost nothing in a shuffle or in a file.

The more entities a table has, the fewer rows each has per input split, and the shorter the runs of equal ids.
UUIDs are therefore packed into 16 bytes for the shuffle.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    monotonically_increasing_id,
    xxhash64,
)

from tallywatch.functions.text import pack_id, unpack_id
from tallywatch.operators.frames import MAX_HOT_KEYS, union_by_name

# An entity with more rows than this is a hot key and is never shuffled into a single task.
MAX_ENTITY_ROWS = 200_000

# Sorted rows compress so well that byte size is a poor estimate of memory use, so tasks are sized by row count.
ROWS_PER_TASK = 500_000

# Rows are first counted in this many hash buckets of entities, which bounds each input split's shuffle output.
SIZE_BUCKETS = 4096

type Totals = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class EntitySizes:
    """The hashes of a table's hot keys (``large``) and the total row count of all other entities."""

    entity: str
    large: Sequence[int]
    other_rows: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        entity: str,
        max_rows: int,
        bucket_counts: Mapping[int, int] | None = None,
    ) -> "EntitySizes":
        """Count the rows and find up to ``MAX_HOT_KEYS`` hot keys, largest first.

        Only a bucket with over ``max_rows`` rows can hold a hot key, so only those buckets are counted per entity.
        ``bucket_counts`` gives the row count of each bucket, if already known.
        """
        hashes = rows.select(xxhash64(entity).alias("entity"))
        bucket_expr = _bucket_expr("entity")
        hot_key_counts = {}
        if bucket_counts is None:
            bucket_counts = dict(hashes.groupBy(expr(bucket_expr)).count().collect())
        if oversized_buckets := [
            str(bucket) for bucket, size in bucket_counts.items() if size > max_rows
        ]:
            sizes = (
                hashes.filter(f"{bucket_expr} IN ({', '.join(oversized_buckets)})")
                .groupBy("entity")
                .count()
            )
            hot_key_counts = dict(
                sizes.filter(f"count > {max_rows:d}")
                .orderBy(desc("count"))
                .limit(MAX_HOT_KEYS)
                .collect()
            )
        return cls(
            entity,
            list(hot_key_counts),
            sum(bucket_counts.values()) - sum(hot_key_counts.values()),
        )

    @classmethod
    def of_parts(
        cls, rows: DataFrame, entity: str, max_rows: int, parts: Sequence[str]
    ) -> list["EntitySizes"]:
        """Compute entity sizes for each filter predicate in ``parts``. One scan counts the buckets for all of them."""
        by_bucket = rows.groupBy(expr(_bucket_expr(f"xxhash64({entity})")))
        counts = by_bucket.agg(
            *(count_if(expr(predicate)) for predicate in parts)
        ).collect()
        return [
            cls.of(
                rows.filter(predicate),
                entity,
                max_rows,
                {bucket: sizes[index] for bucket, *sizes in counts},
            )
            for index, predicate in enumerate(parts)
        ]

    def clustered(self, rows: DataFrame, order: Sequence[str]) -> DataFrame:
        """Repartition by entity, so that any grouping or window that includes it needs no further shuffle."""
        num_partitions = max(
            math.ceil(self.other_rows / ROWS_PER_TASK),
            rows.sparkSession.sparkContext.defaultParallelism,
        )
        packed_rows, unpacked_id = _pack_entity_id(rows, self.entity)
        # Spark removes a sort before an aggregation unless something depends on row order. This filter is always true.
        sorted_rows = packed_rows.sortWithinPartitions(self.entity, *order).filter(
            monotonically_increasing_id() >= 0
        )
        return sorted_rows.repartition(num_partitions, unpacked_id).withColumn(
            self.entity, unpacked_id
        )

    def apart(
        self, rows: DataFrame, aggregate_others: Totals, aggregate_hot_keys: Totals
    ) -> DataFrame:
        """Aggregate hot keys and all other entities separately, then union the results."""
        if not self.large:
            return aggregate_others(rows)
        is_hot_key = expr(
            f"xxhash64({self.entity}) IN ({', '.join(f'{key_hash}L' for key_hash in self.large)})"
        )
        return union_by_name(
            [
                aggregate_others(rows.filter(~is_hot_key)),
                aggregate_hot_keys(rows.filter(is_hot_key)),
            ]
        )


def aggregate_clustered(
    rows: DataFrame, entity: str, order: Sequence[str], aggregate: Totals
) -> DataFrame:
    """Apply ``aggregate`` with each entity's groups in one partition. No group may span multiple entities.

    Hot keys rely on partial aggregation instead, which spreads them across all tasks. Finding them takes an extra
    pass, so ``rows`` should be a plain scan.
    """
    sizes = EntitySizes.of(rows, entity, MAX_ENTITY_ROWS)
    return sizes.apart(
        rows,
        lambda other_rows: aggregate(sizes.clustered(other_rows, order)),
        aggregate,
    )


def aggregate_with_packed_ids(
    rows: DataFrame, entity: str, aggregate: Totals
) -> DataFrame:
    """Apply ``aggregate`` with the entity id packed during the shuffle. The id may only be used as a grouping key."""
    packed_rows, unpacked_id = _pack_entity_id(rows, entity)
    return aggregate(packed_rows).withColumn(entity, unpacked_id)


def _bucket_expr(hash_expr: str) -> str:
    return f"int(pmod({hash_expr}, {SIZE_BUCKETS}))"


def _pack_entity_id(rows: DataFrame, entity: str) -> tuple[DataFrame, Column]:
    """Return the rows with the entity id packed if it is a string, and the expression that unpacks it."""
    if dict(rows.dtypes)[entity] != "string":
        return rows, col(entity)
    return rows.withColumn(entity, expr(pack_id(entity))), expr(unpack_id(entity))
