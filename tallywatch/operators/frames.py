"""DataFrame utilities shared by the other operators."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallywatch.functions.sql import Value, to_columns, literal
from tallywatch.periods import DaySet

# Target rows per salt bucket in a salted join. Only the most frequent keys are salted, which bounds
# the broadcast size; any other key then accounts for less than 1 / MAX_HOT_KEYS of the rows.
ROWS_PER_SALT = 1_000_000
MAX_HOT_KEYS = 10_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Value]], schema: str
) -> DataFrame:
    """Create a small DataFrame of literals, such as settings or statuses, without starting Python workers."""
    structs = (
        f"CAST(struct({', '.join(map(literal, row))}) AS struct<{schema}>)"
        for row in rows
    )
    return spark.sql(f"SELECT inline(array({', '.join(structs)}))")


def top_n_per_group(
    df: DataFrame, partition_by: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group in the given order, with a 1-based ``position`` column.

    Spark applies the limit to every input partition before the shuffle, so even a very large group
    shuffles at most ``n`` rows per partition.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {order_by})"
    return df.selectExpr("*", f"{row_number_expr} AS position").filter(
        f"position <= {n:d}"
    )


def get_latest_by_key(
    df: DataFrame, key_columns: Sequence[str], *version_columns: str
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest version. Later version columns break ties."""
    return top_n_per_group(
        df, key_columns, ", ".join(f"{column} DESC" for column in version_columns), 1
    ).drop("position")


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` with no match in ``right`` on the join keys, treating nulls as equal."""
    join_condition = " AND ".join(f"this.`{name}` <=> other.`{name}`" for name in on)
    return left.alias("this").join(
        right.alias("other"), expr(join_condition), "left_anti"
    )


def find_mismatched_days(left: DataFrame, right: DataFrame, day_expr: str) -> DaySet:
    """Return the days on which two DataFrames differ in row count or checksums, without shuffling raw rows.

    Each day has two checksums, each a sum of 64-bit row hashes.
    """
    return DaySet(_get_row_count_diff_by_day(left, right, day_expr))


def find_days_with_new_rows(
    batch_df: DataFrame, stored_df: DataFrame, day_expr: str
) -> DaySet:
    """Return the days on which a deduplicated batch contains rows that are not yet stored.

    The checksums used by ``find_mismatched_days`` are conclusive unless the batch has fewer rows than are stored
    for a day, so only the rows of those days are shuffled for an anti join.
    """
    count_diff_by_day = _get_row_count_diff_by_day(batch_df, stored_df, day_expr)
    days = {day for day, count_diff in count_diff_by_day.items() if count_diff >= 0}
    if ambiguous_days := DaySet(count_diff_by_day.keys() - days):
        new_rows_df = null_safe_anti_join(
            *(
                df.filter(ambiguous_days.has_date(day_expr))
                for df in (batch_df, stored_df)
            ),
            batch_df.columns,
        )
        days.update(new_rows_df.selectExpr(f"collect_set({day_expr})").first()[0])
    return DaySet(days)


def _get_row_count_diff_by_day(
    left: DataFrame, right: DataFrame, day_expr: str
) -> dict[date, int]:
    hash_inputs = ", ".join(f"`{name}`, `{name}` IS NULL" for name in left.columns)
    checksum_terms = [
        "1",
        *(
            f"CAST(xxhash64({seed}, {hash_inputs}) AS decimal(20, 0))"
            for seed in (1, 2)
        ),
    ]
    combined_df = union_by_name(
        [left.selectExpr("*", "1 AS side"), right.selectExpr("*", "-1 AS side")]
    )
    mismatch_expr = " OR ".join(
        f"sum(IF(side > 0, {term}, -{term})) != 0" for term in checksum_terms
    )
    daily_diff_df = combined_df.groupBy(*to_columns(f"{day_expr} AS day")).agg(
        *to_columns(f"{mismatch_expr} AS differs", "sum(side) AS surplus")
    )
    return {row.day: row.surplus for row in daily_diff_df.filter("differs").collect()}


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Perform an inner or left join, salting the hot keys of ``df`` to mitigate data skew.

    A first pass counts the rows per key. The rows of a hot key are then assigned to salt buckets by row hash,
    and the matching rows of ``lookup_df`` are replicated for each bucket. ``df`` is read twice, so it should be a
    scan or a materialized result.
    """
    bucket_counts_df = df.groupBy(*on).agg(
        ceil(count("*") / rows_per_salt).alias("_shares")
    )
    hot_keys_df = broadcast(
        bucket_counts_df.filter("_shares > 1")
        .orderBy(desc("_shares"), *on)
        .limit(MAX_HOT_KEYS)
    )

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        return (
            input_df.join(hot_keys_df, list(on), "left")
            .withColumn("_salt", salt)
            .drop("_shares")
        )

    num_buckets = coalesce("_shares", lit(1))
    salted_df = add_salt(df, pmod(xxhash64(*df.columns), num_buckets))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), num_buckets - 1)))
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")
