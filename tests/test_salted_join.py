"""Tests for the salted join, which spreads skewed keys across partitions."""

import pytest

from tallywatch.operators.frames import join_salted
from tests.comparing import collect_tuples


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_spreads_hot_key(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(6000).selectExpr(
        "IF(id % 2 = 0, 0, nullif(id % 500, 1)) AS key", "id"
    )
    lookup_df = session.range(600).selectExpr("id DIV 2 AS key", "id AS found")
    joined_df = join_salted(skewed_df, lookup_df, ["key"], how, rows_per_salt=50)
    assert collect_tuples(joined_df) == collect_tuples(
        skewed_df.join(lookup_df, "key", how)
    )
    partition_counts_df = (
        joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(collect_tuples(partition_counts_df, "count")) < (joined_df.count() / 4,)
