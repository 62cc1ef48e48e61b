"""Tests that the ``Sieve`` join key filter has no false negatives and few false positives."""

import pytest

from tallywatch.operators import sieve
from tallywatch.operators.sieve import Sieve


@pytest.mark.parametrize("words, most_hits", [(sieve.SIEVE_WORDS, 10), (1, 1000)])
def test_filter_splits_rows_without_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_hits
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", words)
    keys_df, df = (
        spark.range(count).selectExpr("nullif(id, 0) AS id") for count in (10, 1000)
    )
    key_filter = Sieve.of(keys_df, ["id"])
    hits, misses = (
        [row.id for row in apply_filter(df).collect()]
        for apply_filter in (key_filter.hits, key_filter.misses)
    )
    assert {None, *range(1, 10)} <= set(hits) and len(hits) <= most_hits
    assert len(hits + misses) == len({*hits, *misses}) == 1000


def test_shared_key_filter_is_built_from_smaller_side_per_day(spark):
    df = spark.range(200).selectExpr(
        "id", "date_add(DATE'2024-01-01', int(id DIV 100)) AS date"
    )
    left_df = df.filter("id <= 100")
    right_df = df.filter("id >= 99")
    assert sorted(
        row.id
        for row in Sieve.of_shared(left_df, right_df, ["id"], "date").hits(df).collect()
    ) == [99, 100]
