"""Test repeated-passage removal against a brute-force reference that counts every n-gram."""

import hashlib
import re
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pytest

from tallywatch.llm import queries, substrings
from tallywatch.llm.substrings import count_min_estimates, remove_repeated_passages
from tests.comparing import collect_rows, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, generate_words, generate_prose, words_of


def reference_deduplicated_words(texts, window):
    words_by_doc = [words_of(text) for text in texts]
    ngrams_by_doc = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for words, ngrams in zip(words_by_doc, ngrams_by_doc, strict=True):
        removed_indices = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        yield [word for index, word in enumerate(words) if index not in removed_indices]


def test_query_matches_brute_force_reference(spark, sample):
    doc_ids, texts = zip(
        *collect_tuples(
            queries.read_table(spark, sample, "documents"), "doc_id", "text"
        )
    )
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(retained_words),
            hashlib.sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for doc_id, n_words, retained_words in zip(
            doc_ids,
            map(len, map(words_of, texts)),
            reference_deduplicated_words(texts, 35),
            strict=True,
        )
    ]
    assert collect_tuples(queries.repeated_passages(spark, sample)) == expected
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)


def test_query_matches_sql_definition(spark, sample):
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{sample}/documents.parquet'")
        expected = connection.sql(
            Path(queries.__file__).with_name("repeated_passages.sql").read_text()
        ).fetchall()
    assert collect_tuples(queries.repeated_passages(spark, sample)) == sorted(expected)


@pytest.mark.parametrize("window", [1, 3, 35])
def test_edge_case_rows_across_multiple_blocks_match_reference(
    cluttered, relays, window
):
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (
                seed,
                f"{generate_prose(seed, 30)}\n{generate_prose(seed % 7, 40)} {generate_prose(-seed, 5)}",
            )
            for seed in range(60)
        ),
    ]
    result = collect_rows(
        remove_repeated_passages(cluttered(rows), window, block_bytes=20_000)
    )
    expected = zip(
        (doc_id for doc_id, _ in rows),
        map(tuple, reference_deduplicated_words([text for _, text in rows], window)),
    )
    assert Counter(
        (row["doc_id"], tuple(words_of(row["text"]))) for row in result
    ) == Counter(expected)
    for row in result:
        assert row["n_removed"] == sum(span["n_words"] for span in row["removed_spans"])
        assert row["n_words"] == row["n_removed"] + len(words_of(row["text"]))
        assert row["block"] == row["odd.name"] == "extra"


def test_task_retries_do_not_change_result_and_texts_are_shuffled_once(
    table, failing_once, capsys
):
    result_df = remove_repeated_passages(failing_once(table(EDGE_CASE_ROWS)))
    assert Counter(map(str, result_df.collect())) == Counter(
        map(str, remove_repeated_passages(table(EDGE_CASE_ROWS)).collect())
    )
    result_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert len(re.findall(r"- Exchange \S*block#", final_plan)) == 1


def test_removal_preserves_whitespace_in_remaining_text(table):
    rows = [
        (1, " a\nx y\tz  b \n"),
        (2, "x y z c\n\nx y z "),
        (3, "p q"),
        (4, "p q"),
        (5, "x y z"),
        (6, None),
    ]
    result_df = remove_repeated_passages(table(rows), window=3)
    assert collect_tuples(result_df, "doc_id", "text") == [
        (1, " a\nb \n"),
        (2, "c"),
        *rows[2:4],
        (5, ""),
        (6, None),
    ]
    spans = collect_rows(result_df.filter("doc_id = 2"))[0]["removed_spans"]
    assert spans == [{"first_word": 0, "n_words": 3}, {"first_word": 4, "n_words": 3}]


def test_keeps_passage_one_word_shorter_than_window(table):
    shared_passage = " ".join(generate_words(0, substrings.WINDOW_WORDS - 1))
    rows = [(1, f"a {shared_passage} b"), (2, f"c {shared_passage} d")]
    assert (
        collect_tuples(remove_repeated_passages(table(rows)), "doc_id", "text") == rows
    )


def test_count_min_sketch_never_underestimates_and_rarely_overestimates_unique_keys():
    keys = np.random.default_rng(0).integers(0, 200_000, 50_000).astype(np.uint32)
    true_counts = np.bincount(keys)[keys]
    estimates = count_min_estimates(keys, np.ones(len(keys), np.uint32))
    assert (estimates >= true_counts).all() and (
        estimates[true_counts == 1] > 1
    ).mean() < 0.02


def test_empty_input_returns_no_rows(table):
    assert remove_repeated_passages(table([])).count() == 0
