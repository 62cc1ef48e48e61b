"""Test quality metrics against a Python reference, line rules on examples, and verdicts against labels."""

from collections import Counter

import pytest

from tallywatch.llm import queries
from tallywatch.llm.quality import LINE_RULES, apply_quality_rules
from tests.comparing import collect_rows, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, generate_prose, words_of

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
GOOD_TEXT = f"{generate_prose(1, 40)}\n\n{generate_prose(2, 40)} and it breaks off\nShe asked: “Why?”\nA list follows:"

# Synthetic low-quality lines, keyed by the rule that each one violates.
BAD_LINES = {
    "unpunctuated": "read more about it",
    "navigation": "Home | About us | Contact.",
    "notice": "This site uses cookies.",
    "symbols": "Win $$$ now ###.",
    "shouting": "BUY THIS TODAY!",
    "stutter": "Spam spam spam spam spam spam spam.",
    "duplicate": "A list follows:",
}


def reference_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_query_matches_reference_metrics_and_labels(spark, sample):
    verdicts_df = queries.quality_verdicts(spark, sample)
    rows = collect_tuples(
        queries.read_table(spark, sample, "documents"), "doc_id", "text"
    )
    assert collect_tuples(verdicts_df, "doc_id", *METRIC_COLUMNS) == [
        (doc_id, *reference_metrics(text)) for doc_id, text in rows
    ]
    labelled_df = verdicts_df.join(
        queries.read_table(spark, sample, "labels"), "doc_id"
    )
    outcomes = Counter(collect_tuples(labelled_df, "base_failed", "quality", "kept"))
    assert outcomes[True, 0, True] == outcomes[True, 1, True] == 0
    assert (
        outcomes[False, 1, False] + outcomes[False, 0, True] <= 0.01 * outcomes.total()
    )


def test_edge_case_rows_match_reference_and_preserve_columns(cluttered):
    result = collect_rows(apply_quality_rules(cluttered(EDGE_CASE_ROWS)))
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(
        EDGE_CASE_ROWS
    )
    for row in result:
        assert tuple(row[name] for name in METRIC_COLUMNS) == reference_metrics(
            row["text"]
        )
        assert row["kept"] is (not row["base_failed"]) and row["score"] == "extra"


@pytest.mark.parametrize("rule", LINE_RULES)
def test_each_rule_removes_only_the_matching_line(table, rule):
    (row,) = collect_rows(
        apply_quality_rules(table([(1, f"{GOOD_TEXT}\n{BAD_LINES[rule]}")]))
    )
    assert (row["clean_text"], row["kept"]) == (GOOD_TEXT, True)
    assert +Counter(dict(row["failed_lines"])) == {rule: 1}


def test_rejects_document_when_removed_fraction_exceeds_threshold(table):
    rows = [(1, "abc.\nwxyz"), (2, "abc.\nvwxyz")]
    assert collect_tuples(
        apply_quality_rules(table(rows), min_words=1), "doc_id", "kept"
    ) == [(1, True), (2, False)]


def test_custom_rules_replace_defaults(table):
    rules = {"draft": lambda lines: lines.matching("^draft")}
    result_df = apply_quality_rules(table([(1, "KEEP ME\ndraft: drop me.")]), rules)
    assert collect_tuples(result_df, "clean_text") == [("KEEP ME",)]


def test_empty_input_returns_no_rows(table):
    assert apply_quality_rules(table([])).collect() == []
