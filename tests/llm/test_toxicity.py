"""Test the maximal segment search against a brute-force reference, and the model on held-out texts."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywatch.llm import queries
from tallywatch.llm.toxicity import fit_toxicity, find_maximal_segments, score_toxicity
from tests.comparing import collect_rows, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, generate_words, generate_prose

LABEL_SCHEMA = "doc_id long, toxic int"

# Synthetic tokens used in place of real insults.
INSULTS = [f"grrk{suffix}" for suffix in ("ish", "er", "ed", "ing", "ly", "est")]


def example(seed):
    rng = random.Random(seed)
    words = generate_words(seed, 120)
    if seed % 5 == 0:
        for _ in range(4):
            words.insert(rng.randrange(120), rng.choice(INSULTS))
    return seed, " ".join(words)


def reference_segments(scores, offset=0):
    """Return the maximal segments by taking the highest-scoring one (shortest on ties) and recursing on both sides."""
    spans = [(first, last) for last in range(len(scores)) for first in range(last + 1)]
    total, _, first, last = max(
        ((sum(scores[a : b + 1]), a - b, a, b) for a, b in spans), default=(0, 0, 0, 0)
    )
    if total <= 0:
        return []
    right_segments = reference_segments(scores[last + 1 :], offset + last + 1)
    return [
        *reference_segments(scores[:first], offset),
        (offset + first, offset + last, total),
        *right_segments,
    ]


@pytest.fixture(scope="module")
def model(cluttered):
    labels = [(seed, int(seed % 5 == 0)) for seed in range(400)]
    edge_case_labels = [
        (0, 0),
        (1, 0),
        (2, None),
        (3, 7),
        (None, 1),
        (9001, 0),
        (9002, 1),
        (9009, 0),
        (12345, 1),
    ]
    docs_df = cluttered([*map(example, range(400)), *EDGE_CASE_ROWS])
    return fit_toxicity(
        docs_df, cluttered(labels + edge_case_labels, LABEL_SCHEMA), max_examples=350
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([-1, -1, -1, 1, 2, 3]), max_size=30))
def test_maximal_segments_match_reference(scores):
    positions = [position for position, score in enumerate(scores) if score > 0]
    assert find_maximal_segments(
        positions, [scores[position] for position in positions], 1
    ) == reference_segments(scores)


def test_classifies_unseen_examples_correctly(table, model):
    scores = collect_tuples(
        score_toxicity(table(map(example, range(400, 600))), model), "doc_id", "score"
    )
    assert all((score >= 0.5) == (doc_id % 5 == 0) for doc_id, score in scores)


def test_locates_toxic_passages_in_long_text_including_unseen_suffixes(table, model):
    passages = ["GRRKER, grrkish grrked", "grrkful“ grrkness — grrkery"]
    text = f"İÉ😀 {generate_prose(1, 20_000)} {passages[0]} {generate_prose(2, 20_000)} „{passages[1]}!"
    (row,) = collect_rows(score_toxicity(table([(1, text)]), model))
    assert [
        text[passage["start"] : passage["end"]] for passage in row["passages"]
    ] == passages
    assert row["score"] > 0.5


def test_edge_case_rows_score_as_non_toxic_and_preserve_columns(cluttered, model):
    scored_rows = collect_rows(score_toxicity(cluttered(EDGE_CASE_ROWS), model))
    assert Counter((row["doc_id"], row["text"]) for row in scored_rows) == Counter(
        EDGE_CASE_ROWS
    )
    assert all(
        0 <= row["score"] < 0.5 and row["kept"] == "extra" for row in scored_rows
    )
    assert {row["score"] for row in scored_rows if not row["text"]} == {
        min(row["score"] for row in scored_rows)
    }


def test_untrained_model_scores_all_texts_as_non_toxic(table):
    untrained_model = fit_toxicity(table([]), table([], LABEL_SCHEMA))
    (score,) = set(
        collect_tuples(
            score_toxicity(table([example(0), (1, None)]), untrained_model), "score"
        )
    )
    assert score < (0.5,) and score_toxicity(table([]), untrained_model).collect() == []


def test_query_detects_held_out_toxic_documents(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    held_out_df = queries.toxicity_scores(spark, dataset_dir).filter("held_out")
    labelled_df = held_out_df.join(
        queries.read_table(spark, dataset_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(collect_tuples(labelled_df, "toxic", "predicted"))
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] > 19 * confusion_matrix[0, 1]
    )
