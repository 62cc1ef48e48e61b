"""Tests for language identification on held-out texts."""

from collections import Counter

import numpy as np
import pytest

from tallywatch.llm import queries
from tallywatch.llm.language import (
    OneVsOneClassifier,
    fit_language_model,
    identify_language,
)
from tests.comparing import collect_rows, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, generate_prose

LABELLED_SCHEMA = "doc_id long, text string, lang string"

# Synthetic languages labelled with real language codes. Languages in the same family share most of their syllables.
NORTH = "en er sk or de ha ig".split()
SOUTH = "la co mi ra to ne si".split()
SYLLABLES_BY_LANGUAGE = {
    "da": [*NORTH, "øj", "æd"],
    "no": [*NORTH, "øy", "kj"],
    "sv": [*NORTH, "öj", "ck"],
    "es": [*SOUTH, "ño", "ue"],
    "pt": [*SOUTH, "ão", "lh"],
    "zz": "ка ло ми ра".split(),
}


def make_labelled_rows(seeds):
    return [
        (seed, generate_prose(f"{code}{seed}", 50, syllables), code)
        for code, syllables in SYLLABLES_BY_LANGUAGE.items()
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(cluttered):
    edge_case_rows = [
        (None, None, "da"),
        (1, "12 34", "xx"),
        (2, "no label", None),
        *[make_labelled_rows([0])[0]] * 200,
    ]
    return fit_language_model(
        cluttered(make_labelled_rows(range(80)) + edge_case_rows, LABELLED_SCHEMA),
        examples_per_side=60,
    )


def test_each_family_has_one_classifier_per_language_pair(model):
    assert (
        model.families.classes == ["germanic", "romance", "zz"]
        and len(model.families.weights) == 3
    )
    classes_and_pair_counts = [
        (classifier.classes, len(classifier.weights)) for classifier in model.languages
    ]
    assert classes_and_pair_counts == [
        (["da", "no", "sv"], 3),
        (["es", "pt"], 1),
        (["zz"], 0),
    ]


def test_distinguishes_closely_related_languages(table, model):
    rows = collect_rows(
        identify_language(
            table(make_labelled_rows(range(100, 130)), LABELLED_SCHEMA), model
        )
    )
    assert all(
        row["lang_pred"] == row["lang"] and 0.5 < row["score"] <= 1 for row in rows
    )


def test_long_text_is_classified_without_truncation(table, model):
    text = (
        f"{generate_prose(1, 2000, SYLLABLES_BY_LANGUAGE['sv'])} " * 110
        + f"{generate_prose(2, 2000, SYLLABLES_BY_LANGUAGE['pt'])} " * 700
    )
    assert collect_tuples(
        identify_language(table([(1, text)]), model), "family", "lang_pred"
    ) == [("romance", "pt")]


def test_only_rows_without_letters_are_undetermined(cluttered, model):
    rows = [*EDGE_CASE_ROWS, (1, "12 + 3 = 15 😀")]
    predictions = collect_rows(identify_language(cluttered(rows), model))
    assert Counter((row["doc_id"], row["text"]) for row in predictions) == Counter(rows)
    for row in predictions:
        has_letters = any(map(str.isalpha, row["text"] or ""))
        assert (
            row["lang_pred"] in SYLLABLES_BY_LANGUAGE,
            row["score"] > 0,
            row["kept"],
        ) == (has_letters, has_letters, "extra")


def test_vote_tie_is_broken_by_smallest_losing_margin():
    predicted_classes, _ = OneVsOneClassifier(
        ["a", "b", "c"], np.array([[0.1], [-0.5], [0.3]])
    ).decide(np.ones((1, 1)))
    assert predicted_classes.tolist() == [1]


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0.0)), ([(1, "word", "en")], ("en", 1.0))]
)
def test_model_supports_fewer_than_two_languages(table, rows, expected):
    model = fit_language_model(table(rows, LABELLED_SCHEMA))
    assert collect_tuples(
        identify_language(table([(1, "any")]), model), "lang_pred", "score"
    ) == [expected]
    assert identify_language(table([]), model).collect() == []


def test_query_predicts_language_of_held_out_documents(spark, sample):
    held_out_df = queries.language_predictions(spark, sample).filter("held_out")
    pairs = collect_tuples(
        held_out_df.join(queries.read_table(spark, sample, "documents"), "doc_id"),
        "lang",
        "lang_pred",
    )
    assert sum(label == predicted for label, predicted in pairs) > 0.97 * len(pairs)
