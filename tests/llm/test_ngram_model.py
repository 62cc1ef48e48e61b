"""Test Elias-Fano encoding against plain arrays, and the sharded n-gram model against a dict-based reference."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywatch.llm import ngram_model, queries
from tallywatch.llm.elias_fano import EliasFano
from tallywatch.llm.ngram_model import NgramModel, fit_ngram_model, score_documents
from tallywatch.llm.parcels import unpack
from tallywatch.llm.shard_files import read_arrays
from tests.comparing import collect_rows, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    lower_ascii,
    generate_prose,
    words_of,
)

END_TOKEN = " "
ROWS = [(seed, generate_prose(seed, 60, SYLLABLES[:3])) for seed in range(80)]


class ReferenceNgramModel:
    """Reference n-gram model with interpolated absolute discounting and no quantisation."""

    def __init__(self, texts, order=3, min_count=2):
        self.order = order
        self.counts = Counter()
        self.given_away = Counter()
        for text in texts:
            self.counts.update(
                ngram for ngrams in self.ngrams(text) for ngram in ngrams
            )
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.tokens = sum(unigram_counts)
        self.words = len(unigram_counts)
        self.kept = {
            ngram: count - 0.75
            for ngram, count in self.counts.items()
            if count >= min_count
        }
        for ngram, count in self.kept.items():
            self.given_away[ngram[:-1]] += count

    def ngrams(self, text):
        tokens = (END_TOKEN, *words_of(lower_ascii(text)), END_TOKEN)
        for end in range(2, len(tokens) + 1):
            yield [
                tokens[end - length : end]
                for length in range(1, min(self.order, end) + 1)
            ]

    def scores(self, text):
        n_tokens = n_known = base_score = score = 0
        for unigram, *higher_order_ngrams in self.ngrams(text):
            probability = (self.counts[unigram] + 1) / (self.tokens + self.words + 1)
            n_tokens = n_tokens + 1
            n_known = n_known + (unigram in self.counts)
            base_score = base_score + math.log10(probability)
            for ngram in higher_order_ngrams:
                if context_count := self.counts[ngram[:-1]]:
                    backoff_mass = context_count - self.given_away[ngram[:-1]]
                    probability = (
                        self.kept.get(ngram, 0) + backoff_mass * probability
                    ) / context_count
            score += math.log10(probability)
        return n_tokens, n_known, base_score, score


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 2**40), min_size=1, max_size=300),
    st.lists(st.integers(0, 2**50)),
)
def test_elias_fano_access_and_search_match_numpy(gaps, extra_targets):
    values = np.cumsum(gaps)
    encoded = EliasFano.of(values)
    targets = np.array([*values, *(values + 1), *extra_targets])
    indices, is_match = encoded.successors(targets)
    assert encoded.at(np.arange(len(values))).tolist() == values.tolist()
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_match.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_encoding_is_compact():
    values = np.cumsum(np.random.default_rng(0).integers(0, 2000, 100_000))
    assert 8 * sum(array.nbytes for array in EliasFano.of(values)) / len(values) < 16


def test_query_matches_reference_and_beats_unigram_baseline_on_held_out_texts(
    spark, sample
):
    texts = dict(
        collect_tuples(queries.read_table(spark, sample, "documents"), "doc_id", "text")
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceNgramModel(
        (text for doc_id, text in texts.items() if doc_id not in held_out_ids),
        min_count=1,
    )
    rows = collect_rows(queries.language_model_scores(spark, sample))
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for row in rows:
        n_tokens, n_known, base_score, score = reference.scores(texts[row["doc_id"]])
        assert (row["held_out"], row["train_tokens"]) == (
            row["doc_id"] in held_out_ids,
            reference.tokens,
        )
        assert (row["n_tokens"], row["n_known"], row["base_score"]) == (
            n_tokens,
            n_known,
            pytest.approx(base_score, rel=1e-12),
        )
        assert row["score"] == pytest.approx(score, abs=0.01 * n_tokens)
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0


def test_query_does_not_prune_singleton_ngrams(spark, table, tmp_path):
    text = "ba de ki lo mu"
    table([(0, text)]).write.parquet(str(tmp_path / "documents.parquet"))
    *_, score = ReferenceNgramModel([text], min_count=1).scores(text)
    actual = collect_tuples(
        queries.language_model_scores(spark, str(tmp_path)), "held_out", "score"
    )
    assert actual == [(False, pytest.approx(score, abs=0.01))]


@pytest.mark.parametrize(
    "order, min_count, mapped_bytes", [(2, 1, 1 << 30), (4, 3, 1 << 30), (3, 2, 0)]
)
def test_sharded_model_matches_reference_on_edge_case_rows(
    cluttered, relays, order, min_count, mapped_bytes
):
    train_rows = ROWS[:60] + EDGE_CASE_ROWS
    eval_rows = ROWS[50:] + EDGE_CASE_ROWS
    options = {
        "order": order,
        "min_count": min_count,
        "bits": 16,
        "max_mapped_bytes": mapped_bytes,
    }
    model = fit_ngram_model(cluttered(train_rows), shard_bytes=100_000, **options)
    reference = ReferenceNgramModel([text for _, text in train_rows], order, min_count)
    expected = [(doc_id, *reference.scores(text)) for doc_id, text in eval_rows]
    actual = collect_tuples(score_documents(cluttered(eval_rows), model, mapped_bytes))
    assert model.shards > 3 and (model.tokens, model.words) == (
        reference.tokens,
        reference.words,
    )
    # With 16-bit quantisation, the error in each token's log10 probability is below 1e-4.
    assert actual == [
        (
            doc_id,
            n_tokens,
            n_known,
            pytest.approx(base_score, rel=1e-11),
            pytest.approx(score, abs=1e-4 * n_tokens),
        )
        for doc_id, n_tokens, n_known, base_score, score in sorted(
            expected, key=lambda row: (row[0] is not None, row)
        )
    ]


@pytest.mark.parametrize("order", [3, 4])
def test_unpruned_model_shuffles_one_entry_per_token(table, monkeypatch, order):
    original_fn = ngram_model.map_with_lookups
    captured_dfs = []
    with monkeypatch.context() as patch:
        patch.setattr(
            ngram_model,
            "map_with_lookups",
            lambda *args, **kwargs: captured_dfs.append(original_fn(*args, **kwargs))
            or captured_dfs[-1],
        )
        model = fit_ngram_model(table(ROWS), order=order, min_count=1, bits=16)
    assert (
        sum(unpack(row.payload)[order].sum() for row in captured_dfs[-1].collect())
        == model.tokens
    )

    reference = ReferenceNgramModel([text for _, text in ROWS], order, min_count=1)
    expected = [
        (doc_id, pytest.approx(reference.scores(text)[-1], abs=0.01))
        for doc_id, text in ROWS
    ]
    assert (
        collect_tuples(score_documents(table(ROWS), model), "doc_id", "score")
        == expected
    )


def test_text_probabilities_sum_to_one(table):
    model = fit_ngram_model(
        table([(0, "a " * count) for count in (0, 1, 1, 2, 3)] * 300), bits=16
    )
    scores = collect_tuples(
        score_documents(table([(count, "a " * count) for count in range(40)]), model),
        "score",
    )
    assert sum(10**score for (score,) in scores) == pytest.approx(1, abs=1e-3)


def test_saved_model_is_memory_mapped_and_never_overwritten(spark, table, tmp_path):
    model = fit_ngram_model(table(ROWS), str(tmp_path / "model"))
    assert NgramModel.load(spark, model.folder) == model
    arrays = read_arrays(model.file("trie", 0)).values()
    assert not any(array.flags.owndata or array.flags.writeable for array in arrays)
    with pytest.raises(FileExistsError):
        fit_ngram_model(table(ROWS), model.folder)


def test_model_fitted_on_empty_input_has_no_known_tokens(table):
    model = fit_ngram_model(table([]))
    assert collect_tuples(score_documents(table([(1, "a b")]), model)) == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert score_documents(table([]), model).count() == 0
