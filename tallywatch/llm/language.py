"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed character n-grams. The
SVM for two related languages is trained only on their examples, so its weights capture the features
that distinguish them rather than those they share.
"""

from collections.abc import Iterator, Mapping
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    create_map,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from tallywatch.llm.batches import (
    make_sliced_udf,
    repartition_by_index,
    to_struct_array,
    with_struct_fields,
)
from tallywatch.operators.frames import create_literal_df, top_n_per_group
from tallywatch.scratch import materialize

UNDETERMINED = "und"

# ISO 639-1 codes by family. An unlisted language is treated as its own family.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr tt uz",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "iranian": "fa ku ps tg",
    "semitic": "am ar he mt",
    "dravidian": "kn ml ta te",
    "austronesian": "id jv ms su tl",
}

EXAMPLES_PER_CLASS = 2000
FEATURE_BITS = 14
MAX_NGRAM_LENGTH = 3

# The weights are broadcast, so their size is checked before training.
MAX_MODEL_BYTES = 128 << 20
MAX_LANGUAGES = 2000

_SVM_COST = 1.0
_TOLERANCE = 0.05
_MAX_EPOCHS = 50
_SIGMOID_SLOPE = 4.0
_CHARS_PER_BATCH = 1 << 20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTER = r"\pL"


class OneVsOneClassifier(NamedTuple):
    """A one-vs-one linear classifier. ``weights`` has one row per class pair, in ``combinations`` order."""

    classes: list[str]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row, return the index of the class with the most votes and a confidence from its minimum margin.

        Ties are broken by the largest minimum margin, then by class order.
        """
        num_classes = len(self.classes)
        margins = np.full((len(features), num_classes, num_classes), np.inf, np.float32)
        i, j = np.triu_indices(num_classes, 1)
        margins[:, i, j] = np.einsum("tf,pf->tp", features, self.weights)
        margins[:, j, i] = -margins[:, i, j]
        confidences = (
            1 + np.tanh(_SIGMOID_SLOPE * margins.min(axis=2).astype(np.float64) / 2)
        ) / 2
        predictions = ((margins > 0).sum(axis=2) + confidences).argmax(axis=1)
        return predictions, confidences[np.arange(len(features)), predictions]


class LanguageModel(NamedTuple):
    """A family classifier and one language classifier per family."""

    families: OneVsOneClassifier
    languages: list[OneVsOneClassifier]


def fit_language_model(
    docs: DataFrame,
    families: Mapping[str, str] = FAMILIES,
    examples_per_side: int = EXAMPLES_PER_CLASS,
) -> LanguageModel:
    """Train a model on full texts labeled with ``lang``. ``families`` maps each family to space-separated codes.

    Each SVM is trained in its own task on at most ``examples_per_side`` distinct texts per class,
    sampled by hash. Rows with no label or no letters are skipped, and other columns are ignored.
    A model trained on no examples predicts ``und`` for every text.
    """
    spark = docs.sparkSession
    features_udf = make_sliced_udf(
        spark, _extract_sparse_features, "places array<int>, amounts array<float>"
    )
    examples = with_struct_fields(
        _sample_per_language(docs, examples_per_side),
        features_udf(make_valid_utf8("text")),
    ).drop("text")
    examples = materialize(examples, "examples").rows

    family_by_code = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    codes_by_family: dict[str, list[str]] = {}
    for (code,) in sorted(examples.select("lang").distinct().collect()):
        codes_by_family.setdefault(family_by_code.get(code, code), []).append(code)
    # The first classifier's classes are whole families; the other classifiers' classes are single languages.
    class_sets = [
        list(codes_by_family.values()),
        *([[code] for code in codes] for codes in codes_by_family.values()),
    ]
    class_pairs = [pair for classes in class_sets for pair in combinations(classes, 2)]
    if 4 * len(class_pairs) << FEATURE_BITS > MAX_MODEL_BYTES:
        raise ValueError(
            f"{len(class_pairs)} pairs are too many to broadcast. Group the languages into families."
        )

    weights = np.split(
        _train_pairwise_svms(examples, class_pairs, examples_per_side),
        np.cumsum([_count_pairs(classes) for classes in class_sets]),
    )
    class_labels = [list(codes_by_family), *codes_by_family.values()]
    family_classifier, *language_classifiers = (
        OneVsOneClassifier(*args) for args in zip(class_labels, weights, strict=False)
    )
    return LanguageModel(family_classifier, language_classifiers)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``family``, ``lang_pred`` and a ``score`` from 0 to 1, predicted only from the full ``text``.

    The score increases with the margins of both stages; it ranks predictions but is not a calibrated
    probability. Null texts and texts with no letters get ``und`` with score 0. No shuffle is needed, and
    duplicate rows get identical results. Other columns pass through unless their names collide with the
    added ones. Empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    result_schema = "family string, lang_pred string, score double"
    predict_udf = make_sliced_udf(
        docs.sparkSession,
        lambda texts: _predict(broadcast_model.value, texts),
        result_schema,
    )
    return with_struct_fields(docs, predict_udf(make_valid_utf8("text")))


def _count_pairs(classes: list) -> int:
    return len(classes) * (len(classes) - 1) // 2


def _sample_per_language(docs: DataFrame, max_per_language: int) -> DataFrame:
    """Sample up to ``max_per_language`` distinct texts per language, ranked by hash in ``position``."""
    labeled_df = docs.select("lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER)
    )
    labeled_df = labeled_df.withColumn(
        "draw", pmod(xxhash64("text"), lit(1 << 53)) / (1 << 53)
    )
    language_counts = (
        labeled_df.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages.")
    # Downsample before the shuffle so that even the largest language stays small.
    sample_rates = create_map(
        *(
            lit(entry)
            for code, count in language_counts
            for entry in (code, 1.25 * max_per_language / count)
        )
    )
    sampled_df = labeled_df.filter(
        col("draw") < sample_rates.cast("map<string, double>")[col("lang")]
    ).distinct()
    return top_n_per_group(sampled_df, ["lang"], "draw", max_per_language)


def _train_pairwise_svms(
    examples: DataFrame,
    class_pairs: list[tuple[list[str], list[str]]],
    max_per_class: int,
) -> np.ndarray:
    """Return one row of SVM weights per class pair, with the first class as the positive label.

    A family's sample quota is split evenly among its languages.
    """
    if not class_pairs:
        return np.empty((0, 1 << FEATURE_BITS), np.float32)
    assignments = [
        (pair_index, sign, code, max(1, max_per_class // len(codes)))
        for pair_index, pair in enumerate(class_pairs)
        for sign, codes in zip((1, -1), pair, strict=True)
        for code in codes
    ]
    assignments = create_literal_df(
        examples.sparkSession,
        assignments,
        "contest int, sign int, lang string, quota int",
    )
    training_df = examples.join(broadcast(assignments), "lang").filter(
        "position <= quota"
    )
    grouped_by_pair = repartition_by_index(
        training_df, "contest", len(class_pairs)
    ).groupBy("contest")
    weights = grouped_by_pair.applyInArrow(
        _train_svm, "contest int, weights array<float>"
    ).toArrow()
    return np.stack(weights.sort_by("contest")["weights"].to_numpy())


def _train_svm(examples: pa.Table) -> pa.Table:
    """Train a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., ICML 2008)."""
    examples = examples.sort_by([("draw", "ascending"), ("sign", "ascending")])
    indices = examples["places"].to_numpy()
    values = examples["amounts"].to_numpy()
    labels = examples["sign"].to_pylist()
    regularization = 1 / (2 * _SVM_COST)
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    duals = [0.0] * len(labels)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for row in rng.permutation(len(labels)).tolist():
            gradient = (
                labels[row] * float(weights.take(indices[row]) @ values[row])
                - 1
                + regularization * duals[row]
            )
            if step := max(-gradient / (1 + regularization), -duals[row]):
                duals[row] += step
                weights[indices[row]] += step * labels[row] * values[row]
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return pa.table({"contest": examples["contest"][:1], "weights": [weights]})


def _extract_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield a unit vector per text: the square roots of its hashed character n-grams' relative frequencies."""
    for text in pc.utf8_lower(texts).to_pylist():
        code_points = np.frombuffer(
            f" {text} ".replace("\n", " ").encode("utf-32-le"), np.uint32
        )
        counts = np.zeros(1 << FEATURE_BITS, np.float32)
        for start in range(0, len(code_points), _CHARS_PER_BATCH):
            chunk = code_points[start : start + _CHARS_PER_BATCH + MAX_NGRAM_LENGTH - 1]
            ngrams = []
            hashes = np.ones(len(chunk) + 1, np.uint32)
            for offset in range(MAX_NGRAM_LENGTH):
                hashes = (hashes[:-1] + chunk[offset:]) * _HASH_MULTIPLIER
                ngrams.append(hashes[:_CHARS_PER_BATCH] >> (32 - FEATURE_BITS))
            counts += np.bincount(
                np.concatenate(ngrams, dtype=np.int64), minlength=len(counts)
            )
        yield np.sqrt(counts / counts.sum())


def _extract_sparse_features(texts: pa.Array) -> pa.StructArray:
    sparse_vectors = [
        (np.flatnonzero(vector).astype(np.int32), vector[vector > 0])
        for vector in _extract_features(texts)
    ]
    indices, values = zip(*sparse_vectors, strict=True)
    return to_struct_array(places=pa.array(indices), amounts=pa.array(values))


def _predict(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    families, languages = np.full((2, len(texts)), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    valid_rows = (
        pc.indices_nonzero(pc.match_substring_regex(texts, _LETTER)).to_numpy()
        if model.languages
        else []
    )
    for start in range(0, len(valid_rows), 64):
        rows = valid_rows[start : start + 64]
        features = np.stack(list(_extract_features(texts.take(rows))))
        family_preds, scores[rows] = model.families.decide(features)
        for family in np.unique(family_preds):
            classifier = model.languages[family]
            family_rows = rows[family_preds == family]
            language_preds, confidences = classifier.decide(
                features[family_preds == family]
            )
            families[family_rows], languages[family_rows] = (
                model.families.classes[family],
                np.array(classifier.classes, object)[language_preds],
            )
            scores[family_rows] *= confidences
    return to_struct_array(
        family=pa.array(families, pa.string()),
        lang_pred=pa.array(languages, pa.string()),
        score=scores,
    )
