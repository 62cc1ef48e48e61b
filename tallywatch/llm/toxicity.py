"""Toxic passage detection using maximal-scoring segments of token log-odds.

1. A token's log-odds are estimated from the toxic and clean examples that contain it. Its Dirichlet prior is
   the posterior of its longest prefix, backing off recursively to the whole corpus, so a rare inflection
   inherits the odds of its stem.
2. A single linear scan finds all maximal-scoring segments of a text (Ruzzo and Tompa, ISMB 1999).
3. In ``n`` clean tokens, about ``K n exp(-lambda s)`` segments score above ``s`` by chance, so the top score
   follows an extreme-value distribution (Karlin and Altschul, PNAS 1990). A passage is significant if this
   E-value is small. This normalizes for text length while still detecting short passages in long texts.
4. The surprisal of a text's passages is summed and mapped to a probability by logistic calibration.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    broadcast,
    col,
    desc,
    exp,
    greatest,
    lit,
    log,
    log1p,
    make_valid_utf8,
    transform,
)

from tallywatch.llm.batches import (
    sample_by_hash,
    make_sliced_udf,
    prepare_workers,
    to_struct_array,
    split_batches,
    with_struct_fields,
)
from tallywatch.llm.parcels import factorize_entries
from tallywatch.llm.words import (
    CONTINUATION_BYTES,
    LOW_BYTE_MASKS,
    WHITE_SPACE,
    Words,
    byte_membership_mask,
    mix64,
)
from tallywatch.operators.frames import union_by_name
from tallywatch.scratch import materialize

MAX_EXAMPLES = 100_000
MAX_FEATURES = 1_000_000

# Token prefix lengths in bytes, and the pseudo-count of the prior that each prefix passes to the next level.
PREFIX_BYTES = (3, 4, 5, 6, 7, 8)
PRIOR_WEIGHT = 5.0

# Within an example, a prefix is counted once per distinct token that has it, up to this cap.
MAX_COUNT_PER_EXAMPLE = 4

# Odds use a lower confidence bound at this z-score, and log-odds below the minimum are ignored.
# Weaker signals are mostly noise, or reflect a topic or language with slightly more toxic examples.
WILSON_Z = 3.0
MIN_LOG_ODDS = 0.5

# Per-token penalty on a segment's score. It ends a passage once toxic tokens are about 100 tokens apart.
TOKEN_PENALTY = 0.03

# E-value threshold: the expected number of segments scoring at least as high in a clean text of the same length.
SIGNIFICANCE_LEVEL = 0.05

# Added to the text length, because the extreme-value approximation overstates significance in very short texts.
_LENGTH_MARGIN = 100

_MIN_FEATURE_COUNT = 2
_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
_NON_ASCII_SEPARATOR = r"[^\x00-\x7f\pL\pM\pN]"
_SCAN_DDL = (
    "n_tokens long, passages array<struct<start: long, end: long, log_odds: double>>"
)


class Lexicon(NamedTuple):
    """Toxic and clean counts for each token or prefix, and the toxic fraction of the total count.

    Each count array ends with a zero, which is used for out-of-vocabulary features.
    """

    features: pd.Index
    toxic: np.ndarray
    clean: np.ndarray
    toxic_share: float


@dataclass(frozen=True)
class ToxicityModel:
    """A broadcast lexicon, the Karlin-Altschul ``K`` and ``lambda``, and the logistic calibration coefficients."""

    lexicon: Broadcast
    segments_per_token: float = 1.0
    decay: float = 1.0
    slope: float = 0.0
    intercept: float = 0.0


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Fit a model on the full ``text`` of the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    At most ``max_examples`` labelled documents are sampled by hash, and the lexicon keeps their
    ``max_features`` most frequent tokens and prefixes. These two limits bound the size of all broadcasts.

    Null IDs and other label values are skipped. Texts are deduplicated, and an ID or text with conflicting labels
    is treated as toxic. Unless both classes are present, the model gives all texts the same score.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).where(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    sampled_labels = sample_by_hash(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), max_examples
    )
    labelled = docs.select("doc_id", make_valid_utf8("text").alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = materialize(
        labelled.groupBy("text").agg(F.max("toxic").alias("toxic")), "examples"
    ).rows
    model = ToxicityModel(
        spark.sparkContext.broadcast(_build_lexicon(examples, max_features))
    )

    # Leave-one-out: exclude each example's own counts, so that it is scored like unseen text.
    scans = (
        _with_scanned_passages(
            examples.where(col("toxic") == label), model, left_out=label
        )
        for label in (0, 1)
    )
    scanned = materialize(union_by_name(scans).drop("text"), "scans").rows
    sum_exprs = (
        "sum(n_tokens)",
        "sum(size(passages))",
        "sum(aggregate(passages, 0D, (total, it) -> total + it.log_odds))",
    )
    num_tokens, num_segments, total_log_odds = (
        total or 0
        for total in scanned.where("toxic = 0").selectExpr(*sum_exprs).first()
    )
    # Round to keep scores deterministic, since floating-point sums depend on task order.
    decay = (num_segments + 1) / (round(total_log_odds, 2) + 1)
    model = replace(
        model, segments_per_token=(num_segments + 1) / (num_tokens + 1), decay=decay
    )

    histogram = (
        scanned.groupBy(F.round(_evidence_score(model), 2), "toxic").count().collect()
    )
    slope, intercept = _fit_logistic_calibration(
        *np.array(sorted(histogram), np.float64).reshape(-1, 3).T
    )
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (the probability that the whole ``text`` is toxic), ``n_tokens`` and ``passages``.

    Each passage has ``start`` and ``end`` offsets in code points, its ``log_odds``, and ``expected``, the number
    of segments expected to score at least as high by chance. Only significant passages are listed. Ties go to
    the shorter segment.

    Rows are scored independently with no shuffle, so duplicate rows get identical results. Null or empty
    texts have no passages and get the minimum score. Other columns pass through unless their name collides
    with an added column. Empty input gives empty output.
    """
    probability = 1 / (1 + exp(-model.slope * _evidence_score(model) - model.intercept))
    return _with_scanned_passages(docs, model).withColumns(
        {"score": probability, "passages": _significant_passages(model)}
    )


def find_maximal_segments(
    positions: list[int], scores: list[float], gap_cost: float
) -> list[tuple[int, int, float]]:
    """Return the first position, last position and score of every maximal-scoring segment, in linear time.

    The given positions have positive scores, and all other positions score ``-gap_cost``.
    """
    segments: list[_Segment] = []
    total, previous_end = 0.0, 0
    for position, score in zip(positions, scores, strict=True):
        first = position
        total_before = total - gap_cost * (position - previous_end)
        total = total_before + score
        previous_end = position + 1
        candidate_idx = len(segments) - 1
        while True:
            while candidate_idx >= 0 and segments[candidate_idx].before >= total_before:
                candidate_idx = segments[candidate_idx].lower
            if candidate_idx < 0 or segments[candidate_idx].after >= total:
                break
            merged = segments[candidate_idx]
            del segments[candidate_idx:]
            first = merged.first
            total_before = merged.before
            candidate_idx = merged.lower
        segments.append(_Segment(first, position, total_before, total, candidate_idx))
    return [
        (segment.first, segment.last, segment.after - segment.before)
        for segment in segments
    ]


class _Segment(NamedTuple):
    """A segment's bounds, the cumulative scores around it, and the index of the nearest earlier one with a lower ``before``."""

    first: int
    last: int
    before: float
    after: float
    lower: int


class _TokenFeatures:
    """Hashed features of the distinct lowercased tokens in a batch, or in each text if ``per_text`` is set.

    ``features`` has one row per prefix length and one for whole tokens. ``holders`` lists the indices of the
    tokens long enough for each row, and ``numbers`` maps each word to its token index.
    """

    def __init__(self, texts: pa.Array, per_text: bool) -> None:
        # Both normalization steps preserve code point offsets, so passages map back to the original text.
        self.words = Words(
            pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " "),
            _SEPARATORS,
        )
        hashes = self.words.hashes()
        text_indices = self.words.owners()
        unique_indices, self.numbers = factorize_entries(
            [hashes + text_indices.view(np.uint64) if per_text else hashes]
        )
        self.owners = text_indices[unique_indices]
        prefixes = self.words.chunks(unique_indices)
        lengths = (self.words.ends - self.words.starts)[unique_indices]
        self.features = [
            *(mix64(prefixes & LOW_BYTE_MASKS[size]) for size in PREFIX_BYTES),
            hashes[unique_indices],
        ]
        self.holders = [np.flatnonzero(lengths >= size) for size in (*PREFIX_BYTES, 0)]

    def alike_in_text(
        self, features: np.ndarray, token_indices: np.ndarray
    ) -> np.ndarray:
        """For each selected token, count the tokens in the same text that share its feature."""
        group_ids = pd.factorize(
            features[token_indices] + self.owners[token_indices].view(np.uint64)
        )[0]
        return np.bincount(group_ids)[group_ids]


def _build_lexicon(examples: DataFrame, max_features: int) -> Lexicon:
    counts = examples.mapInArrow(
        _count_features, "feature long, toxic long, total long"
    ).groupBy("feature")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total"))
    frequent = counts.where(col("total") >= _MIN_FEATURE_COUNT).orderBy(
        desc("total"), "feature"
    )
    features, toxic, total = (
        column.to_numpy() for column in frequent.limit(max_features).toArrow().columns
    )
    toxic_share = (toxic.sum() + 1) / (total.sum() + 2)
    toxic, clean = (
        np.append(class_counts, 0).astype(np.float32)
        for class_counts in (toxic, total - toxic)
    )
    return Lexicon(pd.Index(features), toxic, clean, toxic_share)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        tokens = _TokenFeatures(batch["text"], per_text=True)
        labels = batch["toxic"].to_numpy()[tokens.owners]
        for features, token_indices in zip(
            tokens.features, tokens.holders, strict=True
        ):
            weights = np.minimum(
                MAX_COUNT_PER_EXAMPLE / tokens.alike_in_text(features, token_indices), 1
            )
            group_ids, unique_features = pd.factorize(
                features[token_indices].view(np.int64)
            )
            toxic, total = (
                np.rint(np.bincount(group_ids, weights * mask)).astype(np.int64)
                for mask in (labels[token_indices], 1)
            )
            yield pa.record_batch(
                {"feature": unique_features, "toxic": toxic, "total": total}
            )


def _log_odds(
    tokens: _TokenFeatures, lexicon: Lexicon, left_out: int | None
) -> np.ndarray:
    """Return a conservative estimate of how much each distinct token raises the log-odds that a text is toxic."""
    shares = np.full(len(tokens.features[0]), lexicon.toxic_share)
    lower_bounds = shares.copy()
    for features, indices in zip(tokens.features, tokens.holders, strict=True):
        lexicon_indices = lexicon.features.get_indexer(features[indices].view(np.int64))
        clean, toxic = counts = np.stack(
            [lexicon.clean[lexicon_indices], lexicon.toxic[lexicon_indices]]
        )
        if left_out is not None:
            counts[left_out] -= np.minimum(
                tokens.alike_in_text(features, indices), MAX_COUNT_PER_EXAMPLE
            )
        frequent = np.flatnonzero(toxic + clean >= _MIN_FEATURE_COUNT)
        indices, toxic, total = (
            indices[frequent],
            toxic[frequent],
            (toxic + clean)[frequent] + PRIOR_WEIGHT,
        )
        shares[indices] = posterior = (toxic + PRIOR_WEIGHT * shares[indices]) / total
        # A token inherits its stem's lower bound, capped at the token's own posterior.
        lower_bounds[indices] = np.maximum(
            _wilson_lower_bound(posterior, total),
            np.minimum(lower_bounds[indices], posterior),
        )
    log_odds = _logit(lower_bounds.clip(1e-9, 1 - 1e-9)) - _logit(lexicon.toxic_share)
    return np.where(log_odds >= MIN_LOG_ODDS, log_odds, 0)


def _wilson_lower_bound(proportion: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Return the lower bound of the Wilson score interval for a proportion."""
    z2_over_n = WILSON_Z**2 / total
    return (
        proportion
        + z2_over_n / 2
        - np.sqrt(z2_over_n * proportion * (1 - proportion) + z2_over_n**2 / 4)
    ) / (1 + z2_over_n)


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _with_scanned_passages(
    docs: DataFrame, model: ToxicityModel, left_out: int | None = None
) -> DataFrame:
    lexicon = model.lexicon
    scan_udf = make_sliced_udf(
        docs.sparkSession,
        lambda texts: _scan_texts(texts, lexicon.value, left_out),
        _SCAN_DDL,
    )
    return with_struct_fields(docs, scan_udf(make_valid_utf8("text")))


def _scan_texts(
    texts: pa.Array, lexicon: Lexicon, left_out: int | None
) -> pa.StructArray:
    tokens = _TokenFeatures(texts, per_text=left_out is not None)
    words = tokens.words
    scores = _log_odds(tokens, lexicon, left_out)[tokens.numbers] - TOKEN_PENALTY
    positive_indices = np.flatnonzero(scores > 0)
    per_text = (
        positive_indices[start:end]
        for start, end in pairwise(np.searchsorted(positive_indices, words.offsets))
    )
    segments = [
        (offset + first, offset + last, log_odds)
        for offset, indices in zip(words.offsets.tolist(), per_text, strict=False)
        for first, last, log_odds in find_maximal_segments(
            (indices - offset).tolist(), scores[indices].tolist(), TOKEN_PENALTY
        )
    ]
    segment_columns = np.array(segments, np.float64).reshape(-1, 3).T
    first_words, last_words = segment_columns[:2].astype(np.int64)
    text_starts = (
        words.text_offsets[
            np.searchsorted(words.offsets, first_words, side="right") - 1
        ]
        + 1
    )
    byte_offsets = np.stack(
        [text_starts, words.starts[first_words], words.ends[last_words]]
    )
    text_starts, starts, ends = byte_offsets - np.searchsorted(
        np.flatnonzero(byte_membership_mask(words.data, CONTINUATION_BYTES)),
        byte_offsets,
    )
    passages = to_struct_array(
        start=starts - text_starts,
        end=ends - text_starts,
        log_odds=segment_columns[2].copy(),
    )
    per_text = pa.ListArray.from_arrays(
        np.searchsorted(first_words, words.offsets), passages
    )
    return to_struct_array(n_tokens=words.counts, passages=per_text)


def _surprisal(model: ToxicityModel, passage: Column) -> Column:
    """Return the negative log of the passage's E-value in a clean text of the same length."""
    return model.decay * passage["log_odds"] - log(
        model.segments_per_token * (col("n_tokens") + _LENGTH_MARGIN)
    )


def _significant_passages(model: ToxicityModel) -> Column:
    passages = F.filter(
        "passages",
        lambda passage: _surprisal(model, passage) > -math.log(SIGNIFICANCE_LEVEL),
    )
    return transform(
        passages,
        lambda passage: passage.withField("expected", exp(-_surprisal(model, passage))),
    )


def _evidence_score(model: ToxicityModel) -> Column:
    """Return the log-scaled total surprisal of the significant passages, falling back to that of the top segment."""
    total_surprisal = aggregate(
        _significant_passages(model),
        lit(0.0),
        lambda acc, passage: acc + _surprisal(model, passage),
    )
    max_surprisal = array_max(
        transform("passages", lambda passage: _surprisal(model, passage))
    )
    return log1p(greatest(total_surprisal, max_surprisal))


def _fit_logistic_calibration(
    evidence: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept by Newton's method. A weak prior keeps them finite and favours the clean class."""
    inputs = np.stack([evidence, np.ones_like(evidence)])
    prior = np.array([0.0, -1.0])
    l2_penalty = 0.1
    coefficients = prior
    for _ in range(100):
        fitted = (1 + np.tanh(coefficients @ inputs / 2)) / 2
        gradient = inputs @ (counts * (fitted - labels)) + l2_penalty * (
            coefficients - prior
        )
        step = np.linalg.solve(
            inputs * (counts * fitted * (1 - fitted)) @ inputs.T
            + l2_penalty * np.eye(2),
            gradient,
        )
        coefficients = coefficients - step / max(1.0, np.abs(step).max())
    return max(0.0, float(coefficients[0])), float(coefficients[1])
