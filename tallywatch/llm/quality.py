"""Quality rules that filter a document line by line, then accept or reject it based on how much was removed."""

from collections.abc import Callable, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from tallywatch.llm.batches import make_sliced_udf, to_struct_array, with_struct_fields
from tallywatch.llm.parcels import factorize_entries, flag_run_starts
from tallywatch.llm.words import (
    CONTINUATION_BYTES,
    Words,
    count_flags_per_range,
    window_coverage_mask,
    byte_membership_mask,
    counts_to_offsets,
    window_start_indices,
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_REMOVED_RATIO = 0.5

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

# Longer lines count as paragraphs: they are never flagged as notices and may end with an incomplete sentence.
SHORT_LINE_WORDS = 20

# RE2 patterns for sentence endings (with any closing quotes), navigation menus and boilerplate site notices.
_SENTENCE_END = r"""[.!?…。！？؟।]["'”’»)\]]*"""
_MENU_PATTERN = r"^(\s*(\S+\s+){1,4}[|»›>·•]\s){2}|^\s*(\S+\s+){1,4}\|(\s+\S+){0,4}\s*$"
_NOTICE_PATTERN = (
    r"(?i)all rights reserved|©|privacy policy|terms of (use|service)|uses? cookies|cookie (policy|settings)"
    r"|enable javascript|lorem ipsum|click here|skip to (main )?content|subscribe to our|follow us on|share this"
)


class Lines:
    """Splits a batch of texts into lines and computes the per-line metrics used by the quality rules."""

    def __init__(self, texts: pa.Array) -> None:
        split = pc.split_pattern(texts.fill_null(""), "\n")
        self.texts = split.flatten()
        self.per_document = split.value_lengths().to_numpy()
        self.words = Words(self.texts)
        self.word_numbers = np.unique_inverse(self.words.hashes()).inverse_indices
        self.n_words = self.words.counts
        self.n_symbols = count_flags_per_range(
            byte_membership_mask(self.words.data, SYMBOLS), self.words.text_offsets
        )
        word_bytes = np.diff(
            counts_to_offsets(self.words.ends - self.words.starts)[self.words.offsets]
        )
        self.n_chars = word_bytes - count_flags_per_range(
            byte_membership_mask(self.words.data, CONTINUATION_BYTES),
            self.words.text_offsets,
        )

    def matching(self, pattern: str, mask: np.ndarray | None = None) -> np.ndarray:
        """Flag lines that contain ``pattern``. If ``mask`` is given, only the lines it selects are searched."""
        matches = np.ones(len(self.texts), np.bool_) if mask is None else mask.copy()
        matches[matches] = pc.match_substring_regex(
            self.texts.filter(matches), pattern
        ).to_numpy(zero_copy_only=False)
        return matches


def unpunctuated(lines: Lines) -> np.ndarray:
    """Flag lines that do not end in terminal punctuation, ``:`` or ``;``, except paragraphs containing a sentence."""
    unterminated = ~lines.matching(rf"({_SENTENCE_END}|[:;])\s*$")
    return unterminated & ~lines.matching(
        rf"{_SENTENCE_END}\s", unterminated & (lines.n_words > SHORT_LINE_WORDS)
    )


def navigation(lines: Lines) -> np.ndarray:
    """Flag menus and breadcrumbs: short items separated by pipes, arrows or bullets."""
    return lines.matching(_MENU_PATTERN)


def notice(lines: Lines) -> np.ndarray:
    """Flag short boilerplate lines about copyright, cookies, JavaScript or social sharing."""
    return lines.matching(_NOTICE_PATTERN, lines.n_words <= SHORT_LINE_WORDS)


def symbols(lines: Lines) -> np.ndarray:
    """Flag lines where more than 10% of the characters are symbols."""
    return 10 * lines.n_symbols > lines.n_chars


def shouting(lines: Lines) -> np.ndarray:
    """Flag all-uppercase lines with more than one word."""
    return pc.utf8_is_upper(lines.texts).to_numpy(zero_copy_only=False) & (
        lines.n_words > 1
    )


def stutter(lines: Lines) -> np.ndarray:
    """Flag lines where more than half of the words repeat the previous word."""
    return (
        2
        * count_flags_per_range(
            ~flag_run_starts(lines.word_numbers, lines.words.owners()),
            lines.words.offsets,
        )
        > lines.n_words
    )


def duplicate(lines: Lines) -> np.ndarray:
    """Flag lines that duplicate an earlier line in the same document."""
    doc_indices = np.repeat(np.arange(len(lines.per_document)), lines.per_document)
    keys = (
        doc_indices * len(lines.texts)
        + lines.texts.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = np.ones(len(keys), np.bool_)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_duplicate


type LineRules = Mapping[str, Callable[[Lines], np.ndarray]]

LINE_RULES = {
    rule.__name__: rule
    for rule in (
        unpunctuated,
        navigation,
        notice,
        symbols,
        shouting,
        stutter,
        duplicate,
    )
}


def apply_quality_rules(
    docs: DataFrame,
    rules: LineRules = LINE_RULES,
    max_removed_ratio: float = MAX_REMOVED_RATIO,
    min_words: int = MIN_WORDS,
    max_repeated_percent: int = MAX_REPEATED_PERCENT,
) -> DataFrame:
    """Remove the lines of ``text`` that fail a rule, and flag whether each document should be kept.

    Words are delimited by ASCII whitespace. Lines with no words never fail. Adds these columns:

    * ``clean_text``: the lines that passed. ``failed_lines``: the number of failed lines per rule.
    * ``word_chars``: the number of code points in words. ``lost_chars``: how many of those are in failed lines.
    * ``n_words``, ``n_symbols``, ``n_dup_lines``, and ``n_repeat_words``: the number of words covered by
      trigrams that occur more than once in the text. All four are computed before cleaning.
    * ``base_failed``: the document has too few words or too many repeated words.
    * ``kept``: the base checks passed and at most ``max_removed_ratio`` of the characters were removed.

    Each row is evaluated independently, without truncation or a shuffle, so duplicate rows get identical results.
    Null text is treated as empty: all metrics are 0 and the document is rejected. A ratio exactly at its threshold
    passes. Other columns pass through unless they share a name with an added column. Empty input gives empty output.
    """
    schema = (
        "clean_text string, failed_lines map<string, long>, word_chars long, lost_chars long, "
        "n_words long, n_symbols long, n_dup_lines long, n_repeat_words long"
    )
    clean_udf = make_sliced_udf(docs.sparkSession, partial(_clean, dict(rules)), schema)
    metrics_df = with_struct_fields(docs, clean_udf(make_valid_utf8("text")))
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeated_percent * n_words
    )
    within_removal_limit = col("lost_chars") <= max_removed_ratio * col("word_chars")
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_removal_limit}
    )


def _clean(rules: LineRules, texts: pa.Array) -> pa.StructArray:
    lines = Lines(texts)
    offsets = counts_to_offsets(lines.per_document)
    has_words = lines.n_words > 0
    failures = np.array(
        [rule(lines) & has_words for rule in rules.values()], np.bool_
    ).reshape(len(rules), len(has_words))
    failed = failures.any(axis=0)

    def sum_per_doc(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, offsets[:-1], axis=-1, dtype=np.int64)

    passed_lines = pa.ListArray.from_arrays(
        counts_to_offsets(sum_per_doc(~failed)), lines.texts.filter(~failed)
    )
    rule_names = pa.array(list(rules) * len(texts), pa.string())
    return to_struct_array(
        clean_text=pc.binary_join(passed_lines, pa.scalar("\n", texts.type)),
        failed_lines=pa.MapArray.from_arrays(
            np.arange(len(texts) + 1) * len(rules),
            rule_names,
            sum_per_doc(failures).T.ravel(),
        ),
        word_chars=sum_per_doc(lines.n_chars),
        lost_chars=sum_per_doc(lines.n_chars * failed),
        n_words=sum_per_doc(lines.n_words),
        n_symbols=sum_per_doc(lines.n_symbols),
        n_dup_lines=sum_per_doc(duplicate(lines) & has_words),
        n_repeat_words=_count_repeated_words(
            lines.word_numbers, lines.words.offsets[offsets]
        ),
    )


def _count_repeated_words(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    starts = window_start_indices(offsets, REPEAT_WINDOW)
    doc_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    _, ngram_ids = factorize_entries(
        [doc_indices[starts], *(word_ids[starts + i] for i in range(REPEAT_WINDOW))]
    )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    return count_flags_per_range(
        window_coverage_mask(repeated_starts, REPEAT_WINDOW, len(word_ids)), offsets
    )
