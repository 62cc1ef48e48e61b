"""Byte-pair encoding (BPE) and decoding using vocabulary files from the ``tokenizers`` library.

Two bytes that are never adjacent in any vocabulary token cannot be merged into one token, so the position
between them is a guaranteed token boundary. Words are split at these boundaries into independent fragments.
All fragments in a batch are then merged with vectorized operations, and their tokens are concatenated.
"""

import json
import os
import re
import string
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column, SparkSession

from tallywatch.llm.batches import BLOCK_BYTES, make_sliced_udf
from tallywatch.llm.words import (
    flatten_to_bytes,
    byte_membership_mask,
    counts_to_offsets,
)

# Limit the file size because the vocabulary is broadcast.
MAX_FILE_BYTES = 64 << 20

# Vocabulary files map printable Latin-1 bytes to themselves, and all other bytes to code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF_CHARACTER = dict(
    enumerate((byte for byte in range(256) if byte not in _PRINTABLE), start=0x100)
)

# Pre-tokenizer regex used by vocabularies with an end-of-word suffix.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# A run of these letters is a single word for every supported pre-tokenizer, and normalization can only lowercase it.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿЀ-џ]+$"

# Possible UTF-8 lead bytes of a whitespace character.
_WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"

_NO_MERGE = np.iinfo(np.int32).max
_UNKNOWN_RANK = -1


class BytePairCodec:
    """Column functions for BPE encoding and decoding that exactly match ``tokenizers`` for a given file.

    Only byte-level vocabularies are supported, with or without an end-of-word suffix; other files are rejected.
    No special tokens are added, but any that appear in the text are encoded to their ids and kept when decoding.
    Truncation and padding are not applied, so texts of any length are encoded in full.

    Each value is processed independently, without a shuffle. Duplicate rows therefore give identical results,
    empty input gives empty output, and the names of other columns do not matter.
    """

    def __init__(self, spark: SparkSession, file: str | os.PathLike) -> None:
        self._spark = spark
        self.vocabulary = spark.sparkContext.broadcast(Vocabulary.read(file))

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of token ids. Null or empty text yields an empty array."""
        vocab_bc = self.vocabulary
        return make_sliced_udf(
            self._spark,
            lambda texts: vocab_bc.value.encode(texts),
            "array<int>",
            BLOCK_BYTES,
        )(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids, skipping null and unknown ids. A null array yields an empty string."""
        vocab_bc = self.vocabulary
        return make_sliced_udf(
            self._spark, lambda id_lists: vocab_bc.value.decode(id_lists), "string"
        )(ids)


@dataclass
class Vocabulary:
    """Lookup tables built from a vocabulary file.

    ``symbols`` maps each byte to its token id, both within a word and at the end of one. ``joinable`` flags the
    byte pairs that are adjacent in some token. ``pairs`` and ``merged`` list the merges in rank order.
    """

    symbols: np.ndarray
    joinable: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    special_ids: dict[str, int]
    spellings: pa.Array
    decodes_bytes: bool
    splitter: tokenizers.Tokenizer

    @classmethod
    def read(cls, file: str | os.PathLike) -> "Vocabulary":
        """Load a vocabulary from a ``tokenizers`` JSON file."""
        if Path(file).stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{file} is too large for a vocabulary.")
        config = json.loads(Path(file).read_text(encoding="utf-8"))
        _validate_tokenizer_config(config)
        vocab = config["model"]["vocab"]
        word_suffix = config["model"].get("end_of_word_suffix") or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        left, right, merged = (
            np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int64)
            .reshape(-1, 3)
            .T
        )
        rank_by_id = np.full(max(vocab.values()) + 1, -1)
        rank_by_id[merged] = np.arange(len(merged))
        if (
            np.maximum(rank_by_id[left], rank_by_id[right]) > np.arange(len(merged))
        ).any():
            raise ValueError(
                "Unsupported vocabulary: a merge uses a token that a later merge makes."
            )

        joinable = np.zeros((256, 256), np.bool_)
        for left_token, right_token in merges:
            joinable[
                _token_to_bytes(left_token)[-1], _token_to_bytes(right_token)[0]
            ] = True
        alphabet = sorted(
            map(chr, [*_PRINTABLE, *_BYTE_OF_CHARACTER]), key=_token_to_bytes
        )
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        decodes_bytes = config["decoder"] is not None
        bytes_by_id = {
            token_id: _token_to_bytes(token) if decodes_bytes else token.encode()
            for token, token_id in vocab.items()
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in special_ids.items()
        }
        splitter_config = config | {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        return cls(
            symbols=np.array(
                [
                    [vocab[char + suffix] for char in alphabet]
                    for suffix in ("", word_suffix)
                ],
                np.int32,
            ),
            joinable=joinable,
            pairs=pd.Index(left << 32 | right),
            merged=merged.astype(np.int32),
            special_ids=special_ids,
            spellings=pa.array(
                [bytes_by_id.get(token_id) for token_id in range(max(bytes_by_id) + 2)],
                pa.binary(),
            ),
            decodes_bytes=decodes_bytes,
            splitter=tokenizers.Tokenizer.from_str(json.dumps(splitter_config)),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Chunks are deduplicated so each distinct chunk is encoded only once."""
        chunks, chunk_offsets = self._chunks(texts)
        chunk_dict = chunks.dictionary_encode()
        words = self._words(chunk_dict.dictionary)
        ids = _concat_lists(
            self._encode_words(words.flatten()),
            counts_to_offsets(words.value_lengths().to_numpy()),
        )
        return _concat_lists(ids.take(chunk_dict.indices), chunk_offsets)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each id list by concatenating token bytes, or joining tokens with spaces if there is no decoder."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self.spellings) - 1
        tokens = self.spellings.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        offsets = counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        offsets -= np.searchsorted(
            pc.indices_nonzero(tokens.is_null()).to_numpy(), offsets
        )
        valid_tokens = pa.ListArray.from_arrays(offsets, tokens.drop_null())
        joined = pc.binary_join(valid_tokens, b"" if self.decodes_bytes else b" ")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def fragment_starts(self, data: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that start a word or can never merge with the preceding byte."""
        is_start = np.ones(len(data), np.bool_)
        is_start[1:] = ~self.joinable[data[:-1], data[1:]]
        is_start[word_offsets[:-1]] = True
        return is_start

    def _chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at safe word boundaries: before a word's leading space, and between a letter and punctuation."""
        data, text_offsets = flatten_to_bytes(texts)
        punctuation = set(string.punctuation).difference(*self.special_ids)
        is_boundary = np.zeros(len(data) + 1, np.bool_)
        is_boundary[:-2] = (
            byte_membership_mask(data, b" ")[:-1]
            & ~byte_membership_mask(data, _WHITESPACE_LEAD_BYTES)[1:]
        )
        is_boundary[1:-1] |= (
            byte_membership_mask(data, string.ascii_letters.encode())[:-1]
            & byte_membership_mask(data, map(ord, punctuation))[1:]
        )
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        chunks = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )
        return chunks, np.searchsorted(offsets, text_offsets)

    def _words(self, chunks: pa.Array) -> pa.ListArray:
        """Return each chunk's normalized words as bytes. Chunks that are a single plain word skip the pre-tokenizer."""
        is_plain = pc.match_substring_regex(chunks, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain_words = chunks.filter(is_plain)
        (probe,) = self._split(" A")
        plain_words = (
            plain_words
            if probe.startswith(b" ")
            else pc.ascii_ltrim_whitespace(plain_words)
        )
        plain_words = (
            plain_words if probe.endswith(b"A") else pc.utf8_lower(plain_words)
        )
        other_chunks = chunks.filter(~is_plain).cast(pa.binary()).to_pylist()
        word_lists = [
            pa.ListArray.from_arrays(
                np.arange(len(plain_words) + 1), plain_words.cast(pa.binary())
            ),
            pa.array(
                [self._split(chunk.decode(errors="replace")) for chunk in other_chunks],
                pa.list_(pa.binary()),
            ),
        ]
        return pa.concat_arrays(word_lists).take(
            np.argsort(np.argsort(~is_plain, kind="stable"))
        )

    @cached_property
    def _special_tokens(self) -> re.Pattern:
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    def _split(self, chunk: str) -> list[bytes]:
        normalizer, words = self.splitter.normalizer, []
        for part in self._special_tokens.split(chunk):
            if part in self.special_ids:
                words.append(part.encode())
            else:
                normalized = (
                    normalizer.normalize_str(part) if normalizer is not None else part
                )
                words += [
                    _token_to_bytes(word)
                    for word, _ in self.splitter.pre_tokenizer.pre_tokenize_str(
                        normalized
                    )
                ]
        return words

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        raw_bytes, offsets = flatten_to_bytes(words)
        data = np.frombuffer(raw_bytes, np.uint8)
        symbols = self.symbols[0][data]
        symbols[offsets[1:] - 1] = self.symbols[1][data[offsets[1:] - 1]]
        tokens = self._merge_fragments(symbols, self.fragment_starts(data, offsets))
        for special_token, token_id in self.special_ids.items():
            for word_idx in pc.indices_nonzero(
                pc.equal(words, special_token.encode())
            ).to_pylist():
                tokens[offsets[word_idx] : offsets[word_idx + 1]] = -1
                tokens[offsets[word_idx]] = token_id
        positions = np.flatnonzero(tokens >= 0)
        return pa.ListArray.from_arrays(
            np.searchsorted(positions, offsets), tokens[positions]
        )

    def _merge_fragments(self, symbols: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Apply BPE merges and return the id of the token starting at each byte, or -1 if none starts there.

        Each iteration applies the lowest-ranked merge in every fragment. Fragments with no merges left are
        removed from the working set.
        """
        tokens = np.full(len(symbols), -1, np.int32)
        positions = np.arange(len(symbols), dtype=np.int32)
        ranks = np.full(len(symbols), _UNKNOWN_RANK, np.int32)
        while len(symbols):
            start_idx = np.flatnonzero(is_start)
            ranks[start_idx - 1] = _NO_MERGE
            unranked_idx = np.flatnonzero(ranks == _UNKNOWN_RANK)
            pair_ranks = self.pairs.get_indexer(
                symbols[unranked_idx].astype(np.int64) << 32 | symbols[unranked_idx + 1]
            )
            ranks[unranked_idx] = np.where(pair_ranks < 0, _NO_MERGE, pair_ranks)

            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, start_idx),
                np.diff(start_idx, append=len(ranks)),
            )
            is_active = min_ranks != _NO_MERGE
            done_idx = np.flatnonzero(~is_active)
            tokens[positions[done_idx]] = symbols[done_idx]
            left_idx = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[left_idx] = self.merged[ranks[left_idx]]
            ranks[left_idx] = ranks[left_idx - 1] = _UNKNOWN_RANK
            is_active[left_idx + 1] = False
            keep_idx = np.flatnonzero(is_active)
            symbols = symbols[keep_idx]
            positions = positions[keep_idx]
            ranks = ranks[keep_idx]
            is_start = is_start[keep_idx]
        return tokens


def _drop_overlapping_pairs(left_idx: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, in each run of overlapping pairs (such as a repeated letter)."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(left_idx, prepend=-2) > 1, left_idx, 0)
    )
    return left_idx[(left_idx - run_starts) & 1 == 0]


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists in each range defined by ``offsets`` into a single list."""
    return pa.ListArray.from_arrays(lists.offsets.to_numpy()[offsets], lists.values)


def _token_to_bytes(spelling: str) -> bytes:
    return spelling.translate(_BYTE_OF_CHARACTER).encode("latin-1")


def _validate_tokenizer_config(config: dict) -> None:
    """Raise ``ValueError`` for configs where splitting at spaces and punctuation could change the tokenization."""

    def get_steps(component: dict | None, steps_key: str) -> list[dict]:
        return component.get(steps_key, [component]) if component else []

    def matches(step: dict, **expected: object) -> bool:
        return expected.items() <= step.items()

    model = config["model"]
    model_ok = model["type"] == "BPE" and not any(
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
    )
    normalizer_ok = all(
        step["type"] in ("NFC", "Lowercase")
        or matches(step, pattern={"Regex": r"\s+"}, content=" ")
        for step in get_steps(config["normalizer"], "normalizers")
    )
    match get_steps(config["pre_tokenizer"], "pretokenizers"):
        case [single_step]:
            pre_tokenizer_ok = matches(
                {"use_regex": True} | single_step,
                type="ByteLevel",
                add_prefix_space=False,
                use_regex=True,
            )
        case [split_step, byte_level_step]:
            pre_tokenizer_ok = matches(
                split_step,
                pattern={"Regex": _WORD_PATTERN},
                behavior="Removed",
                invert=True,
            )
            pre_tokenizer_ok &= matches(
                byte_level_step, type="ByteLevel", add_prefix_space=False
            )
        case _:
            pre_tokenizer_ok = False
    added_tokens_ok = all(
        re.fullmatch(r"<[!-~]*[a-z][!-~]*>", token["content"])
        and matches(
            token, single_word=False, lstrip=False, rstrip=False, normalized=False
        )
        for token in config["added_tokens"]
    )
    decoder_ok = config["decoder"] is None or config["decoder"]["type"] == "ByteLevel"
    checks = {
        "model": model_ok,
        "normalizer": normalizer_ok,
        "pre_tokenizer": pre_tokenizer_ok,
        "added_tokens": added_tokens_ok,
        "decoder": decoder_ok,
    }
    if unsupported := [name for name, supported in checks.items() if not supported]:
        raise ValueError(f"Unsupported vocabulary: see its {', '.join(unsupported)}.")
