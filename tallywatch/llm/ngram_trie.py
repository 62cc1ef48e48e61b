"""A compact trie of n-grams with their smoothed probabilities.

Each level stores its nodes sorted by path. ``pointers`` holds the offset of the first successor of each
node in the previous level. ``keys`` holds each node's word id plus the last key before its context,
which makes the whole level monotonic. Both are Elias-Fano encoded, following Pibiri and Venturini,
"Efficient data structures for massive n-gram datasets", SIGIR 2017.
"""

from collections.abc import Mapping

import numpy as np

from tallywatch.llm.elias_fano import EliasFano
from tallywatch.llm.parcels import flag_run_starts
from tallywatch.llm.words import counts_to_offsets

# Sentinel id that terminates a path shorter than the trie's depth.
NO_WORD_ID = 0

type Arrays = Mapping[str, np.ndarray]


def build_trie(
    paths: np.ndarray,
    counts: np.ndarray,
    first_word_counts: np.ndarray,
    discount: float,
    bits: int,
) -> Arrays:
    """Build the trie arrays from distinct paths, given in any order as columns of two or more word ids.

    Every prefix of two or more words must also be a path. ``first_word_counts`` holds the count of each path's
    first word. Each node stores its discounted probability given its context, and a backoff weight equal to the
    probability mass not assigned to its successors.
    """
    order = np.lexsort(paths[::-1])
    paths = paths[:, order]
    counts = counts[order]
    first_word_counts = first_word_counts[order]
    arrays: dict[str, np.ndarray] = {}
    contexts = np.zeros(len(counts), np.int64)
    context_counts = np.ones(1)
    for depth, words in enumerate(paths):
        is_node = flag_run_starts(contexts, words) & (words != NO_WORD_ID)
        parents, ids = contexts[is_node], words[is_node]
        pointers = np.searchsorted(parents, np.arange(len(context_counts) + 1))
        keys = counts_to_offsets(
            np.where(flag_run_starts(parents), ids, np.diff(ids, prepend=0))
        )
        arrays |= _encode_elias_fano(
            f"{depth}.pointers", pointers
        ) | _encode_elias_fano(f"{depth}.keys", keys)

        node_counts = (counts if depth else first_word_counts)[is_node]
        if depth:
            discounted_probs = (node_counts - discount) / context_counts[parents]
            arrays |= quantise(f"{depth}.share", discounted_probs, bits)
            if depth > 1:
                arrays |= quantise(
                    f"{depth - 1}.backoff",
                    1 - np.bincount(parents, discounted_probs, len(context_counts)),
                    bits,
                )
        contexts = np.cumsum(is_node) - 1
        context_counts = node_counts
    return arrays


def walk_trie(arrays: Arrays, paths: np.ndarray) -> np.ndarray:
    """Look up each path to its longest matching prefix. Sorted input is fastest, as adjacent paths share searches.

    Returns two rows for each n-gram length of two or more: the discounted probability (0 if not found)
    and the n-gram's backoff weight as a context (1 if not found).
    """
    max_depth, num_paths = paths.shape
    results = np.tile(np.array([[0], [1]], np.float32), (max_depth - 1, num_paths))
    active = np.arange(num_paths)
    nodes = np.zeros(num_paths, np.int64)
    for depth in range(max_depth):
        has_word = paths[depth][active] != NO_WORD_ID
        active, nodes = active[has_word], nodes[has_word]
        nodes, is_match = _find_successors(arrays, depth, nodes, paths[depth][active])
        active, nodes = active[is_match], nodes[is_match]
        if depth:
            results[2 * depth - 2][active] = dequantise(arrays, f"{depth}.share", nodes)
            if depth < max_depth - 1:
                results[2 * depth - 1][active] = dequantise(
                    arrays, f"{depth}.backoff", nodes
                )
    return results


def _find_successors(
    arrays: Arrays, depth: int, contexts: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's node index among its context's successors, and a mask of the words that were found."""
    pointers = _load_elias_fano(arrays, f"{depth}.pointers")
    keys = _load_elias_fano(arrays, f"{depth}.keys")
    is_new_search = flag_run_starts(contexts, words)
    contexts = contexts[is_new_search]
    words = words[is_new_search]
    is_new_context = flag_run_starts(contexts)
    context_indices = np.cumsum(is_new_context) - 1
    starts = pointers.at(contexts[is_new_context])
    ends = pointers.at(contexts[is_new_context] + 1)

    # Keys have a leading zero, so node i's key is at index i + 1 and a context's base key is at its start offset.
    positions, is_match = keys.successors(keys.at(starts)[context_indices] + words)
    search_indices = np.cumsum(is_new_search) - 1
    return (
        positions[search_indices] - 1,
        (is_match & (positions <= ends[context_indices]))[search_indices],
    )


def quantise(name: str, probabilities: np.ndarray, bits: int) -> Arrays:
    """Quantise probabilities to ``bits``-bit codes, returning the codes and a log-spaced codebook."""
    log_probs = np.log(probabilities)
    step = log_probs.min(initial=-1) / ((1 << bits) - 1)
    codes = np.rint(log_probs / step).astype(np.min_scalar_type((1 << bits) - 1))
    return {
        f"{name}.codes": codes,
        f"{name}.codebook": np.exp(step * np.arange(1 << bits)).astype(np.float32),
    }


def dequantise(arrays: Arrays, name: str, indices: np.ndarray) -> np.ndarray:
    """Decode the probabilities stored by ``quantise`` at the given indices."""
    return arrays[f"{name}.codebook"][arrays[f"{name}.codes"][indices]]


def _encode_elias_fano(name: str, values: np.ndarray) -> dict[str, np.ndarray]:
    return {
        f"{name}.{field}": array
        for field, array in EliasFano.of(values)._asdict().items()
    }


def _load_elias_fano(arrays: Arrays, name: str) -> EliasFano:
    return EliasFano(*(arrays[f"{name}.{field}"] for field in EliasFano._fields))
