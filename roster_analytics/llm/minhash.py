"""Vectorized word shingling and MinHash signatures."""

from collections.abc import Sequence
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from roster_analytics.llm.batches import lengths_to_offsets, run_start_mask, split_words

COORDINATE_BITS = 8

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `width` words as sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `width` words
    produces a single shingle, and a text without words produces none.
    """
    words, row_indices = split_words(pc.ascii_lower(texts))
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so short texts form a full shingle and no shingle spans two texts.
    word_counts = np.bincount(row_indices, minlength=len(texts))
    padding = width - 1
    starts = lengths_to_offsets(word_counts + padding)
    padded_hashes = np.zeros(starts[-1] + padding, np.uint64)
    padded_hashes[np.arange(len(row_indices)) + row_indices * padding] = hashes[
        words.indices.to_numpy()
    ]
    shingles = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        shingles ^= shingles >> np.uint64(32)
        shingles *= _GOLDEN_RATIO
        shingles += padded_hashes[shift : shift + len(shingles)]

    stops = starts[:-1] + np.maximum(word_counts - padding, word_counts > 0)
    sorted_shingles = (
        np.sort(shingles[start:stop]) for start, stop in zip(starts, stops)
    )
    return [values[run_start_mask(values)] for values in sorted_shingles]


def compute_signatures(
    shingle_sets: Sequence[np.ndarray], coordinates: int
) -> np.ndarray:
    """Compute a MinHash signature of `coordinates` keys for each shingle set.

    A key packs a coordinate-value pair into 64 bits. Two sets have the same key at a coordinate
    with a probability equal to their Jaccard similarity. An empty set's signature is meaningless.
    """
    sizes = np.fromiter(map(len, shingle_sets), np.int64, len(shingle_sets))
    non_empty = sizes > 0
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    shingles = np.concatenate(shingle_sets) | np.uint64(1)
    seeds = [xxhash.xxh3_64_intdigest(b"", seed) | 1 for seed in range(coordinates)]
    min_hashes = np.zeros((coordinates, len(shingle_sets)), np.uint64)
    min_hashes[:, non_empty] = [
        np.minimum.reduceat(shingles * np.uint64(seed), starts) for seed in seeds
    ]
    keys = min_hashes.T << np.uint64(COORDINATE_BITS) | np.arange(
        coordinates, dtype=np.uint64
    )
    return np.ascontiguousarray(keys).view(np.int64)


def required_collisions(similarity: float, coordinates: int, miss_rate: float) -> int:
    """Return the number of signature keys that a candidate pair must share.

    This is the highest threshold whose false negative rate at `similarity` is at most `miss_rate`.
    """
    probabilities = (
        comb(coordinates, k) * similarity**k * (1 - similarity) ** (coordinates - k)
        for k in range(coordinates)
    )
    return sum(
        miss_probability <= miss_rate for miss_probability in accumulate(probabilities)
    )
