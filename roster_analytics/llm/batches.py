"""Array helpers for the code that runs inside tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
_BYTES_PER_ROW = 128

TextKernel = Callable[[pa.Array], pa.Array]


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of whole rows with about `limit` bytes each, which bound a kernel's working memory."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _BYTES_PER_ROW
    )
    starts = np.flatnonzero(run_start_mask(lengths_to_offsets(sizes)[:-1] // limit))
    return (slice(*ends) for ends in pairwise([*starts.tolist(), len(texts)]))


def apply_text_kernel(
    text: Column | str, load: Callable[[], TextKernel], returns: str
) -> Column:
    """A column that a kernel computes from slices of texts, with null read as the empty text.

    `load` builds the kernel once per task.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = load()
        for texts in batches:
            for rows in iter_text_slices(texts):
                yield kernel(texts[rows].fill_null(""))

    # Without this mark, a filter on the result would make the optimizer compute it twice.
    return F.arrow_udf(run, returns).asNondeterministic()(text)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words between ASCII white space, in order, and the row that each belongs to."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    rows = np.repeat(
        np.arange(len(texts), dtype=np.int32), lists.value_lengths().fill_null(0)
    )
    filled = pc.binary_length(words).to_numpy() > 0
    return words.dictionary_encode().filter(filled), rows[filled]


def to_code_points(text: str) -> np.ndarray:
    """A text as an array with one number per character."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of `arange(start, start + length)` over all pairs."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


class CharacterLookupTable:
    """A function of characters, applied to arrays of code points and tabulated as they turn up."""

    def __init__(self, function: Callable[[str], int], dtype: type):
        self._function = function
        self._values = np.empty(0, dtype)

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        unseen = range(len(self._values), int(codes.max(initial=0)) + 1)
        if unseen:
            added = np.fromiter(
                map(self._function, map(chr, unseen)), self._values.dtype
            )
            self._values = np.concatenate([self._values, added])
        return self._values.take(codes)
