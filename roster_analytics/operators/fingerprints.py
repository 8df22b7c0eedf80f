"""Numeric fingerprints for similarity matching of non-null strings.

Spark's array functions would extract a substring at every position, which is quadratic in the
string length and bypasses codegen. These functions are vectorized over an Arrow batch's code points.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array

_SEED = 1
_POLYNOMIAL_BASE = 0x5851F42D4C957F2D


def trigrams(texts: pa.Array) -> pa.Array:
    """Return each string's character trigrams as bigints. Requires at least three characters."""
    codes, offsets = _trigram_codes(texts)
    return pa.ListArray.from_arrays(offsets, codes)


def minhash_bands(texts: pa.Array, bands: int, hashes_per_band: int) -> pa.ListArray:
    """Return one combined MinHash per band for each string. Requires at least one trigram."""
    codes, offsets = _trigram_codes(texts)
    hashes = hash_array(codes).view(np.int64)
    # Multiplying by an odd number permutes the 64-bit values.
    multipliers = (
        np.random.default_rng(_SEED).integers(2**63, size=(bands, hashes_per_band)) | 1
    )
    band_hashes = np.zeros((bands, len(texts)), np.int64)
    for (band, _), multiplier in np.ndenumerate(multipliers):
        band_hashes[band] += np.minimum.reduceat(hashes * multiplier, offsets[:-1])
    return pa.ListArray.from_arrays(
        _offsets(np.full(len(texts), bands)), band_hashes.T.ravel()
    )


def deletion_hashes(texts: pa.Array) -> pa.ListArray:
    """Hash each single-character deletion of a string, followed by the full string."""
    code_points, lengths = _code_points(texts)
    # Append a 0 sentinel to each string; deleting it yields the full string.
    values = np.insert(code_points + 1, np.cumsum(lengths), 0)
    offsets = _offsets(lengths + 1)
    start = np.repeat(offsets[:-1], lengths + 1)
    end = np.repeat(offsets[1:], lengths + 1)
    powers = np.cumprod(np.full(lengths.max() + 1, _POLYNOMIAL_BASE))
    sums = np.cumsum(np.append(0, values * powers[np.arange(len(values)) - start]))
    # Polynomial hash: characters after the deleted one shift down by one power.
    hashes = (sums[:-1] - sums[start]) * _POLYNOMIAL_BASE + (sums[end] - sums[1:])
    return pa.ListArray.from_arrays(offsets, hash_array(hashes).view(np.int64))


def _code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings and the length of each string."""
    encoded = "".join(texts.to_pylist()).encode("utf-32-le")
    return (
        np.frombuffer(encoded, "<u4").astype(np.int64),
        pc.utf8_length(texts).to_numpy(),
    )


def _trigram_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened trigrams, each packed as three 21-bit code points, and per-string offsets."""
    code_points, lengths = _code_points(texts)
    offsets = _offsets(lengths - 2)
    starts = np.arange(offsets[-1]) + 2 * np.repeat(np.arange(len(texts)), lengths - 2)
    return (
        code_points[starts] << 42
        | code_points[starts + 1] << 21
        | code_points[starts + 2],
        offsets,
    )


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(0, lengths), dtype=np.int32)
