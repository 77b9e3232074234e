"""Word-shingle hashing over Arrow string buffers.

The functions here read the UTF-8 bytes of a whole Arrow batch as one NumPy
array and hash every word and every run of words without making Python string
objects.  They are used inside Arrow tasks by operators that compare documents
by their word shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; a longer text is hashed alone.
CHUNK_BYTES = 1 << 18

_RNG = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_FACTORS = _RNG.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Value of each byte once A-Z are lower-cased; white space adds nothing to a word.
_SPACED_VALUES = np.where(_IS_SPACE, np.uint64(0), _BYTE_VALUES[_LOWER])


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser, so that every bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """The first ``n`` powers of the hash base, and of its inverse modulo 2 ** 64."""
    if len(_POWERS[0]) < n:
        for i, base in enumerate((int(_BASE), pow(int(_BASE), -1, 1 << 64))):
            table = np.full(max(n, CHUNK_BYTES * 2), base, dtype=np.uint64)
            table[0] = 1
            _POWERS[i] = np.multiply.accumulate(table)
    return [table[:n] for table in _POWERS]


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the n + 1 offsets of its values; a null is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0]: ends[-1]] if len(ends) else raw[:0], ends - (ends[0] if len(ends) else 0)


def chunks(ends: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive value ranges (first, last) that hold about ``size`` bytes each."""
    first, n = 0, len(ends) - 1
    while first < n:
        last = int(np.searchsorted(ends, ends[first] + size, side="right")) - 1
        last = min(n, max(last, first + 1))
        yield first, last
        first = last


def word_hashes(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the n + 1 word offsets of the values.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
    """
    n = len(ends) - 1
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(n + 1, np.int64)
    inside = ~_IS_SPACE[raw]
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    borders = ends[:-1][ends[:-1] < len(raw)]
    start[borders] = inside[borders]  # a word never runs on into the next text
    starts = np.flatnonzero(start)
    offsets = np.searchsorted(starts, ends)
    if not len(starts):
        return np.zeros(0, np.uint64), offsets
    powers, inverses = _powers(len(raw))
    sums = np.add.reduceat(_SPACED_VALUES[raw] * powers, starts)
    return mix(sums * inverses[starts]), offsets


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``k`` words, and the n + 1 shingle offsets of the values.

    A value with fewer words, but some, has one shingle: its whole word sequence.
    """
    counts = np.diff(offsets)
    total = len(words)
    sums = np.zeros(total, np.uint64)
    for j in range(min(k, total)):
        sums[: total - j] += words[j:] * _WORD_FACTORS[j]
    sizes = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    keep = np.arange(out[-1]) - np.repeat(out[:-1], sizes) + np.repeat(offsets[:-1], sizes)
    result = sums[keep]
    for i in np.flatnonzero((counts > 0) & (counts < k)):
        own = words[offsets[i]: offsets[i + 1]]
        result[out[i]] = (own * _WORD_FACTORS[: len(own)]).sum() + np.uint64(len(own))
    return mix(result), out


def shingle_sets(column: pa.Array, k: int) -> Iterator[np.ndarray]:
    """The sorted distinct ``k``-word shingle hashes of every text, in order."""
    raw, ends = text_buffers(column)
    for first, last in chunks(ends):
        words, offsets = word_hashes(raw[ends[first]: ends[last]], ends[first: last + 1] - ends[first])
        hashes, bounds = shingle_hashes(words, offsets, k)
        for i in range(last - first):
            own = np.sort(hashes[bounds[i]: bounds[i + 1]])
            yield own[np.append(True, own[1:] != own[:-1])] if len(own) > 1 else own


def prefix_sums(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums s and factors f such that (s[b] - s[a]) * f[a] is the same for equal bytes a to b."""
    powers, inverses = _powers(len(raw))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * powers, out=sums[1:])
    return sums, inverses


def byte_run_hashes(raw: np.ndarray, k: int) -> np.ndarray:
    """Hash of the ``k`` bytes from every position on; 0 for the last ``k`` - 1."""
    out = np.zeros(len(raw), np.uint64)
    if len(raw) >= k:
        sums, inverses = prefix_sums(raw)
        out[: len(raw) - k + 1] = mix((sums[k:] - sums[:-k]) * inverses[: len(raw) - k + 1])
    return out
