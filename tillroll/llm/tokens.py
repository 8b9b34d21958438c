"""Words of many texts at once, as numpy arrays of 64-bit hashes.

Words are runs of bytes other than space and U+0009 to U+000D. All arithmetic is modulo 2^64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GAP = np.zeros(256, dtype=bool)
GAP[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: For split_words: A-Z as a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BASE = 0x9E3779B97F4A7C15

#: Texts are handled in slices of about this many bytes, which bounds the memory of a task.
SLICE_BYTES = 1 << 21


@lru_cache(maxsize=4)
def _powers_upto(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _powers(base: int, count: int) -> np.ndarray:
    return _powers_upto(base, 1 << max(16, int(count).bit_length()))[:count]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of ``h`` (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def span_hashes(values: np.ndarray, begin: np.ndarray, end: np.ndarray, base: int = BASE) -> np.ndarray:
    """The hash of each stretch ``values[begin:end]``, equal for equal stretches anywhere."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(base, len(values)), out=sums[1:])
    return mix((sums[end] - sums[begin]) * _powers(pow(base, -1, 1 << 64), len(sums))[begin])


@dataclass(frozen=True)
class Words:
    """The words of some texts: ``first[i]:first[i + 1]`` are those of text ``i``."""

    data: np.ndarray  # the bytes of all texts
    offsets: np.ndarray  # where each text begins in data
    begin: np.ndarray  # of each word in data
    end: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data.astype(np.uint64) + np.uint64(1), self.begin, self.end)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def runs(self, length: int) -> np.ndarray:
        """The words at which ``length`` words of one text begin."""
        left = np.repeat(self.first[1:], self.counts()) - np.arange(len(self.begin))
        return np.flatnonzero(left >= length)


def split_words(texts: pa.Array, translate: np.ndarray | None = None) -> Words:
    """The words of ``texts``, after replacing each byte by its entry in ``translate``; a NULL has none."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, places, content = texts.buffers()
    offsets = np.frombuffer(places, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(content, np.uint8)[offsets[0] : offsets[-1]] if content else np.zeros(0, np.uint8)
    offsets -= offsets[0]
    if translate is not None:
        data = translate[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~GAP[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    begin = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
    end = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
    return Words(data, offsets, begin, end, np.searchsorted(begin, offsets))


def slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """``texts`` in pieces of about ``slice_bytes`` (one text at least), each with its first row."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    piece = np.cumsum(sizes) // slice_bytes
    cuts = np.flatnonzero(np.diff(piece, prepend=-1)) if len(piece) else np.zeros(0, dtype=np.int64)
    for first, last in zip(cuts, [*cuts[1:], len(texts)]):
        yield int(first), texts.slice(first, last - first)
