"""Words of many texts at once, as numpy arrays over the UTF-8 bytes that Arrow holds.

No Python object is made per word. A word is named by a 64-bit polynomial hash, so equal words
have equal names and different words practically never do.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes handled at a time; a longer text is handled whole, alone.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

_codes = np.arange(256)
SPACES = (_codes == 32) | ((_codes >= 9) & (_codes <= 13))
#: Bytes of words split at ASCII white space.
NOT_SPACE = ~SPACES
#: Bytes of words made of letters and digits; every byte of a non-ASCII character counts as one.
ALPHANUMERIC = (_codes >= 128) | np.array([chr(c).isalnum() for c in range(256)])


class Slice(NamedTuple):
    """Texts ``first`` to ``first + len(bounds) - 1``, one after the other in ``data``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """For each word: its text within the slice, and where it starts and ends in the slice."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """The bytes of whole texts, about ``size`` at a time. A null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        last = min(last, len(texts))
        yield Slice(first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def lower(data: np.ndarray) -> np.ndarray:
    """Lower case for ASCII and for the two-byte letters À to Þ; other letters stay."""
    out = data + 32 * ((data >= 65) & (data <= 90)).astype(np.uint8)
    after = np.flatnonzero(data[:-1] == 0xC3) + 1
    after = after[(data[after] >= 0x80) & (data[after] <= 0x9E) & (data[after] != 0x97)]
    out[after] += 32
    return out


def words(data: np.ndarray, bounds: np.ndarray, of: np.ndarray) -> Words:
    """Maximal runs of the bytes for which ``of`` is true, never across two texts."""
    inside = of[data]
    before = np.empty_like(inside)
    before[:1], before[1:] = False, inside[:-1]
    before[bounds[:-1][bounds[:-1] < len(data)]] = False
    start = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:], after[:-1] = False, inside[1:]
    after[bounds[1:][bounds[1:] > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    return Words(np.searchsorted(bounds, start, "right") - 1, start, end)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for base in (_BASE, _INVERSE):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Hasher:
    """Hashes of any stretches of ``data``, each in constant time after one pass."""

    def __init__(self, data: np.ndarray) -> None:
        size = 1 << max(20, int(len(data)).bit_length())
        powers, self._back = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._back[start])
