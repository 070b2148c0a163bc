"""Hashes of the words of many texts at once.

Texts are taken straight from Arrow's buffers and hashed with numpy, so no Python object is made
for a word. A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return; A-Z count as a-z and all other bytes as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are hashed in runs of about this many bytes, which bounds the memory used besides them.
RUN_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 3
_MASK = (1 << 64) - 1
_BYTE_VALUES = np.random.default_rng(20210101).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


class Words(NamedTuple):
    """The words of the texts numbered ``first`` and up in a batch.

    ``hashes``, ``starts`` and ``ends`` hold one value per word (byte places within its own text);
    the words of the i-th text are those from ``bounds[i]`` to ``bounds[i + 1]``.
    """

    first: int
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits, one to one."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=2)
def _run_powers(base: int) -> np.ndarray:
    return _make_powers(2 * RUN_BYTES, base)


def _make_powers(count: int, base: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _powers(count: int, base: int) -> np.ndarray:
    return _run_powers(base)[:count] if count <= 2 * RUN_BYTES else _make_powers(count, base)


def word_runs(texts: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[Words]:
    """Hash the words of a column of texts, some texts at a time; a null text has no words."""
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], dtype=width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + run_bytes, side="right")) - 1)
        yield _hash_run(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def _hash_run(first: int, data: np.ndarray, offsets: np.ndarray) -> Words:
    letter = ~_IS_SPACE[data]
    begins = letter.copy()
    begins[1:] &= ~letter[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = letter[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        none = np.zeros(0, dtype=np.int64)
        return Words(first, none.astype(np.uint64), none, none, np.zeros(len(offsets), dtype=np.int64))
    # Bytes of spaces add nothing, so the sum from one start to the next is that of the word alone.
    values = _BYTE_VALUES[data] * letter * _powers(len(data), _BASE)
    sums = np.add.reduceat(values, starts)
    inverse = _powers(len(data), pow(_BASE, -1, 1 << 64))
    hashes = mix(sums * inverse[starts])
    closes = letter.copy()
    closes[:-1] &= ~letter[1:]
    final = edges[edges > 0] - 1
    closes[final] = letter[final]
    bounds = np.searchsorted(starts, offsets)
    own = np.repeat(offsets[:-1], np.diff(bounds))
    return Words(first, hashes, starts - own, np.flatnonzero(closes) + 1 - own, bounds)


def span_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the runs of words from each start up to its end; runs may overlap."""
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(hashes * _powers(len(hashes), _BASE), dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * _powers(len(hashes), pow(_BASE, -1, 1 << 64))[starts])


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, and their bounds by text.

    A text with fewer words has one shingle, of all its words; a text without words has none.
    """
    counts = np.diff(bounds)
    full = np.maximum(counts - size + 1, 0)
    wanted = np.where((counts > 0) & (full == 0), 1, full)
    out_bounds = np.concatenate([[0], np.cumsum(wanted)])
    own = np.repeat(np.arange(len(counts)), wanted)
    at = bounds[:-1][own] + np.arange(out_bounds[-1]) - out_bounds[:-1][own]
    out = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        there = at + k < bounds[1:][own]
        word = hashes[np.minimum(at + k, max(len(hashes) - 1, 0))]
        out = np.where(there, out * np.uint64(0xD6E8FEB86659FD93) + word, out + np.uint64(1))
    return mix(out), out_bounds
