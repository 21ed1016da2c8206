"""Hashes of words, word shingles and character n-grams, many texts at a time.

Works on the UTF-8 bytes of an Arrow batch with numpy, so no Python object is
made per word. A word is a run of characters outside ``[\\x20\\x09-\\x0D]``;
A-Z count as a-z. Memory is bounded by ``CHUNK`` bytes of text at a time, also
for a text longer than that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE = b" \t\n\x0b\x0c\r"
CHUNK = 1 << 20

_rng = np.random.default_rng(20240607)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_IS_WHITE = np.zeros(256, bool)
_IS_WHITE[list(WHITE)] = True
_BASE = 0x9E3779B97F4A7C15
_MULTIPLIERS = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h = h * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def _chunk_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word in ``data``."""
    up, down = _power_tables(max(len(data), CHUNK))
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_IS_WHITE[data]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[: len(data)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * down[starts])


def _cuts(data: np.ndarray) -> Iterator[np.ndarray]:
    """Parts of one text of about ``CHUNK`` bytes, cut at white space."""
    at = 0
    while len(data) - at > CHUNK:
        white = np.flatnonzero(_IS_WHITE[data[at:at + CHUNK]])
        if len(white):
            end = at + int(white[-1]) + 1
        else:  # one very long word: cut behind it
            rest = np.flatnonzero(_IS_WHITE[data[at:]])
            end = at + int(rest[0]) + 1 if len(rest) else len(data)
        yield data[at:end]
        at = end
    yield data[at:]


def word_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, hashes of all words, words per row) for runs of rows.

    Null texts have no words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = int(np.searchsorted(offsets, offsets[row] + CHUNK, "right")) - 1
        if last <= row:  # longer than a chunk
            parts = [_chunk_words(p)[1] for p in _cuts(data[offsets[row]:offsets[row + 1]])]
            hashes = np.concatenate(parts)
            yield row, hashes, np.array([len(hashes)])
            row += 1
            continue
        last = min(last, len(texts))
        lo, hi = offsets[row], offsets[last]
        # A blank between texts, so that no word spans two of them.
        lengths = np.diff(offsets[row:last + 1])
        spaced = np.full(int(hi - lo) + last - row, 32, np.uint8)
        spaced[np.arange(hi - lo) + np.repeat(np.arange(last - row), lengths)] = data[lo:hi]
        starts, hashes = _chunk_words(spaced)
        bounds = offsets[row:last + 1] - lo + np.arange(last - row + 1)
        yield row, hashes, np.diff(np.searchsorted(starts, bounds))
        row = last


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct, sorted hashes of the ``size``-word shingles of one text.

    A text with fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    if not len(words):
        return words
    k = min(size, len(words))
    n = len(words) - k + 1
    total = np.full(n, k, np.uint64)
    for i in range(k):
        total += words[i:i + n] * _MULTIPLIERS[i]
    return np.unique(mix(total))


def ngram_ids(text: str, sizes: tuple[int, ...], bits: int) -> np.ndarray:
    """Feature numbers below ``2**bits`` of every character n-gram, in text order."""
    chars = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    shift = np.uint32(32 - bits)
    out, rolled = [], np.zeros(len(chars), np.uint32)
    for n in range(1, max(sizes) + 1):
        if len(chars) < n:
            break
        rolled = rolled[:len(chars) - n + 1] * np.uint32(0x01000193) + chars[n - 1:]
        if n in sizes:
            h = (rolled ^ np.uint32(n * 0x9E3779B1 & 0xFFFFFFFF)) * np.uint32(0x85EBCA6B)
            h ^= h >> np.uint32(15)
            out.append((h * np.uint32(0xC2B2AE35)) >> shift)
    return np.concatenate(out).astype(np.int64) if out else np.zeros(0, np.int64)
