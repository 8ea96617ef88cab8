"""Hash the words of whole texts with numpy; runs of words become 64-bit shingles."""

from __future__ import annotations

import numpy as np

#: Bytes that separate words: space and the controls tab to carriage return.
SEPARATORS = b" \t\n\v\f\r"

_random = np.random.default_rng(20240229)
_BYTE = _random.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _random.integers(0, 1 << 63, 4096, np.uint64) * np.uint64(2) + np.uint64(1)
_WORD = _random.integers(0, 1 << 63, 4096, np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.isin(np.arange(256), list(SEPARATORS))
_LOWERED = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[str | None], lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and where each text's words begin (one more entry ends the last)."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join([*raw, b""]), np.uint8)
    space = _IS_SPACE[data]
    begins = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    edges = np.cumsum([0, *(len(r) + 1 for r in raw)])
    first = np.searchsorted(begins, edges)
    if not len(begins):
        return np.zeros(0, np.uint64), first
    letters = np.flatnonzero(~space)
    lengths = np.add.reduceat(~space, begins, dtype=np.int64)
    starts = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(starts, lengths)
    used = data[letters]
    value = _BYTE[_LOWERED[used] if lower else used] * _PLACE[place & 4095]
    if lengths.max() > 4096:
        value *= (2 * (place >> 12) + 1).astype(np.uint64)
    return mix(np.add.reduceat(value, starts) + lengths.astype(np.uint64)), first


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words."""
    count = max(0, len(words) - length + 1)
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total += words[i : i + count] * _WORD[i]
    return mix(total)


def shingle_sets(texts: list[str | None], length: int) -> list[np.ndarray]:
    """Each text's distinct runs of ``length`` lower-cased words, sorted.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    words, first = word_hashes(texts, lower=True)
    runs = run_hashes(words, length)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= length:
            sets.append(np.unique(runs[a : b - length + 1]))
        else:
            sets.append(run_hashes(words[a:b], b - a) if b > a else runs[:0])
    return sets
