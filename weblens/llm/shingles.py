"""Sets of hashed word n-grams, made for many texts at once."""

import numpy as np

_MIX = np.uint64(0xBF58476D1CE4E5B9)
_BASE = 0x9E3779B97F4A7C15 | 1
_LETTERS = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_PLACES = np.random.default_rng(12).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
#: Bytes of text that are hashed in one go.
CHUNK = 1 << 20


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(30))) * _MIX
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo 2^64."""
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word between ASCII white space."""
    space = (data == 32) | ((data - 9).astype(np.uint8) < 5)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LETTERS[data] * powers(_BASE, len(data)), dtype=np.uint64)])
    back = powers(pow(_BASE, -1, 2**64), len(data) + 1)
    return starts, mixed((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of all n-grams of ``words`` words of each text, A-Z lower-cased.

    A text with fewer words has its whole sequence as the only n-gram; one
    without words has none.
    """
    found: list[np.ndarray] = []
    encoded = [(t or "").encode().lower() for t in texts]
    at = 0
    while at < len(encoded):
        end, size = at, 0
        while end < len(encoded) and (end == at or size + len(encoded[end]) < CHUNK):
            size += len(encoded[end]) + 1
            end += 1
        found += _chunk_sets(encoded[at:end], words)
        at = end
    return found


def _chunk_sets(encoded: list[bytes], words: int) -> list[np.ndarray]:
    starts, hashes = word_hashes(np.frombuffer(b" ".join(encoded) + b" ", np.uint8))
    limits = np.searchsorted(starts, np.cumsum([0] + [len(e) + 1 for e in encoded]))
    total = max(0, len(hashes) - words + 1)
    grams = np.zeros(total, np.uint64)
    for k in range(words):
        grams += hashes[k : k + total] * _PLACES[k]
    grams = mixed(grams)
    found = []
    for first, last in zip(limits[:-1].tolist(), limits[1:].tolist(), strict=True):
        count = last - first
        if count >= words:
            found.append(np.unique(grams[first : last - words + 1]))
        elif count:
            found.append(mixed(np.sum(hashes[first:last] * _PLACES[:count], keepdims=True, dtype=np.uint64) + np.uint64(count)))
        else:
            found.append(np.zeros(0, np.uint64))
    return found
