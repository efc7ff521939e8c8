"""Vectorised hashing of words, word sequences and shingles inside tasks.

Words are maximal runs of bytes other than ASCII white space (space, tab to
carriage return).  A word's hash is a polynomial over its bytes, taken from
prefix sums modulo 2**64, so a whole block of text is hashed by a few array
operations; the result is mixed so that all 64 bits are usable.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

SPACES = b" \t\n\x0b\x0c\r"
BLOCK_BYTES = 1 << 20

_SEED = np.random.RandomState(20231)
_BYTE_VALUES = _SEED.randint(1, 1 << 62, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_POSITION_VALUES = _SEED.randint(1, 1 << 62, 64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        size = max(n, BLOCK_BYTES + 4096)
        known = np.full(size, np.uint64(base), dtype=np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if size <= 4 * BLOCK_BYTES:
            _POWERS[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64-bit result (the splitmix finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _block_hashes(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    gap = _IS_SPACE[block]
    edge = np.flatnonzero(np.diff(gap, prepend=True, append=True))
    starts, ends = edge[0::2], edge[1::2]
    sums = np.zeros(len(block) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[block] * _powers(_BASE, len(block)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(block))[starts]), starts


def hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts one after another, and the bounds of each text (len + 1)."""
    joined = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    hashes, starts, at = [], [], 0
    while at < len(joined):
        end = min(at + BLOCK_BYTES, len(joined))
        while end < len(joined) and not _IS_SPACE[joined[end - 1]]:
            ahead = np.flatnonzero(_IS_SPACE[joined[end : end + BLOCK_BYTES]])
            end = end + int(ahead[0]) + 1 if len(ahead) else min(end + BLOCK_BYTES, len(joined))
        h, s = _block_hashes(joined[at:end])
        hashes.append(h)
        starts.append(s + at)
        at = end
    lengths = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
    text_starts = np.concatenate([[0], np.cumsum(lengths)])
    starts = np.concatenate(starts) if starts else np.empty(0, dtype=np.int64)
    return (
        np.concatenate(hashes) if hashes else np.empty(0, dtype=np.uint64),
        np.searchsorted(starts, text_starts),
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, ascending."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` (at most 64) consecutive words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total += words[k : k + n] * _POSITION_VALUES[k]
    return mix(total)


def slices_by_bytes(texts: Sequence[bytes], most: int = BLOCK_BYTES) -> list[tuple[int, int]]:
    """Cut a batch into runs of texts of about ``most`` bytes (a longer text stands alone)."""
    cuts, lo, held = [], 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > most:
            cuts.append((lo, i))
            lo, held = i, 0
        held += len(text)
    if lo < len(texts):
        cuts.append((lo, len(texts)))
    return cuts
