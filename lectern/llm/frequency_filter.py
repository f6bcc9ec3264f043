"""The log-frequency Bloom filter of Talbot and Osborne (2007).

Each count is quantised to a logarithmic level, and the events (key, 1) to (key, level) are inserted. A lookup probes
levels in ascending order until the first miss, so a level is never underestimated and rarely overestimated. All bits
of an event are stored in one 64-bit word, so each probe is a single memory access.
"""

from __future__ import annotations

import numpy as np

from lectern.llm.tokens import splitmix64

# Gives a false positive rate of about 0.5% per probe.
BITS_PER_EVENT = 16
_BITS_PER_PATTERN = 6

# Minimum count per level: 1, 2, 3, 4, 5, 6, 8, 10, 13, 16, etc. A level decodes to the geometric mean of its bounds.
_LEVEL_MIN_COUNTS = np.unique(np.rint(2 ** (np.arange(187) / 3))).astype(np.int64)
_LEVEL_ESTIMATES = np.concatenate(
    [
        [0],
        np.sqrt(_LEVEL_MIN_COUNTS[:-1] * (_LEVEL_MIN_COUNTS[1:] - 1.0)),
        _LEVEL_MIN_COUNTS[-1:],
    ]
)

# Keys are already hashes, so an event is hashed by multiplying by an odd per-level factor and taking the high bits.
_LEVEL_FACTORS = splitmix64(np.arange(len(_LEVEL_MIN_COUNTS), dtype=np.uint64)) | 1
_RANDOM_BITS = 1 << (
    splitmix64(np.arange(_BITS_PER_PATTERN << 16, dtype=np.uint64)) >> 58
)
_BIT_PATTERNS = np.bitwise_or.reduce(_RANDOM_BITS.reshape(_BITS_PER_PATTERN, -1))


def _hash_events(
    keys: np.ndarray, factor: np.uint64, lengths: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bitmask of each key's event at one level, for filters of the given lengths."""
    hashes = (keys * factor >> 17).view(np.int64)
    return (hashes >> 16) * lengths >> 31, _BIT_PATTERNS.take(hashes & 0xFFFF)


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a filter sized to hold the given key counts and return it as an array of 64-bit words."""
    levels = np.searchsorted(_LEVEL_MIN_COUNTS, counts, side="right")
    words = np.zeros(int(levels.sum()) * BITS_PER_EVENT // 64 + 1, np.uint64)
    for level, factor in enumerate(_LEVEL_FACTORS[: levels.max(initial=0)]):
        keys = keys[levels > level]
        levels = levels[levels > level]
        np.bitwise_or.at(words, *_hash_events(keys, factor, len(words)))
    return words


def estimate_counts(
    words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Estimate each key's count from its own filter, ``words[start:start + length]``, returning 0 if not found."""
    levels, key_indices = np.zeros(len(keys), np.uint8), np.arange(len(keys))
    # Keys whose probe has missed are pruned only once every few levels.
    for factors in np.split(_LEVEL_FACTORS, range(1, len(_LEVEL_FACTORS), 4)):
        is_active = np.ones(len(keys), bool)
        matched_levels = np.zeros(len(keys), np.uint8)
        for factor in factors:
            word_indices, bitmasks = _hash_events(keys, factor, lengths)
            is_active &= words.take(starts + word_indices) & bitmasks == bitmasks
            matched_levels += is_active
        levels[key_indices] += matched_levels
        active_indices = np.flatnonzero(is_active)
        if not len(active_indices):
            break
        key_indices, starts, lengths, keys = (
            arr.take(active_indices) for arr in (key_indices, starts, lengths, keys)
        )
    return _LEVEL_ESTIMATES[levels]
