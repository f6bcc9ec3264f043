"""Tokenize and hash Arrow text batches within a task, without allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate number of text bytes a task processes at a time. A single longer text is not split.
CHUNK_BYTES = 1 << 20

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class RaggedArray(NamedTuple):
    """Variable-length sequences, one per text. Sequence ``n`` is ``values[offsets[n]:offsets[n + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The length of each sequence."""
        return np.diff(self.offsets)

    def each(self) -> Iterator[np.ndarray]:
        """Iterate over the sequences as array views."""
        return (
            self.values[start:stop]
            for start, stop in zip(
                self.offsets[:-1].tolist(), self.offsets[1:].tolist()
            )
        )

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` per sequence; they must be aligned element-wise with ``values``."""
        totals = np.zeros(len(self.offsets) - 1, np.result_type(weights, np.int64))
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a 64-bit bijection in which every input bit affects every output bit."""
    values = values + _GOLDEN_GAMMA
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def extend(prefix_hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Return the hash of each sequence after appending the corresponding item."""
    return splitmix64(prefix_hashes * _GOLDEN_GAMMA + items)


def chunk_bounds(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Return ``(start, length)`` for consecutive slices of about ``chunk_bytes`` bytes."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    _, starts, lengths = np.unique(
        np.cumsum(sizes) // chunk_bytes, return_index=True, return_counts=True
    )
    return zip(starts.tolist(), lengths.tolist())


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``chunk_bytes`` bytes in the ``text`` column."""
    return (
        batch.slice(*bounds)
        for batch in batches
        for bounds in chunk_bounds(batch["text"], chunk_bytes)
    )


def text_bytes(texts: pa.Array) -> RaggedArray:
    """Return the UTF-8 bytes of each text with a trailing space appended."""
    padded = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    offsets = np.concatenate([[0], np.cumsum(pc.binary_length(padded).to_numpy())])
    return RaggedArray(
        np.frombuffer(padded.buffers()[2] or b"", np.uint8, offsets[-1]), offsets
    )


def word_spans(content: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return the start offset and byte length of each word, splitting on ASCII whitespace."""
    in_word = (content.values != ord(" ")) & (
        content.values - np.uint8(ord("\t")) > ord("\r") - ord("\t")
    )
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = np.ascontiguousarray(boundaries[::2])
    return (
        RaggedArray(starts, np.searchsorted(starts, content.offsets)),
        boundaries[1::2] - starts,
    )


def hash_spans(
    content: RaggedArray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each ASCII-lowercased span, reading eight bytes at a time."""
    lowercased = content.values.tobytes().lower() + bytes(8)
    uint64_view = np.ndarray(len(content.values), "<u8", lowercased, strides=(1,))

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return extend(
            splitmix64(
                uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            ),
            remaining.view(np.uint64),
        )

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_spans] - 1) // 8
    first_block = np.cumsum(extra_blocks) - extra_blocks
    span_ids = np.repeat(long_spans, extra_blocks)
    byte_offsets = 8 * (
        np.arange(len(span_ids)) - np.repeat(first_block, extra_blocks) + 1
    )
    hashes[long_spans] += np.add.reduceat(
        hash_blocks(starts[span_ids] + byte_offsets, lengths[span_ids] - byte_offsets),
        first_block,
    )
    return hashes


def hash_words(texts: pa.Array) -> RaggedArray:
    """Split each text on ASCII whitespace and hash the ASCII-lowercased words."""
    content = text_bytes(texts)
    starts, lengths = word_spans(content)
    return RaggedArray(hash_spans(content, starts.values, lengths), starts.offsets)


def hash_ngrams(words: RaggedArray, ngram_size: int) -> RaggedArray:
    """Hash the n-gram starting at each word, truncating n-grams at the end of the text."""
    remaining_words = (
        np.repeat(words.offsets[1:], words.lengths) - np.arange(len(words.values)) - 1
    )
    hashes = words.values
    for offset in range(1, ngram_size):
        hashes = np.where(
            remaining_words >= offset,
            extend(hashes, np.roll(words.values, -offset)),
            hashes,
        )
    return RaggedArray(hashes, words.offsets)


def shingle_sets(words: RaggedArray, ngram_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. Texts under ``ngram_size`` words yield one, or none if blank."""
    return [
        distinct(hashes[: max(1, len(hashes) - ngram_size + 1)])
        for hashes in hash_ngrams(words, ngram_size).each()
    ]


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique values."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]
