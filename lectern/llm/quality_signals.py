"""Document-level features that distinguish prose from low-quality text in any space-delimited language."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from lectern.llm import tokens

_PUNCTUATION = ".,;:?'\"()-"
_CHARACTER_CLASSES = {
    "upper_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "punctuation_share": _PUNCTUATION,
    "symbol_share": "".join(sorted(set(string.punctuation) - set(_PUNCTUATION))),
    "line_break_share": "\n",
}
FEATURE_NAMES = (
    *_CHARACTER_CLASSES,
    "log_words",
    "log_word_length",
    "short_word_share",
    "word_variety",
    "top_word_share",
    "repeated_triple_share",
)

_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHARACTER_CLASSES.values(), 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)


def _count_character_classes(content: tokens.RaggedArray) -> np.ndarray:
    """Count the bytes of each character class (row) in each text (column)."""
    classes = np.frombuffer(
        content.values.tobytes().translate(_CLASS_OF_BYTE), np.uint8
    )
    positions = np.flatnonzero(classes)
    positions_by_class = (
        positions[classes[positions] == index + 1]
        for index in range(len(_CHARACTER_CLASSES))
    )
    return np.array(
        [
            np.diff(np.searchsorted(class_positions, content.offsets))
            for class_positions in positions_by_class
        ]
    )


def _repetition_stats(hashes: tokens.RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct hashes and the count of the most frequent hash for each text."""
    num_texts = len(hashes.lengths)
    id_bits = num_texts.bit_length()
    text_ids = np.repeat(np.arange(num_texts), hashes.lengths)
    starts = tokens.run_starts(
        np.sort(text_ids.view(np.uint64) << (64 - id_bits) | hashes.values >> id_bits)
    )
    max_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_counts, text_ids[starts], np.diff(starts, append=len(text_ids)))
    return np.bincount(text_ids[starts], minlength=num_texts), max_counts


def _compute_features(texts: pa.Array) -> np.ndarray:
    content = tokens.text_bytes(texts)
    starts, lengths = tokens.word_spans(content)
    words = tokens.RaggedArray(
        tokens.hash_spans(content, starts.values, lengths), starts.offsets
    )
    word_count = np.maximum(words.lengths, 1)
    distinct_words, top_word_count = _repetition_stats(words)
    distinct_trigrams, _ = _repetition_stats(tokens.hash_ngrams(words, 3))
    columns = [
        *(_count_character_classes(content) / content.lengths),
        np.log1p(words.lengths),
        np.log1p(words.sums(lengths) / word_count),
        words.sums(lengths <= 3) / word_count,
        np.log1p(distinct_words) / np.log1p(word_count),
        top_word_count / word_count,
        (words.lengths - distinct_trigrams) / word_count,
    ]
    return np.column_stack(columns)


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text, in ``FEATURE_NAMES`` order. Empty texts produce all zeros."""
    chunk_features = (
        _compute_features(texts.slice(*bounds)) for bounds in tokens.chunk_bounds(texts)
    )
    return np.concatenate([np.empty((0, len(FEATURE_NAMES))), *chunk_features])
