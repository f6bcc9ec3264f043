"""N-gram extraction for document batches within a task, building one string per distinct term, not per occurrence."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lectern.learning.arrays import expand_ranges, parent_indices


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate pairs of non-negative 32-bit integers and return them in ascending order."""
    packed_pairs = np.sort(left.astype(np.int64) << 32 | right)
    packed_pairs = packed_pairs[np.diff(packed_pairs, prepend=-1) > 0]
    return packed_pairs >> 32, packed_pairs.astype(np.int32)


def extract_ngram_occurrences(
    token_lists: pa.ListArray, max_n: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Extract n-grams of 1 to ``max_n`` tokens.

    Returns the distinct n-grams as space-joined strings, and the row index and n-gram ID of every occurrence.
    """
    tokens = token_lists.flatten().dictionary_encode(null_encoding="encode")
    token_ids = tokens.indices.to_numpy()
    row_indices = parent_indices(token_lists.value_lengths().fill_null(0).to_numpy())
    starts = np.arange(len(row_indices))
    ngram_ids = token_ids
    separator = pa.scalar(" ", tokens.dictionary.type)
    terms = [tokens.dictionary]
    all_row_indices = [row_indices]
    all_ngram_ids = [ngram_ids]
    has_next_token = np.diff(row_indices, append=-1) == 0
    for offset in range(1, max_n):
        can_extend = has_next_token[starts + offset - 1]
        starts = starts[can_extend]
        ngrams = pa.array(
            ngram_ids[can_extend].astype(np.int64) << 32 | token_ids[starts + offset]
        ).dictionary_encode()
        ngram_ids = ngrams.indices.to_numpy()
        packed_pairs = ngrams.dictionary.to_numpy()
        all_row_indices.append(row_indices[starts])
        all_ngram_ids.append(ngram_ids + sum(map(len, terms)))
        prefixes = terms[-1].take(packed_pairs >> 32)
        last_tokens = tokens.dictionary.take(packed_pairs.astype(np.int32))
        terms.append(pc.binary_join_element_wise(prefixes, last_tokens, separator))
    return (
        pa.concat_arrays(terms),
        np.concatenate(all_row_indices),
        np.concatenate(all_ngram_ids),
    )


def lookup_term_indices(
    token_lists: pa.ListArray, max_n: int, vocabulary: pa.Array
) -> pa.ListArray:
    """Return the sorted, distinct vocabulary indices of each list's n-grams, skipping out-of-vocabulary terms."""
    terms, row_indices, ngram_ids = extract_ngram_occurrences(token_lists, max_n)
    vocab_indices = (
        pc.index_in(terms, vocabulary).fill_null(-1).to_numpy().take(ngram_ids)
    )
    row_indices, vocab_indices = distinct_pairs(
        row_indices[vocab_indices >= 0], vocab_indices[vocab_indices >= 0]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(len(token_lists) + 1)).astype(np.int32),
        vocab_indices,
    )


def build_prefix_chains(
    term_ids: pa.ListArray, prefix_ids: np.ndarray
) -> tuple[pa.ListArray, pa.ListArray]:
    """Split term lists into prefix chains, where each term extends the previous one, as in "a", "a b", "a b c".

    Returns the chain IDs of each list, and the term IDs of each distinct chain.
    """
    flat_ids = term_ids.flatten().to_numpy()
    offsets = np.append(0, np.cumsum(term_ids.value_lengths().to_numpy()))
    is_boundary = np.ones(len(flat_ids) + 1, bool)
    is_boundary[1:-1] = prefix_ids.take(flat_ids[1:]) != flat_ids[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    lengths = np.diff(boundaries)
    chains = pa.array(
        lengths << 32 | flat_ids.take(boundaries[1:] - 1)
    ).dictionary_encode()
    representatives = np.empty(len(chains.dictionary), np.intp)
    representatives[chains.indices.to_numpy()] = np.arange(len(lengths))
    _, term_positions = expand_ranges(
        boundaries[representatives], lengths[representatives]
    )
    return (
        pa.ListArray.from_arrays(
            np.searchsorted(boundaries, offsets).astype(np.int32), chains.indices
        ),
        pa.ListArray.from_arrays(
            np.append(0, np.cumsum(lengths[representatives])).astype(np.int32),
            flat_ids.take(term_positions),
        ),
    )
