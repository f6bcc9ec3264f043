"""Test the per-iteration document scan of a topic model fit. The tokens are synthetic."""

import pickle

import numpy as np
import pyarrow as pa
import pytest

from lectern.learning import topics
from lectern.learning.term_lists import lookup_term_indices, extract_ngram_occurrences
from lectern.learning.vocabulary import Vocabulary


@pytest.mark.parametrize(("known_share", "bytes_per_cell"), [(1.0, 3), (0.7, 6)])
def test_prefix_compressed_slices_are_compact_and_match_dense_statistics(
    known_share, bytes_per_cell
):
    rng = np.random.default_rng(0)
    phrases = rng.integers(1000, size=(30, 15)).astype(str)
    tokens = pa.array(
        [
            phrases[rng.integers(30, size=size)].ravel().tolist()
            for size in [0, 4, 4, 5] * 500
        ]
    )
    terms = extract_ngram_occurrences(tokens, 3)[0].sort()
    terms = terms.filter(rng.random(len(terms)) < known_share)
    idf = rng.random(len(terms)) * (rng.random(len(terms)) < 0.9)
    term_ids = lookup_term_indices(tokens, 3, terms)
    in_subset = rng.choice([True, True, True, False, None], len(tokens))
    batch = pa.record_batch(
        {"term_ids": term_ids, "in_0": [True] * len(tokens), "in_1": in_subset.tolist()}
    )
    slices = topics._build_slices([idf, idf], Vocabulary(terms, idf).prefixes(), batch)
    assert len(pickle.dumps(slices)) < bytes_per_cell * len(term_ids.flatten())

    matrix = np.zeros((len(tokens), len(terms)))
    topic = rng.random((1, len(terms)))
    for row, ids in zip(matrix, term_ids.to_pylist()):
        row[ids] = idf[ids]
    matrix = matrix[in_subset.astype(bool) & matrix.any(axis=1)]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    weights = matrix @ topic.T / np.vdot(topic, topic)
    sums = {}
    for key, values in topics._compute_statistics(
        slices, (1, topics._TopicSets(idf, [topic]))
    ):
        sums[key] = sums.get(key, 0) + values
    assert sums["total"] == len(matrix)
    assert sums["overlap", 1] == pytest.approx(weights.T @ weights)
    assert sums["products", 1] * idf[:, None] == pytest.approx(matrix.T @ weights)
