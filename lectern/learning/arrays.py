"""Executor-side NumPy helpers: Arrow conversions, link functions and deterministic random sampling."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Logit magnitude at which the probability saturates to exactly 0 or 1.
SATURATED_LOGIT = 1000.0
# Number of dense matrix rows gathered per batch, sized to fit in the CPU cache.
_LOOKUP_BATCH_SIZE = 8192


def to_matrix(list_array: pa.ListArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    values = list_array.flatten().to_numpy()
    return values.reshape(len(list_array), len(values) // max(len(list_array), 1))


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches into blocks of at least ``block_bytes``. The last block may be smaller."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= block_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's parent list index after flattening lists of the given lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges, given by start and length, into flat arrays of range indices and values."""
    range_ids = parent_indices(lengths)
    return range_ids, (starts - np.cumsum(lengths) + lengths).take(
        range_ids
    ) + np.arange(len(range_ids))


class SparseBinaryMatrix:
    """A sparse binary matrix built from per-row nonzero counts and flattened column ``indices``.

    Rows are grouped by nonzero count, so multiplication is vectorized across all columns of the dense operand.
    """

    def __init__(self, row_nnz: np.ndarray, indices: np.ndarray) -> None:
        self._height, self._groups = len(row_nnz), []
        indices = indices.astype(np.min_scalar_type(indices.max(initial=0)))
        row_offsets = np.cumsum(row_nnz) - row_nnz
        order = np.argsort(row_nnz, kind="stable")
        unique_nnz, group_starts = np.unique(row_nnz[order], return_index=True)
        for nnz, rows in zip(unique_nnz.tolist(), np.split(order, group_starts[1:])):
            if nnz:
                for batch_rows in np.array_split(
                    rows, min(len(rows), len(rows) * nnz // _LOOKUP_BATCH_SIZE + 1)
                ):
                    self._groups.append(
                        (
                            batch_rows,
                            indices.take(
                                row_offsets[batch_rows] + np.arange(nnz)[:, None]
                            ),
                        )
                    )

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        product = np.zeros((self._height, dense.shape[1]))
        for rows, indices in self._groups:
            product[rows] = np.einsum("ijk->jk", dense.take(indices, axis=0))
        return product

    def add_product(self, dense: np.ndarray, out: np.ndarray) -> None:
        """Add ``self @ dense`` to ``out`` in place, skipping all-zero rows."""
        for rows, indices in self._groups:
            out[rows] += np.einsum("ijk->jk", dense.take(indices, axis=0))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def log_odds(probs: np.ndarray) -> np.ndarray:
    """Compute the inverse of :func:`sigmoid`. Probabilities of 0 and 1 map to finite, saturated logits."""
    with np.errstate(divide="ignore"):
        return np.clip(
            np.log(probs) - np.log1p(-probs), -SATURATED_LOGIT, SATURATED_LOGIT
        )


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Compute log-probabilities along the first axis."""
    shifted = logits - logits.max(axis=0)
    return shifted - np.log(np.exp(shifted).sum(axis=0))


def uniform_draws(keys: np.ndarray, *seeds: int) -> np.ndarray:
    """Return a uniform value in [0, 1) per hashed row key, using ``seeds`` to select the random stream.

    Values are deterministic across tasks and retries, so recomputing a lost partition gives the same result.
    """
    offset, mult1, mult2 = np.random.SeedSequence(
        [seed % 2**64 for seed in seeds]
    ).generate_state(3, np.uint64)
    mixed = (keys.view(np.uint64) + offset) * (mult1 | np.uint64(1))
    mixed = (mixed ^ (mixed >> np.uint64(32))) * (mult2 | np.uint64(1))
    return (mixed >> np.uint64(11)).view(np.int64) / 2.0**53


def poisson_counts(means: np.ndarray, quantiles: np.ndarray) -> np.ndarray:
    """Evaluate the Poisson inverse CDF for each mean and quantile pair. Means must be positive."""
    counts = np.zeros(len(means))
    for mean in np.unique(means):
        half_width = 12 * np.sqrt(mean) + 30
        support = np.arange(max(0, int(mean - half_width)), int(mean + half_width))
        log_pmf = np.cumsum(np.log(mean / np.maximum(support, 1)))
        cdf = np.cumsum(np.exp(log_pmf - log_pmf.max()))
        counts[means == mean] = support[
            np.searchsorted(cdf / cdf[-1], quantiles[means == mean])
        ]
    return counts
