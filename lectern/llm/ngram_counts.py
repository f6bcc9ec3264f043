"""Count the n-grams of a corpus into a sharded log-frequency Bloom filter.

Every n-gram is counted, and the number of shards grows with the corpus. Tasks pre-aggregate their own texts and emit
one row of arrays per shard, so frequent n-grams do not skew the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from lectern.llm import frequency_filter, tokens
from lectern.llm.columns import text_or_empty
from lectern.session import materialize, ship_package

# Target input per shard, in text bytes times the n-gram order. Also how much a task aggregates before emitting rows.
SHARD_TEXT_BYTES = 16 << 20
_MIN_SHARDS = 8

_END, _START = tokens.splitmix64(np.arange(1, 3, dtype=np.uint64) << 40)
_ARRAYS = ("count_filter", "successor_filter", "words", "word_counts")
_SHARD_SCHEMA = ", ".join(
    ["shard int", *(f"{name} binary" for name in _ARRAYS), "tokens long"]
)
STATISTICS = ("word_count", "count", "successors")


class Ngrams(NamedTuple):
    """N-gram keys and the stems and endings they are built from, indexed by order from 1 (row) and token (column).

    A unigram is its own stem and has ending 0. The stem of a longer n-gram is the key of its context.
    """

    keys: np.ndarray
    stems: np.ndarray
    endings: np.ndarray
    offsets: np.ndarray


def _ngram_keys(stems: np.ndarray, endings: np.ndarray) -> np.ndarray:
    return np.where(endings == 0, stems, tokens.extend(stems, endings))


def extract_ngrams(texts: pa.Array, order: int) -> Ngrams:
    """Extract the n-grams ending at each word and at each text's end token, which is also the first word's context."""
    words = tokens.hash_words(texts)
    stream = np.insert(words.values, words.offsets[1:], _END)
    offsets = words.offsets + np.arange(len(words.offsets))
    keys = np.tile(stream, (order, 1))
    stems = np.tile(stream, (order, 1))
    endings = np.zeros(keys.shape, np.uint32)
    endings[1:] = np.maximum(stream.astype(np.uint32), 1)
    for row in range(1, order):
        stems[row] = np.roll(keys[row - 1], 1)
        stems[row, offsets[:-1]] = _END if row == 1 else _START
        keys[row] = _ngram_keys(stems[row], endings[row])
    return Ngrams(keys, stems, endings, offsets)


def assign_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """Return the shard id of each key using range partitioning."""
    return (keys >> 33).view(np.int64) * shards >> 31


def group_by_shard(
    keys: np.ndarray, shards: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Group columns aligned with ``keys`` into one row of arrays per ``shard``. Keys must be ordered by shard."""
    shard_ids = assign_shards(keys, shards)
    starts = tokens.run_starts(shard_ids)
    offsets = np.append(starts, len(keys)).astype(np.int32)
    signed = {
        name: values.view(values.dtype.str.replace("u", "i"))
        for name, values in columns.items()
    }
    arrays = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in signed.items()
    }
    return pa.record_batch({"shard": shard_ids[starts].astype(np.int32), **arrays})


def _group_by_shard_sorted(
    keys: np.ndarray, shards: int, sort_cols: list[str], **columns: np.ndarray
) -> pa.RecordBatch:
    """Apply :func:`group_by_shard` with entries sorted by ``sort_cols``, since adjacent equal values compress well."""
    sort_order = np.lexsort(
        [*(columns[name] for name in reversed(sort_cols)), assign_shards(keys, shards)]
    )
    return group_by_shard(
        keys[sort_order],
        shards,
        **{name: values[sort_order] for name, values in columns.items()},
    )


def flatten_column(rows: pa.Table, name: str) -> np.ndarray:
    """Concatenate the arrays in a column produced by :func:`group_by_shard`."""
    return rows[name].combine_chunks().flatten().to_numpy()


def _sum_by_key(keys: np.ndarray, *value_arrays: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return one input index per distinct key, in key order, followed by the per-key sums of each value array."""
    sort_order = np.argsort(keys)
    starts = tokens.run_starts(keys[sort_order])
    return sort_order[starts], *(
        np.add.reduceat(values[sort_order], starts, dtype=values.dtype)
        for values in value_arrays
    )


def _merge_counts(
    stems: np.ndarray, endings: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams in key order with their summed counts."""
    unique_indices, totals = _sum_by_key(_ngram_keys(stems, endings), counts)
    return stems[unique_indices], endings[unique_indices], totals


def _compute_partial_counts(texts: pa.Array, order: int, shards: int) -> pa.RecordBatch:
    """Compute per-shard partial n-gram counts for a batch of texts."""

    def count_slice(
        start: int, length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        _, stems, endings, _ = extract_ngrams(texts.slice(start, length), order)
        return _merge_counts(
            stems.ravel(), endings.ravel(), np.ones(stems.size, np.int32)
        )

    stems, endings, counts = _merge_counts(
        *map(np.concatenate, zip(*starmap(count_slice, tokens.chunk_bounds(texts))))
    )
    keys = _ngram_keys(stems, endings)
    return _group_by_shard_sorted(
        keys, shards, ["counts", "stems"], stems=stems, endings=endings, counts=counts
    )


def _build_count_filter(partial_counts: pa.Table, shards: int) -> pa.Table:
    """Build a shard's count filter, and emit word and successor counts to the shards that own their keys.

    The filter is built here so that the next shuffle moves a few bits per n-gram instead of a key and a count.
    """
    stems = flatten_column(partial_counts, "stems").view(np.uint64)
    endings = flatten_column(partial_counts, "endings").view(np.uint32)
    stems, endings, counts = _merge_counts(
        stems, endings, flatten_column(partial_counts, "counts").astype(np.int64)
    )
    is_word = endings == 0
    counts_by_kind = {
        "word": (stems[is_word], counts[is_word]),
        "context": np.unique(stems[~is_word], return_counts=True),
    }
    batches = {
        kind: _group_by_shard_sorted(
            keys, shards, ["amounts"], counted=keys, amounts=key_counts
        )
        for kind, (keys, key_counts) in counts_by_kind.items()
    }
    filter_bits = frequency_filter.build_filter(
        _ngram_keys(stems, endings), counts
    ).view(np.int64)
    batches["filter"] = pa.record_batch(
        [[partial_counts["shard"][0].as_py()], [[]], [filter_bits]],
        schema=batches["word"].schema,
    )
    return pa.Table.from_batches(
        batch.append_column("kind", pa.repeat(kind, len(batch)))
        for kind, batch in batches.items()
    )


def _build_shard(rows: pa.Table) -> pa.Table:
    kinds = rows["kind"].to_numpy()
    word_rows, context_rows, filter_rows = (
        rows.filter(kinds == kind) for kind in ("word", "context", "filter")
    )
    keys = flatten_column(context_rows, "counted").view(np.uint64)
    unique_indices, successor_counts = _sum_by_key(
        keys, flatten_column(context_rows, "amounts")
    )
    vocabulary = flatten_column(word_rows, "counted").view(np.uint64)
    sort_order = np.argsort(vocabulary)
    arrays = {
        "count_filter": (
            flatten_column(filter_rows, "amounts")
            if len(filter_rows)
            else np.zeros(1, np.uint64)
        ),
        "successor_filter": frequency_filter.build_filter(
            keys[unique_indices], successor_counts
        ),
        "words": vocabulary[sort_order],
        "word_counts": flatten_column(word_rows, "amounts")[sort_order],
    }
    serialized = {name: [values.tobytes()] for name, values in arrays.items()}
    return pa.table(
        {
            "shard": rows["shard"][:1],
            **serialized,
            "tokens": [arrays["word_counts"].sum()],
        }
    )


@dataclass(frozen=True)
class NgramCounts:
    """N-gram counts for a corpus of ``tokens`` tokens, ``vocabulary`` of them distinct; one ``table`` row per shard."""

    order: int
    shards: int
    tokens: int
    vocabulary: int
    size_bytes: int
    table: DataFrame


def count_ngrams(
    documents: DataFrame, order: int = 2, shard_text_bytes: int = SHARD_TEXT_BYTES
) -> NgramCounts:
    """Count the n-grams up to ``order`` in all texts. Duplicate rows all count, and an empty text is one end token.

    Each shard has two filters: one for the count of every n-gram, including singletons, and one for the number of
    distinct successors of each context. It also stores exact counts for its words.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    ship_package(documents.sparkSession)
    texts = documents.select(text_or_empty().alias("text"))
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(_MIN_SHARDS, text_bytes * order // shard_text_bytes)

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _compute_partial_counts(chunk["text"], order, shards)
            for chunk in tokens.iter_chunks(batches, shard_text_bytes // order)
        )

    def repartition_and_group(rows: DataFrame) -> GroupedData:
        return rows.repartitionById(shards, "shard").groupBy("shard")

    partial_counts = texts.mapInArrow(
        count_chunks,
        "shard int, stems array<long>, endings array<int>, counts array<int>",
    )
    shard_parts = repartition_and_group(partial_counts).applyInArrow(
        lambda rows: _build_count_filter(rows, shards),
        "shard int, counted array<long>, amounts array<long>, kind string",
    )
    shard_rdd = (
        repartition_and_group(shard_parts).applyInArrow(_build_shard, _SHARD_SCHEMA).rdd
    )
    table = materialize(
        documents.sparkSession.createDataFrame(shard_rdd, _SHARD_SCHEMA)
    )
    # The shuffle files are many times larger than the table and would otherwise stay on disk until garbage collection.
    shard_rdd.cleanShuffleDependencies(blocking=True)
    filter_size = F.octet_length("count_filter") + F.octet_length("successor_filter")
    totals = table.agg(
        F.sum("tokens"), F.sum(F.octet_length("words")), F.sum(filter_size)
    ).first()
    token_count, word_bytes, filter_bytes = (total or 0 for total in totals)
    return NgramCounts(
        order,
        shards,
        token_count,
        word_bytes // 8,
        2 * word_bytes + filter_bytes,
        table.drop("tokens"),
    )


def serialize_shards(rows: Iterable) -> Iterator[bytes]:
    """Serialize :attr:`NgramCounts.table` rows as 64-bit integers: an empty filter, then each shard's header and arrays."""
    yield bytes(8)
    for row in rows:
        header = np.array(
            [row["shard"], *(len(row[name]) // 8 for name in _ARRAYS[:-1])], "<u8"
        )
        yield b"".join([header.tobytes(), *(row[name] for name in _ARRAYS)])


class LoadedShards:
    """A zero-copy view of :func:`serialize_shards` output. Keys in shards that are not loaded are treated as absent."""

    def __init__(self, packed: bytes | np.memmap, shards: int) -> None:
        self._shards = shards
        self._vocabularies: dict[int, np.ndarray] = {}
        self._extents: dict[str, dict[int, tuple[int, int]]] = {
            "count": {},
            "successors": {},
        }
        self._packed = np.frombuffer(packed, "<u8")
        end = 1
        while end < len(self._packed):
            shard, *lengths, vocab_size = self._packed[end : end + 4].tolist()
            start = end + 4
            for extents, length in zip(self._extents.values(), lengths):
                extents[shard], start = (start, length), start + length
            end = start + 2 * vocab_size
            self._vocabularies[shard] = self._packed[start:end].reshape(2, vocab_size)

    def read(self, keys: np.ndarray) -> dict[str, np.ndarray]:
        """Look up ``STATISTICS`` for sorted keys. Only ``word_count`` is exact; the others are filter estimates."""
        stats = {name: np.zeros(len(keys)) for name in STATISTICS}
        shard_ids = assign_shards(keys, self._shards)
        bounds = [*tokens.run_starts(shard_ids).tolist(), len(keys)]
        shard_slices = list(map(slice, bounds, bounds[1:]))
        for shard_slice in shard_slices:
            words, counts = self._vocabularies.get(
                shard_ids[shard_slice.start], ((), ())
            )
            if len(words):
                indices = np.minimum(
                    np.searchsorted(words, keys[shard_slice]), len(words) - 1
                )
                stats["word_count"][shard_slice] = counts[indices] * (
                    words[indices] == keys[shard_slice]
                )
        present = np.arange(len(keys))
        starts = np.zeros(len(keys), np.int64)
        lengths = np.ones(len(keys), np.int64)
        for name, extents in self._extents.items():
            for shard_slice in shard_slices:
                starts[shard_slice], lengths[shard_slice] = extents.get(
                    shard_ids[shard_slice.start], (0, 1)
                )
            estimates = frequency_filter.estimate_counts(
                self._packed, starts[present], lengths[present], keys[present]
            )
            stats[name][present] = estimates
            present = present[estimates > 0]
        return stats
