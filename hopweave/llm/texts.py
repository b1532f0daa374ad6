"""Vectorised text processing: size-bounded Arrow batch slices, word splitting and hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Approximate bytes of text per kernel call, which bounds memory usage. Texts are never split.
SLICE_BYTES = 1 << 19

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * SLICE_BYTES

Columns = dict[str, Any]
Bits = TypeVar("Bits", int, np.ndarray)

# The constants of the SplitMix64 generator: its odd increment and its two multipliers.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB
_UINT64_MASK = (1 << 64) - 1


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``BATCH_BYTES``, unless the session already sets a limit.

    Spark's default is 64 MB, and each task holds several copies of a batch off-heap.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def map_texts(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Map each batch slice of ``df`` to any number of output rows. Requires a ``text`` column."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices(pc.binary_length(batch["text"])):
                yield pa.RecordBatch.from_pydict(kernel(batch[chunk]), arrow_schema)
            release_memory()

    return df.mapInArrow(process_batches, schema)


def make_text_udf(kernel: Callable[..., Columns], schema: str) -> Callable[..., Column]:
    """Wrap ``kernel`` in a struct-returning Arrow UDF whose first argument is the text column."""
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        results = [
            pa.RecordBatch.from_pydict(
                kernel(*(column[chunk] for column in columns)), arrow_schema
            )
            for chunk in slices(pc.binary_length(columns[0]))
        ]
        release_memory()
        return pa.concat_batches(results).to_struct_array()

    # Mark as nondeterministic so the optimiser never copies it into a filter and evaluates it twice.
    return arrow_udf(apply_kernel, return_type).asNondeterministic()


def release_memory() -> None:
    """Release unused Arrow memory, since reused workers would otherwise stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slices(sizes: pa.Array) -> list[slice]:
    """Split rows into consecutive slices whose ``sizes`` sum to about ``SLICE_BYTES`` each."""
    slice_ids = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // SLICE_BYTES
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(sizes)]
    return [slice(start, stop) for start, stop in pairwise(bounds)]


class Words:
    """A batch of texts split into words on ASCII whitespace. A null text has no words.

    ``data`` holds the UTF-8 bytes of all texts, each followed by a newline, and text ``t`` begins
    at ``text_start[t]``. Word ``i`` is ``data[start[i]:stop[i]]`` and belongs to text ``row[i]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        _, offsets, data = terminated.buffers()
        self.n_texts = len(texts)
        self.text_start = np.frombuffer(offsets, np.int32, self.n_texts + 1)
        self.data = np.frombuffer(data, np.uint8, self.text_start[-1])
        is_space = (self.data == 0x20) | ((self.data >= 0x09) & (self.data <= 0x0D))
        bounds = np.flatnonzero(np.diff(is_space, prepend=True))
        self.start, self.stop = bounds[0::2], bounds[1::2]
        self.counts = np.diff(np.searchsorted(self.start, self.text_start))
        self.row = np.repeat(np.arange(self.n_texts), self.counts)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that lies within one text."""
        end_rows = self.row[width - 1 :]
        return np.flatnonzero(self.row[: len(end_rows)] == end_rows)

    def run_hashes(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Return a 64-bit rolling hash of each word range ``start[k]:stop[k]``, in O(1) per range."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64((prefix_sums[stop] - prefix_sums[start]) * inverse_powers[start])

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        """Prefix sums of word hashes times powers of a base, and the powers' modular inverses."""
        n = len(self.start)
        powers = np.cumprod(np.full(n, _GOLDEN_GAMMA, np.uint64))
        prefix_sums = np.zeros(n + 1, np.uint64)
        np.cumsum(
            hash_ranges(self.data, self.start, self.stop) * powers, out=prefix_sums[1:]
        )
        return prefix_sums, np.cumprod(
            np.full(n, pow(_GOLDEN_GAMMA, -1, 1 << 64), np.uint64)
        )

    def per_text(self, rows: np.ndarray) -> np.ndarray:
        """Count the occurrences of each text's index in ``rows``."""
        return np.bincount(rows, minlength=self.n_texts)


def mix64(values: Bits) -> Bits:
    """Apply the SplitMix64 finaliser, a pseudorandom permutation of unsigned 64-bit integers."""
    values = (values ^ values >> 30) * _MULTIPLIERS[0] & _UINT64_MASK
    values = (values ^ values >> 27) * _MULTIPLIERS[1] & _UINT64_MASK
    return values ^ values >> 31


def hash_ranges(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte range, reading it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=1)
    n_blocks = (stop - start + 7) >> 3
    first_block = np.cumsum(n_blocks) - n_blocks
    offsets = np.repeat(start - 8 * first_block, n_blocks) + 8 * np.arange(
        n_blocks.sum()
    )
    remaining = np.repeat(stop, n_blocks) - offsets
    blocks = uint64_view[offsets] << (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
    return np.add.reduceat(
        mix64(blocks + remaining.view(np.uint64) * np.uint64(_GOLDEN_GAMMA)),
        first_block,
    )


def salt_hashes_by_row(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Salt each hash with its row index, so equal hashes only match within the same row."""
    return hashes + rows.astype(np.uint64) * np.uint64(_GOLDEN_GAMMA)


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists with the lengths given by ``counts``."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), values
    )
