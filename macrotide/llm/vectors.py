"""Helpers for vector columns and for processing them as size-bounded matrices within tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from macrotide.llm.batches import flatten_lists, segment_sums, sizes_to_offsets


def is_finite(vectors: pa.Array) -> np.ndarray:
    """Return a mask of the vectors that are non-null and contain only finite values."""
    non_finite = ~np.isfinite(vectors.flatten().to_numpy(zero_copy_only=False))
    offsets = sizes_to_offsets(vectors.value_lengths().fill_null(0).to_numpy())
    return vectors.is_valid().to_numpy(zero_copy_only=False) & (
        segment_sums(non_finite, offsets) == 0
    )


def to_fixed_point(vector: Column | str, scale: int, offset: int = 0) -> Column:
    """Convert each component to the long ``floor(scale * x) + offset``, or null if ``x`` is null, NaN or too large."""

    def convert(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled) + offset)

    return F.transform(vector, convert)


def as_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to the longest one, or padded or truncated to ``width`` if given."""
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros(
        (len(lengths), max(lengths.max(initial=0), width or 0)), values.dtype
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def iter_vector_blocks(
    batches: Iterator[pa.RecordBatch], max_values: int, width: int = 1
) -> Iterator[pa.RecordBatch]:
    """Yield rows with a finite ``vector`` in blocks of at most ``max_values`` matrix entries, but at least one row.

    When sizing blocks, each vector is treated as having at least ``width`` components.
    """
    buffer, n_rows = [], 0
    for batch in (
        raw_batch.filter(is_finite(raw_batch["vector"])) for raw_batch in batches
    ):
        buffer.append(batch)
        n_rows, width = n_rows + len(batch), batch[
            "vector"
        ].value_lengths().to_numpy().max(initial=width)
        block_rows = max(max_values // int(width), 1)
        if n_rows >= block_rows:
            combined, n_rows = pa.concat_batches(buffer), n_rows % block_rows
            yield from (
                combined.slice(start, block_rows)
                for start in range(0, len(combined) - n_rows, block_rows)
            )
            buffer = [combined.slice(len(combined) - n_rows)]
    if n_rows:
        yield pa.concat_batches(buffer)
