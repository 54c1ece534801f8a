"""Helpers for processing Arrow batches of text with NumPy, in slices of bounded byte size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Small enough that processing a slice stays within the CPU cache.
SLICE_BYTES = 1 << 17

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

BatchFunction = Callable[[pa.Array], pa.Array]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless the session already sets a limit."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "4m")


def make_text_udf(
    make_batch_fn: Callable[[], BatchFunction],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF over text. Each task calls ``make_batch_fn`` once and applies the result to every slice."""
    limit_arrow_batch_size(SparkSession.active())

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            yield pa.concat_arrays(
                [batch_fn(texts) for texts in slice_texts(batch, slice_bytes)]
            )

    return F.arrow_udf(process_batches, result_type)


def slice_rows_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Group rows into contiguous slices that exceed ``limit`` by at most one row. Rows are never split."""
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit)) + 1).tolist(),
        len(sizes),
    ]
    return [
        slice(start, stop)
        for start, stop in zip(boundaries, boundaries[1:], strict=False)
    ]


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> list[pa.Array]:
    """Split the array into slices of about ``limit`` bytes, replacing nulls with empty strings."""
    texts = texts.fill_null("")
    return [
        texts[rows]
        for rows in slice_rows_by_size(pc.binary_length(texts).to_numpy(), limit)
    ]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a non-null string or binary array."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the offsets of a numeric list array. Null lists are treated as empty."""
    return lists.flatten().to_numpy(), sizes_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat ``values`` and ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the 64-bit sum of each segment of ``values`` delimited by ``offsets``. Empty segments sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_words(
    texts: pa.Array, is_word_byte: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word, and the offsets that delimit the words of each text.

    A word is a maximal run of bytes for which the 256-entry lookup table ``is_word_byte`` is true.
    """
    data, offsets = flatten_bytes(texts)
    in_word, after_boundary = _word_byte_masks(data, offsets, is_word_byte)
    byte_positions = np.flatnonzero(in_word)
    word_starts = np.flatnonzero(after_boundary[byte_positions])
    position_in_word = concat_ranges(
        np.ones(len(word_starts), np.int64),
        np.diff(word_starts, append=len(byte_positions)),
    )
    byte_hashes = mix64((position_in_word << 8 | data[byte_positions]).view(np.uint64))
    return mix64(np.add.reduceat(byte_hashes, word_starts)), np.searchsorted(
        byte_positions[word_starts], offsets
    )


def word_first_bytes(texts: pa.Array, is_word_byte: np.ndarray) -> np.ndarray:
    """Return the first byte of each word, using the same tokenization as ``hash_words``."""
    data, offsets = flatten_bytes(texts)
    return data[np.logical_and(*_word_byte_masks(data, offsets, is_word_byte))]


def _word_byte_masks(
    data: np.ndarray, offsets: np.ndarray, is_word_byte: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    in_word = is_word_byte[data]
    after_boundary = np.concatenate([[True], ~in_word])
    after_boundary[offsets] = True
    return in_word, after_boundary[:-1]
