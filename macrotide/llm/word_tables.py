"""Distinct-word tables for a corpus, so that each word is processed once rather than once per occurrence."""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.llm.batches import limit_arrow_batch_size, slice_texts

# Larger slices contain more repeated words and amortise the fixed per-slice cost of a broadcast table lookup.
WORD_SLICE_BYTES = 1 << 22
# These limits on row count and word size keep a broadcast table under 100 MB.
MAX_BROADCAST_WORDS = 1 << 18
MAX_BROADCAST_WORD_BYTES = 48

_COMBINE_BUFFER_BYTES = 1 << 24

Splitter = Callable[[pa.Array], pa.ListArray]
"""A function that splits each text into a list of words."""


def count_words(docs: DataFrame, make_splitter: Callable[[], Splitter]) -> DataFrame:
    """Return partial counts (``word``, ``n``) to be summed by word. Counts are combined map-side before any shuffle."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select("text").mapInArrow(
        partial(_count_partition_words, make_splitter), "word string, n long"
    )


def select_most_frequent(
    words: DataFrame, limit: int = MAX_BROADCAST_WORDS
) -> DataFrame:
    """Select up to ``limit`` of the most frequent short words from a materialised table (``word``, ``n``, ...).

    The cutoff comes from a histogram of the counts with at most 512 buckets, so no task has to sort the words.
    """
    short_words = words.filter(F.octet_length("word") <= MAX_BROADCAST_WORD_BYTES)
    bucket = F.floor(F.log2("n") * 8)
    cumulative_count = 0
    for bucket_id, bucket_size in sorted(
        short_words.groupBy(bucket).count().collect(), reverse=True
    ):
        cumulative_count += bucket_size
        if cumulative_count > limit:
            return short_words.filter(bucket > bucket_id)
    return short_words


def broadcast_rows(frequent_words: DataFrame) -> Broadcast:
    """Broadcast the rows returned by ``select_most_frequent`` to all Python workers as an Arrow table."""
    return frequent_words.sparkSession.sparkContext.broadcast(
        frequent_words.toArrow().combine_chunks()
    )


def _count_partition_words(
    make_splitter: Callable[[], Splitter], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    split = make_splitter()
    buffer: list[pa.Table] = []
    for batch in batches:
        for texts in slice_texts(batch["text"], WORD_SLICE_BYTES):
            buffer.append(
                pa.table(
                    pc.value_counts(split(texts).flatten()).flatten(),
                    names=["word", "n"],
                )
            )
            if sum(table.nbytes for table in buffer) > _COMBINE_BUFFER_BYTES:
                yield from _sum_counts(buffer)
                buffer = []
    if buffer:
        yield from _sum_counts(buffer)


def _sum_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
    sums = (
        pa.concat_tables(counts)
        .group_by("word", use_threads=False)
        .aggregate([("n", "sum")])
    )
    return pa.table({"word": sums["word"], "n": sums["n_sum"]}).to_batches(1 << 16)
