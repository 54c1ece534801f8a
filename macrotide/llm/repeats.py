"""Exact substring deduplication, using run-length indexes over shards of the corpus.

A *window* is ``min_bytes`` consecutive bytes of a document. It is a repeat if the same bytes also start earlier
in the corpus. The full corpus is too large to index on one machine, so Spark first co-locates identical windows:

1. A window's *anchor* is its minimizer: the minimum hash of its fixed-length substrings. Identical windows have
   the same anchor, and tens of adjacent windows typically share one.
2. Windows whose anchor occurs once are dropped. Every other anchor is assigned a *bucket* (the ``home`` column),
   derived from one of the text chunks that contain it. Adjacent anchors usually share a bucket, so their windows
   are shuffled as one *segment*.
3. Each task indexes a few buckets at a time, streams their matching statistics, and marks the long matches.
4. A *hot* anchor (the ``crowded`` column) would skew its bucket, so it is salted across several, each of which
   leaves one copy of a window unmarked. These copies go through further passes with longer anchors, up to the
   full window, until no anchor is hot. This bounds the size of every bucket, and each pass reduces a hot anchor's
   occurrences by a factor of that bound.

Hashes are only used for partitioning. Repeats are detected by comparing the actual bytes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotide.llm.batches import (
    SLICE_BYTES,
    limit_arrow_batch_size,
    run_start_mask,
    flatten_bytes,
    concat_ranges,
    slice_rows_by_size,
)
from macrotide.llm.columns import (
    SPANS_TYPE,
    map_span_gaps,
    document_key,
    bind_once,
    join_lookup,
    merge_spans,
    text_or_empty,
)
from macrotide.llm.run_index import RunLengthIndex
from macrotide.llm.scratch import ScratchDir

_SHARD_BYTES = 1 << 17
_WORD_BYTES = 8
# Anchor selection replaces a hash's low bits with its position in the slice, so ties resolve to the leftmost.
_POSITION_MASK = np.uint64((1 << 24) - 1)
_MAX_LENGTH = 1 << 22
# Fibonacci hashing constant, 2**64 divided by the golden ratio: an odd multiplier with well-mixed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RepeatSettings:
    """The minimum repeat length (``min_bytes``), plus partitioning settings that do not affect the result.

    Documents are split into chunks of ``piece_windows`` windows. Each bucket receives between one and two times
    ``crowd`` occurrences of a hot anchor.
    """

    min_bytes: int = 100
    piece_windows: int = 4096
    crowd: int = 128

    def __post_init__(self) -> None:
        if not (
            0 < self.min_bytes <= _MAX_LENGTH
            and 0 < self.piece_windows <= _MAX_LENGTH
            and self.crowd > 1
        ):
            raise ValueError(
                f"min_bytes and piece_windows must lie between 1 and {_MAX_LENGTH}, and crowd above 1"
            )

    def anchor_lengths(self) -> Iterator[int]:
        """Yield the anchor length for each pass: a third of the window, two thirds, then always the full window."""
        return (
            max(1, self.min_bytes * min(pass_number, 3) // 3)
            for pass_number in count(1)
        )


DEFAULT_REPEAT_SETTINGS = RepeatSettings()


def mark_repeats(
    docs: DataFrame, settings: RepeatSettings = DEFAULT_REPEAT_SETTINGS
) -> DataFrame:
    """Add ``repeated_spans``, the maximal byte ranges covered by repeats, and ``kept_bytes``, the remaining bytes.

    Texts are UTF-8, null is treated as empty, and windows never cross documents. The first occurrence of a window,
    by document order and then position, is not a repeat. Overlapping occurrences count, and all windows are
    evaluated against the original input. A duplicated row is not a repeat of itself, and empty input gives empty
    output. Texts are never truncated; positions are 32-bit, and a single task needs tens of bytes per position.
    """
    joined, lookup_col = join_lookup(
        docs, document_key(), repeated_spans(docs, settings)
    )
    spans = F.coalesce(F.col(lookup_col)["spans"], F.array().cast(SPANS_TYPE))
    return joined.withColumns(
        {
            "repeated_spans": spans,
            "kept_bytes": _remove_spans(spans, whole_characters=False),
        }
    ).drop(lookup_col)


def remove_repeats(
    docs: DataFrame, settings: RepeatSettings = DEFAULT_REPEAT_SETTINGS
) -> DataFrame:
    """Remove the spans that ``mark_repeats`` marks from ``text``, along with any partial UTF-8 characters left over.

    Documents reduced to whitespace are dropped. Documents without repeats, including null texts, are unchanged.
    """
    joined, lookup_col = join_lookup(
        docs, document_key(), repeated_spans(docs, settings)
    )
    has_no_repeats = F.isnull(lookup_col)
    remaining_text = _remove_spans(
        F.col(lookup_col)["spans"], whole_characters=True
    ).cast("string")
    deduplicated = joined.withColumn(
        "text", F.when(has_no_repeats, F.col("text")).otherwise(remaining_text)
    )
    return deduplicated.filter(has_no_repeats | F.col("text").rlike(r"\S")).drop(
        lookup_col
    )


def repeated_spans(
    docs: DataFrame, settings: RepeatSettings = DEFAULT_REPEAT_SETTINGS
) -> DataFrame:
    """Return the ``key`` and repeated ``spans`` of each document that contains repeats. Runs eagerly."""
    limit_arrow_batch_size(docs.sparkSession)
    with ScratchDir(docs.sparkSession, "repeats") as scratch:
        chunks, repeat_dfs = _chunk_documents(docs, settings), []
        for anchor_bytes in settings.anchor_lengths():
            runs = scratch.table(
                _match_within_buckets(
                    _find_candidate_segments(chunks, anchor_bytes, settings, scratch),
                    settings,
                )
            )
            repeat_dfs.append(runs.filter("data is null"))
            chunks = runs.filter("data is not null").withColumnRenamed(
                "start", "offset"
            )
            if chunks.isEmpty():
                break
        spans = merge_spans(F.collect_set(F.struct("start", "stop")))
        return scratch.result(
            reduce(DataFrame.unionByName, repeat_dfs)
            .groupBy("key")
            .agg(spans.alias("spans"))
        )


def _chunk_documents(docs: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Split texts into bounded-size chunks (``key``, ``offset``, ``data``), with each window in exactly one chunk."""
    window_bytes = settings.min_bytes
    stride = settings.piece_windows
    texts = docs.select(
        document_key().alias("key"), F.col("text").cast("binary").alias("data")
    )
    offsets = F.explode(
        F.sequence(F.lit(0), F.length("data") - window_bytes, F.lit(stride))
    )
    exploded = texts.filter(F.length("data") >= window_bytes).select(
        "key", "data", offsets.alias("offset")
    )
    return exploded.select(
        "key",
        "offset",
        F.substring("data", F.col("offset") + 1, stride + window_bytes - 1).alias(
            "data"
        ),
    )


def _find_candidate_segments(
    chunks: DataFrame, anchor_bytes: int, settings: RepeatSettings, scratch: ScratchDir
) -> DataFrame:
    """Return the segments whose anchors occur more than once, with their bucket (``home``) and ``crowded`` flag."""
    chunks = chunks.select(
        "key", "offset", "data", F.xxhash64("key", "offset").alias("piece")
    )
    find_anchors = partial(
        _iter_anchor_runs, anchor_bytes=anchor_bytes, window_bytes=settings.min_bytes
    )
    anchors = chunks.select("piece", "data").mapInArrow(
        find_anchors, "anchor long, piece long, start int, stop int, uses int"
    )
    anchors = scratch.table(anchors)

    shared_anchors = (
        anchors.groupBy("anchor")
        .agg(F.sum("uses").alias("uses"), F.min("piece").alias("host"))
        .filter("uses > 1")
    )
    # Use a power-of-two bucket count so adjacent anchors of similar frequency are salted alike and stay co-located.
    num_buckets = F.expr(
        f"shiftleft(1L, int(log2(greatest(uses div {settings.crowd}, 1))))"
    )
    bucket_assignments = scratch.table(
        anchors.join(
            scratch.table(
                shared_anchors.select("anchor", "host", num_buckets.alias("homes"))
            ),
            "anchor",
        )
        .groupBy(
            "piece",
            F.expr("xxhash64(host, homes, pmod(piece, homes)) as home"),
            F.expr("homes > 1 as crowded"),
        )
        .agg(merge_spans(F.collect_set(F.struct("start", "stop"))).alias("windows"))
        .select("piece", "home", "crowded", F.inline("windows"))
    )
    segments = chunks.join(bucket_assignments, "piece").selectExpr(
        "piece",
        "key",
        "offset + start as offset",
        "home",
        "crowded",
        f"substring(data, start + 1, stop - start + {settings.min_bytes - 1}) as data",
    )
    # Deduplicate here: a duplicated row is not a repeat of itself, so no pass would ever remove its copies.
    return segments.distinct().drop("piece")


def _iter_anchor_runs(
    batches: Iterator[pa.RecordBatch], anchor_bytes: int, window_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slices = slice_rows_by_size(
            pc.binary_length(batch["data"]).to_numpy(), SLICE_BYTES // 2
        )
        yield pa.concat_batches(
            [
                _find_anchor_runs(batch[rows], anchor_bytes, window_bytes)
                for rows in slices
            ]
        )


def _find_anchor_runs(
    chunks: pa.RecordBatch, anchor_bytes: int, window_bytes: int
) -> pa.RecordBatch:
    """Return one row per run of consecutive windows in a chunk, ``start`` to ``stop``, that share an anchor.

    Two windows in a run can only be identical if their anchors are at different positions. Such runs get ``uses`` = 2.
    """
    data, offsets = flatten_bytes(chunks["data"])
    hashes = _substring_hashes(data, anchor_bytes)
    packed_hashes = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _sliding_window_reduce(
        np.minimum, packed_hashes, 1, window_bytes - anchor_bytes + 1
    )

    is_run_start = run_start_mask(minimizers)
    is_run_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    chunk_idx = np.searchsorted(offsets, starts, "right") - 1
    stops = np.minimum(
        np.append(starts[1:], len(minimizers)),
        offsets[chunk_idx + 1] - window_bytes + 1,
    )
    starts, stops, chunk_idx = (
        column[starts < stops] for column in (starts, stops, chunk_idx)
    )

    anchors = hashes[minimizers[starts] & _POSITION_MASK]
    first_idx = np.flatnonzero(run_start_mask(anchors, chunk_idx))
    last_idx = np.append(first_idx[1:], len(anchors)) - 1
    chunk_idx = chunk_idx[first_idx]
    return pa.record_batch(
        {
            "anchor": anchors[first_idx].view(np.int64),
            "piece": chunks["piece"].take(chunk_idx),
            "start": (starts[first_idx] - offsets[chunk_idx]).astype(np.int32),
            "stop": (stops[last_idx] - offsets[chunk_idx]).astype(np.int32),
            "uses": np.where(last_idx > first_idx, 2, 1).astype(np.int32),
        }
    )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length``-byte substring at each position by combining the machine words that cover it."""
    word_bytes = min(length, _WORD_BYTES)
    padded = np.concatenate([data, np.zeros(_WORD_BYTES, np.uint8)])
    words = np.ndarray(
        max(0, len(data) - word_bytes + 1), "<u8", padded, strides=(1,)
    ) & np.uint64(256**word_bytes - 1)

    def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        combined = left * _HASH_MULTIPLIER
        combined ^= combined >> np.uint64(32)
        combined += right
        return combined

    return _sliding_window_reduce(combine, words, word_bytes, length) * _HASH_MULTIPLIER


def _sliding_window_reduce(
    combine: Callable, values: np.ndarray, current_width: int, target_width: int
) -> np.ndarray:
    """Reduce values that each cover ``current_width`` positions over windows of ``target_width``, by doubling."""
    while current_width < target_width:
        step = min(current_width, target_width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def _match_within_buckets(segments: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Match windows within each bucket and return runs of them as byte ranges (``key``, ``start``, ``stop``).

    Runs that match an earlier window have null ``data``. Unmatched runs in hot buckets keep it for the next pass.
    """
    key_type = segments.schema["key"].dataType.simpleString()
    mark_partition = partial(_mark_shards, window_bytes=settings.min_bytes)
    partitioned = segments.repartition("home").sortWithinPartitions("home")
    return partitioned.mapInArrow(
        mark_partition, f"key {key_type}, start int, stop int, data binary"
    )


def _mark_shards(
    batches: Iterator[pa.RecordBatch], window_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split rows sorted by bucket into shards of complete buckets, and mark the repeats in each shard."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        bounds = np.append(
            np.flatnonzero(run_start_mask(rows["home"].to_numpy())), len(rows)
        )
        *complete_slices, last_slice = slice_rows_by_size(
            np.diff(flatten_bytes(rows["data"])[1][bounds]), _SHARD_BYTES
        )
        for bucket_slice in complete_slices:
            yield _mark_shard(
                rows[bounds[bucket_slice.start] : bounds[bucket_slice.stop]],
                window_bytes,
            )
        pending = [rows[bounds[last_slice.start] :]]
    for rows in pending:
        yield _mark_shard(rows, window_bytes)


def _mark_shard(shard: pa.RecordBatch, window_bytes: int) -> pa.RecordBatch:
    """Mark the repeats in one shard, indexing only the earliest of each set of identical segments.

    Later duplicates would add no runs to the index, so they are marked directly as repeats in full.
    """
    keys = np.column_stack([field.cast(pa.int64()) for field in shard["key"].flatten()])
    corpus_order = (
        np.unique(keys, axis=0, return_inverse=True)[1].ravel() << 32
        | shard["offset"].to_numpy()
    )
    is_duplicate = _is_later_occurrence(
        shard["data"].dictionary_encode().indices.to_numpy(), corpus_order
    )
    duplicates = shard.filter(is_duplicate)
    stops = pc.add(duplicates["offset"], pc.binary_length(duplicates["data"])).cast(
        pa.int32()
    )
    duplicate_spans = {
        "key": duplicates["key"],
        "start": duplicates["offset"],
        "stop": stops,
        "data": pa.nulls(len(duplicates), pa.binary()),
    }
    matched = _mark_matches(
        shard.filter(~is_duplicate), corpus_order[~is_duplicate], window_bytes
    )
    return pa.concat_batches([pa.record_batch(duplicate_spans), matched])


def _mark_matches(
    shard: pa.RecordBatch, corpus_order: np.ndarray, window_bytes: int
) -> pa.RecordBatch:
    index = RunLengthIndex(*flatten_bytes(shard["data"]))
    offsets = shard["offset"].to_numpy()
    sizes = np.diff(index.offsets)
    is_repeat = _is_later_occurrence(
        _find_chain_ends(index, window_bytes), concat_ranges(corpus_order, sizes)
    )

    needs_next_pass = (
        np.repeat(shard["crowded"].to_numpy(zero_copy_only=False), sizes) & ~is_repeat
    )
    needs_next_pass[
        concat_ranges(
            index.offsets[1:] - window_bytes, np.full(len(shard), window_bytes)
        )
    ] = False

    def build_runs(window_mask: np.ndarray, with_data: bool) -> pa.RecordBatch:
        edges = np.flatnonzero(np.diff(window_mask, prepend=False))
        starts, stops = edges[::2], edges[1::2] + window_bytes - 1
        row_idx = np.searchsorted(index.offsets, starts, "right") - 1
        bounds = zip(starts, stops, strict=True)
        data = [
            index.text[start:stop].astype(np.uint8).tobytes() if with_data else None
            for start, stop in bounds
        ]
        starts, stops = (
            (edge - index.offsets[row_idx] + offsets[row_idx]).astype(np.int32)
            for edge in (starts, stops)
        )
        columns = {
            "key": shard["key"].take(row_idx),
            "start": starts,
            "stop": stops,
            "data": pa.array(data, pa.binary()),
        }
        return pa.record_batch(columns)

    return pa.concat_batches(
        [
            build_runs(is_repeat, with_data=False),
            build_runs(needs_next_pass, with_data=True),
        ]
    )


def _find_chain_ends(index: RunLengthIndex, window_bytes: int) -> np.ndarray:
    """Find the end of each position's match chain by pointer jumping. A chain links all occurrences of a window."""
    pointers, lengths = index.matching_statistics(window_bytes)
    chain_ends = np.where(lengths == window_bytes, pointers, np.arange(len(pointers)))
    active = np.flatnonzero(lengths == window_bytes)
    while len(active):
        current_ends = chain_ends[active]
        chain_ends[active] = next_ends = chain_ends[current_ends]
        active = active[next_ends != current_ends]
    return chain_ends


def _is_later_occurrence(group_ids: np.ndarray, corpus_order: np.ndarray) -> np.ndarray:
    """Return a mask that is true for all but the earliest occurrence in each group."""
    earliest = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(earliest, group_ids, corpus_order)
    return corpus_order > earliest[group_ids]


def _remove_spans(spans: Column, whole_characters: bool) -> Column:
    """Return the text's bytes outside the spans, optionally dropping partial UTF-8 characters at span boundaries."""

    def concat_gaps(data: Column) -> Column:
        def snap_to_char_boundary(position: Column, direction: int) -> Column:
            candidates = F.array(*(position + direction * step for step in range(4)))
            return F.get(
                F.filter(
                    candidates,
                    lambda pos: ~F.substring(data, pos + 1, 1).between(
                        b"\x80", b"\xbf"
                    ),
                ),
                0,
            )

        def extract_gap(start: Column, stop: Column) -> Column:
            if whole_characters:
                start = snap_to_char_boundary(start, 1)
                stop = snap_to_char_boundary(stop, -1)
            return F.substring(data, start + 1, stop - start).cast("string")

        return F.array_join(map_span_gaps(spans, F.length(data), extract_gap), "").cast(
            "binary"
        )

    return bind_once(text_or_empty().cast("binary"), concat_gaps)
