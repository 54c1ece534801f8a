"""Build a prefix trie of conversations from range-partitioned shards and a broadcast skeleton trie.

1. Each turn is encoded as a fixed-length *step*, and each conversation as a *path* of concatenated steps. Sorting
   paths as bytes makes the conversations under each node contiguous.
2. Sampled *splitters* (range boundaries) partition the sorted paths into shards. Each splitter includes a conversation
   ID as a tie-breaker, so even duplicate conversations can be spread across shards.
3. A node can span two shards only if it lies on the path of the splitter between them. The trie of the splitters,
   the *skeleton*, is broadcast, and all other nodes are fully computed in a single pass over one shard.
4. Each shard emits partial counts for skeleton nodes, which are then summed. Values that must be counted only once
   are counted by the node's last shard: the one whose upper splitter does not pass through the node.
"""

import hashlib
import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from macrotide.llm.batches import limit_arrow_batch_size
from macrotide.llm.scratch import ScratchDir

# A step is the first 16 bytes of the SHA-256 of role and text, followed by a 4-byte word count.
_STEP_BYTES = 20
# Maximum total number of steps across all splitters, which caps the broadcast skeleton at 24 MB.
_SKELETON_STEPS = 1 << 20
_MAX_SHARDS = 1 << 15
_SAMPLES_PER_SHARD = 24
_IDS_PER_ROW = 4096
_ROWS_PER_BATCH = 2048

_COUNT_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
# Output schema of a shard pass. ``joint`` is the skeleton node ID, or null for nodes outside the skeleton.
# Rows with non-null ``ids`` only list the conversations that end at a node.
_SHARD_OUTPUT_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in (
            "joint",
            "parent_joint",
            "conv_id",
            "depth",
            *_COUNT_COLUMNS,
            "parent_conv_id",
        )
    ]
    + [("ids", pa.list_(pa.int64()))]
)
_DIGEST_SCHEMA = pa.schema(
    {"conv_id": pa.int64(), "depth": pa.int64(), "ends_sha256": pa.string()}
)


class PrefixTrie(NamedTuple):
    """A trie stored as two DataFrames. Nodes are keyed by ``conv_id`` (the minimum ID under the node) and ``depth``.

    Attributes:
        nodes: One row per node, with ``parent_conv_id`` (null for the root), the conversation count ``n_convs``, and
            ``n_children``. ``n_leaves`` and ``saved_tokens`` are subtree totals. ``saved_tokens`` counts the words
            that need not be stored or recomputed if each node's turn is shared by all of its conversations.
        endings: The ``ids`` of the conversations that end at each node, in ascending chunks of bounded size.
    """

    nodes: DataFrame
    endings: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    turns_per_shard: int = 1 << 19,
) -> PrefixTrie:
    """Eagerly build a prefix trie from rows with ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are ordered by ``turn`` (nulls first), then by role and text. A null role or text is treated as empty, and
    duplicate rows count as separate turns. Rows with a null ``conv_id`` and any extra columns are ignored. Words are
    split on ASCII whitespace. Empty input produces no nodes, not even a root. Texts can be any length; each
    conversation is stored in a single row at 20 bytes per turn. Turns are compared by a 128-bit hash.

    Args:
        conversations: Additional ``conv_id`` values. Conversations without turns end at the root.
        turns_per_shard: Approximate number of turns per task. There are at least as many shards as cores.
    """
    spark = turns.sparkSession
    limit_arrow_batch_size(spark)
    with ScratchDir(spark, "trie") as scratch:
        paths = scratch.table(_build_paths(turns, conversations))
        splitters = _sample_splitters(paths, turns_per_shard)
        skeleton = spark.sparkContext.broadcast(
            (splitters, _number_skeleton_nodes(splitters))
        )

        def assign_shard(path: pa.Array, conv_id: pa.Array) -> pa.Array:
            keys = zip(path.to_pylist(), conv_id.to_pylist(), strict=True)
            return pa.array(
                [bisect_right(skeleton.value[0], key) for key in keys], pa.int32()
            )

        assigned = paths.select(
            F.arrow_udf(assign_shard, "int")("path", "conv_id").alias("shard"),
            "path",
            "conv_id",
        )
        shards = assigned.repartitionById(
            len(splitters) + 1, "shard"
        ).sortWithinPartitions(*assigned.columns)
        results = scratch.result(
            shards.mapInArrow(
                partial(_walk_shards, skeleton), from_arrow_schema(_SHARD_OUTPUT_SCHEMA)
            )
        )
    return _merge_shard_results(results)


def with_turns(trie: PrefixTrie, turns: DataFrame) -> DataFrame:
    """Add the ``role`` and ``text`` of each node's last turn, joined from the rows the trie was built from.

    Both are null only at the root. Together with the endings, the result represents all conversations with shared
    turns deduplicated. Each node joins only to the turn of its minimum ``conv_id``, so the join has no hot key
    regardless of how many conversations share a prefix.
    """
    return trie.nodes.join(
        _with_turn_depth(turns).hint("merge"), ["conv_id", "depth"], "left"
    )


def with_ending_digests(trie: PrefixTrie) -> DataFrame:
    """Add ``ends_sha256``: the SHA-256 of the sorted, comma-separated IDs of the conversations ending at each node.

    SHA-256 is sequential, so a node's ID chunks are streamed through a single task and never collected in memory.
    """
    node_keys = ["conv_id", "depth"]
    chunks = trie.endings.repartition(*node_keys).sortWithinPartitions(
        *node_keys, F.col("ids")[0]
    )
    serialized = chunks.select(
        *node_keys, F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary")
    )
    digests = serialized.mapInArrow(_digest_runs, from_arrow_schema(_DIGEST_SCHEMA))
    return trie.nodes.join(digests.hint("merge"), node_keys, "left").fillna(
        hashlib.sha256().hexdigest(), "ends_sha256"
    )


def _with_turn_depth(turns: DataFrame) -> DataFrame:
    """Return each turn's ``role`` and ``text`` with its 1-based ``depth`` in the conversation."""
    cleaned = turns.selectExpr(
        "bigint(conv_id) as conv_id",
        "turn",
        "nvl(role, '') as role",
        "nvl(text, '') as text",
    )
    depth = F.row_number().over(
        Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    )
    return cleaned.where("conv_id is not null").select(
        "conv_id", depth.alias("depth"), "role", "text"
    )


def _build_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Build each conversation's ``path``. Texts break ties in the sort; only the encoded steps are collected."""
    digest = F.expr("left(sha2(concat(length(role), ':', role, text), 256), 32)")
    word_count_hex = F.lpad(
        F.hex(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))), 8, "0"
    )
    step = F.struct("depth", F.concat(digest, word_count_hex).alias("digits"))
    steps = _with_turn_depth(turns).select("conv_id", step.alias("step"))
    if conversations is not None:
        steps = steps.unionByName(
            conversations.selectExpr("bigint(conv_id) as conv_id"),
            allowMissingColumns=True,
        )
    path_sql = "unhex(array_join(sort_array(collect_list(step)).digits, '')) as path"
    return steps.where("conv_id is not null").groupBy("conv_id").agg(F.expr(path_sql))


def _sample_splitters(
    paths: DataFrame, turns_per_shard: int
) -> list[tuple[bytes, int]]:
    """Select evenly spaced splitter keys from a bounded sample weighted by path length.

    Any key is a valid splitter, so paths are truncated to keep the skeleton within its size limit.
    """
    weight = F.octet_length("path") / _STEP_BYTES + 1
    total_weight = paths.agg(F.sum(weight)).first()[0]
    if not total_weight:
        return []
    cores = paths.sparkSession.sparkContext.defaultParallelism
    n_shards = min(max(math.ceil(total_weight / turns_per_shard), cores), _MAX_SHARDS)
    # A conversation whose weight exceeds the sampling interval is always sampled and keeps its own weight.
    interval = total_weight / (n_shards * _SAMPLES_PER_SHARD)
    sampled = paths.where(
        F.pmod(F.xxhash64("conv_id"), 2**40) / 2**40 * interval < weight
    ).select(
        F.substring("path", 1, _SKELETON_STEPS // n_shards * _STEP_BYTES).alias("path"),
        "conv_id",
        F.greatest(weight, F.lit(interval)).alias("weight"),
    )
    prior_weight = F.sum("weight").over(Window.orderBy("path", "conv_id")) - F.col(
        "weight"
    )
    assigned = sampled.withColumn(
        "shard", F.floor(prior_weight / total_weight * n_shards)
    ).where(F.col("shard").between(1, n_shards))
    min_keys = assigned.groupBy("shard").agg(F.min(F.struct("path", "conv_id")))
    return sorted((bytes(path), conv_id) for _, (path, conv_id) in min_keys.collect())


def _number_skeleton_nodes(splitters: list[tuple[bytes, int]]) -> list[np.ndarray]:
    """Assign IDs to the skeleton nodes and return the IDs along each splitter's path, starting at the root (ID 0)."""
    id_paths = []
    prev_path = b""
    id_path = np.zeros(1, np.int32)
    next_id = 1
    for path, _ in splitters:
        prefix_len = _common_prefix_steps(prev_path, path)
        new_ids = np.arange(
            next_id, next_id + len(path) // _STEP_BYTES - prefix_len, dtype=np.int32
        )
        prev_path = path
        id_path = np.append(id_path[: prefix_len + 1], new_ids)
        next_id = next_id + len(new_ids)
        id_paths.append(id_path)
    return id_paths


def _common_prefix_steps(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    mismatches = (
        i
        for i in range(0, length, _STEP_BYTES)
        if left[i : i + _STEP_BYTES] != right[i : i + _STEP_BYTES]
    )
    return next(mismatches, length) // _STEP_BYTES


@dataclass(slots=True)
class _OpenNode:
    """A node on the traversal stack, with the counts accumulated so far in the current shard."""

    joint: int | None
    is_last_shard: bool
    words: int
    conv_id: int
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    endings: list[int] = field(default_factory=list)
    children: list[tuple] = field(default_factory=list)


def _walk_shards(
    skeleton: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    splitters, skeleton_ids = skeleton.value
    for shard, rows in groupby(_batches_to_rows(batches), itemgetter(0)):
        lower = (splitters[shard - 1][0], skeleton_ids[shard - 1]) if shard else None
        upper = (
            (splitters[shard][0], skeleton_ids[shard])
            if shard < len(splitters)
            else None
        )
        yield from _rows_to_batches(
            _walk_shard(rows, lower, upper), _SHARD_OUTPUT_SCHEMA
        )


def _walk_shard(
    rows: Iterable[tuple], lower: tuple | None, upper: tuple | None
) -> Iterator[tuple]:
    """Traverse a sorted shard in one pass, given the path and skeleton node IDs of each bounding splitter, if any."""
    stack, prev_path = [], b""
    for _, path, conv_id in rows:
        yield from _close_nodes(stack, _common_prefix_steps(prev_path, path) + 1)
        lower_ids, upper_ids = (
            bound[1][: _common_prefix_steps(path, bound[0]) + 1] if bound else ()
            for bound in (lower, upper)
        )
        skeleton_ids = max(lower_ids, upper_ids, key=len)
        for depth in range(len(stack), len(path) // _STEP_BYTES + 1):
            word_count = (
                int.from_bytes(path[depth * _STEP_BYTES - 4 : depth * _STEP_BYTES])
                if depth
                else 0
            )
            skeleton_id = (
                int(skeleton_ids[depth]) if depth < len(skeleton_ids) else None
            )
            stack.append(
                _OpenNode(skeleton_id, depth >= len(upper_ids), word_count, conv_id)
            )
        stack[-1].endings.append(conv_id)
        prev_path = path
    yield from _close_nodes(stack, 0)


def _close_nodes(stack: list[_OpenNode], target_size: int) -> Iterator[tuple]:
    """Pop and emit nodes down to ``target_size``. Rows are buffered until the parent's minimum ``conv_id`` is known."""
    while len(stack) > target_size:
        node = stack.pop()
        node.n_convs += len(node.endings)
        node.n_leaves += node.is_last_shard and not node.n_children
        node.saved_tokens += (node.n_convs - node.is_last_shard) * node.words
        parent = stack[-1] if stack else None
        node_key = (node.joint, parent and parent.joint, node.conv_id, len(stack))
        row = (
            *node_key,
            node.n_convs,
            node.n_children,
            node.n_leaves,
            node.saved_tokens,
        )
        yield from ((*child, node.conv_id, None) for child in node.children)
        yield from ((*row, None, ids) for ids in batched(node.endings, _IDS_PER_ROW))
        if parent is None or parent.joint is not None:
            yield *row, None, None
        else:
            parent.children.append(row)
        if parent:
            parent.conv_id = min(parent.conv_id, node.conv_id)
            parent.n_convs += node.n_convs
            parent.n_children += node.is_last_shard
            parent.n_leaves += node.n_leaves
            parent.saved_tokens += node.saved_tokens


def _merge_shard_results(found: DataFrame) -> PrefixTrie:
    """Sum the partial counts of skeleton nodes and propagate their minimum ``conv_id`` to children and endings."""
    counts = found.where("ids is null").drop("ids")
    totals = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    skeleton_nodes = counts.where("joint is not null").groupBy(
        "joint", "parent_joint", "depth"
    )
    skeleton_nodes = skeleton_nodes.agg(F.min("conv_id").alias("conv_id"), *totals)
    min_conv_ids = F.broadcast(
        skeleton_nodes.selectExpr("joint as named", "conv_id as least")
    )

    nodes = counts.where("joint is null").unionByName(
        skeleton_nodes, allowMissingColumns=True
    )
    nodes = nodes.join(min_conv_ids, F.expr("parent_joint = named"), "left")
    endings = found.where("ids is not null").join(
        min_conv_ids, F.expr("joint = named"), "left"
    )
    return PrefixTrie(
        nodes.selectExpr(
            "conv_id",
            "depth",
            "nvl(least, parent_conv_id) as parent_conv_id",
            *_COUNT_COLUMNS,
        ),
        endings.selectExpr("nvl(least, conv_id) as conv_id", "depth", "ids"),
    )


def _digest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_digest(chunks: Iterable[tuple]) -> str:
        digest = hashlib.sha256()
        for index, (*_, text) in enumerate(chunks):
            digest.update(b"," + text if index else text)
        return digest.hexdigest()

    chunks_by_node = groupby(_batches_to_rows(batches), itemgetter(0, 1))
    return _rows_to_batches(
        ((*node_key, compute_digest(chunks)) for node_key, chunks in chunks_by_node),
        _DIGEST_SCHEMA,
    )


def _batches_to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, _ROWS_PER_BATCH):
        yield pa.record_batch(list(map(list, zip(*chunk, strict=True))), schema=schema)
