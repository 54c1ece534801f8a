"""Group similar documents using an inverted index, without materializing the pairs in each posting list.

Each document is a set of 64-bit hashes, some or all of which are *retained* for the inverted index.

1. Deduplicate documents with identical sets into a single *node*.
2. Apply a prefix filter. Similar nodes share a minimum number of retained values, so they still share a posting
   list after each drops its (minimum - 1) most frequent values. This step removes boilerplate.
3. Map each posting list to a bucket (``home``) keyed by its minimum node id. A node is shuffled once per bucket.
4. Refilter the nodes of large buckets, such as pages sharing a template, with exact prefix, length and positional
   filters on their full sets (Xiao, Wang, Lin and Yu, 2008). The remaining nodes get new buckets, each keyed by the
   node with the smallest set.
5. Compare the nodes of each *tile* in a single task, emitting a spanning forest instead of pairs. A small bucket is
   one tile. A large bucket is randomly split into tiles twice, which is enough to connect a large group of near
   duplicates. Nodes outside its main component are then compared with the whole bucket, tile by tile, so no edge
   is missed.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotide.llm.batches import (
    run_start_mask,
    flatten_lists,
    list_array,
    segment_sums,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    struct_array,
    make_text_udf,
)
from macrotide.llm.columns import (
    document_key,
    doc_id_from_key,
    join_lookup,
    allow_skew_join,
    unique_column_name,
)
from macrotide.llm.components import connected_components
from macrotide.llm.scratch import ScratchDir

# A node's weight is its set size plus a fixed overhead, so the weight limit also bounds the nodes per tile.
_WEIGHT_EXPR = "size + 256 as weight"


class Sets(NamedTuple):
    """Sorted sets of 64-bit hashes, stored as a flat values array with offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, offsets: np.ndarray) -> "Sets":
        """Build sets by sorting and deduplicating each list delimited by ``offsets``."""
        values = values.view(np.int64).copy()
        for start, stop in zip(
            offsets[:-1].tolist(), offsets[1:].tolist(), strict=True
        ):
            values[start:stop].sort()
        distinct_mask = run_start_mask(values, parent_indices(offsets))
        return cls(
            values[distinct_mask],
            sizes_to_offsets(segment_sums(distinct_mask, offsets)),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of values in each set."""
        return np.diff(self.offsets)

    def one(self, index: int) -> np.ndarray:
        """Return the values of the set at ``index``."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, indices: np.ndarray) -> "Sets":
        """Return the sets at ``indices``."""
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        return Sets(
            self.values[concat_ranges(self.offsets[indices], sizes)],
            sizes_to_offsets(sizes),
        )

    def smallest(self, count: int) -> "Sets":
        """Return the ``count`` smallest values of each set."""
        sizes = np.minimum(self.sizes, count)
        return Sets(
            self.values[concat_ranges(self.offsets[:-1], sizes)],
            sizes_to_offsets(sizes),
        )

    def locate_in(self, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each value's membership flag and insertion index in the sorted, non-empty set ``other``."""
        positions = np.searchsorted(other, self.values)
        return other.take(positions, mode="clip") == self.values, positions


class Matcher(Protocol):
    """Interface for document similarity matching strategies."""

    threshold: Fraction
    """Minimum Jaccard similarity for two sets to match."""

    tile_weight: int
    """Approximate maximum number of set values on one side of a tile."""

    def sets(self, texts: pa.Array) -> Sets:
        """Return the hash set of each text. An empty set never matches."""

    def retained(self, sets: Sets) -> Sets:
        """Return the values of each set to add to the inverted index."""

    def least_overlaps(self, sizes: np.ndarray) -> np.ndarray:
        """Return, for each set size, the minimum number of retained values shared with any matching set."""

    def partitions(self, size: Column) -> Column:
        """Return an array of partition ids for a set size. Only sets that share a partition are compared."""

    def confirm(
        self,
        sets: Sets,
        retained: Sets,
        probe: int,
        candidates: np.ndarray,
        overlaps: np.ndarray,
    ) -> np.ndarray:
        """Return the ``candidates`` that match ``probe``, given how many retained values each shares with it."""


def label_duplicate_groups(
    docs: DataFrame, matcher: Matcher, size_column: str
) -> DataFrame:
    """Add the document's set size, ``component_id`` (the id of its group's first document) and the ``kept`` flag."""
    joined, lookup_column = join_lookup(
        docs, document_key(), find_duplicate_groups(docs, matcher)
    )
    group = F.col(lookup_column)
    labels = {
        size_column: group["size"],
        "component_id": doc_id_from_key(group["first"]),
        "kept": group["first"] == group["key"],
    }
    return joined.withColumns(labels).drop(lookup_column)


def keep_first_per_group(docs: DataFrame, matcher: Matcher) -> DataFrame:
    """Return exactly one row per group: its first document, even if that document appears in several rows."""
    key_column = unique_column_name(docs, "key")
    first_keys = (
        find_duplicate_groups(docs, matcher)
        .filter("first = key")
        .select(F.col("key").alias(key_column))
    )
    return (
        docs.withColumn(key_column, document_key())
        .dropDuplicates([key_column])
        .join(first_keys, key_column, "left_semi")
        .drop(key_column)
    )


def find_duplicate_groups(docs: DataFrame, matcher: Matcher) -> DataFrame:
    """Eagerly compute each document's ``key``, its set ``size`` and the key of its group's ``first`` document."""
    texts = docs.select(document_key().alias("key"), "text")
    summarize_udf = make_text_udf(
        lambda: partial(_summarize_sets, matcher),
        "size long, digest binary, least_overlap int, retained array<long>",
    )

    with ScratchDir(docs.sparkSession, "groups") as scratch:
        with_row_ids = texts.select(
            "key",
            F.monotonically_increasing_id().alias("row"),
            summarize_udf("text").alias("set"),
        )
        summaries = scratch.table(with_row_ids.select("key", "row", "set.*"))
        non_empty = summaries.filter("size > 0")
        if non_empty.isEmpty():
            return scratch.result(
                summaries.selectExpr("key", "size", "key as first").distinct()
            )

        set_aggs = (
            F.any_value(name).alias(name)
            for name in ("size", "least_overlap", "retained")
        )
        nodes = non_empty.groupBy("digest").agg(
            F.min("row").alias("node"), F.min("key").alias("key"), *set_aggs
        )
        labeled = summaries.join(
            _group_nodes(scratch.table(nodes), texts, matcher, scratch),
            "digest",
            "left",
        )
        return scratch.result(
            labeled.selectExpr(
                "key", "size", "coalesce(first, key) as first"
            ).distinct()
        )


def _group_nodes(
    nodes: DataFrame, texts: DataFrame, matcher: Matcher, scratch: ScratchDir
) -> DataFrame:
    """Return each node's ``digest`` and the key of its group's ``first`` document."""
    candidates = scratch.table(_assign_candidate_buckets(nodes, scratch))
    if candidates.isEmpty():
        return nodes.selectExpr("digest", "key as first")

    # Avoid a broadcast: candidates grow with the corpus and hold arrays, so on-disk size does not bound memory use.
    candidate_texts = texts.join(candidates.hint("merge"), "key").dropDuplicates(
        ["key"]
    )
    full_set_udf = make_text_udf(
        lambda: lambda batch: list_array(*matcher.sets(batch)), "array<long>"
    )
    sets = scratch.table(
        candidate_texts.select(
            "node", "size", "homes", full_set_udf("text").alias("values")
        )
    )
    components = _link_within_buckets(sets, matcher, scratch)

    with_roots = nodes.join(components, "node", "left").selectExpr(
        "digest", "key", "coalesce(root, node) as root"
    )
    first_keys = with_roots.drop("key").join(
        allow_skew_join(with_roots.groupBy("root").agg(F.min("key").alias("first"))),
        "root",
    )
    return first_keys.select("digest", "first")


def _summarize_sets(matcher: Matcher, texts: pa.Array) -> pa.Array:
    sets = matcher.sets(texts)
    return struct_array(
        size=sets.sizes,
        digest=pa.array(
            [xxhash.xxh3_128_digest(sets.one(i)) for i in range(len(texts))],
            pa.binary(),
        ),
        least_overlap=matcher.least_overlaps(sets.sizes).astype(np.int32),
        retained=list_array(*matcher.retained(sets)),
    )


def _assign_candidate_buckets(nodes: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return the nodes that pass the prefix filter, each with its bucket ids in ``homes``.

    Values unique to one node are the rarest but cannot produce a match, so only shared values are ranked.
    """
    postings = nodes.select("node", F.explode("retained").alias("value"))
    posting_stats = postings.groupBy("value").agg(
        F.count("*").alias("length"), F.min("node").alias("home")
    )
    shared = postings.join(
        scratch.table(posting_stats.filter("length > 1")), "value"
    ).groupBy("node")
    shared = shared.agg(
        F.collect_list(F.struct("length", "value", "home")).alias("lists")
    )
    candidates = shared.join(nodes, "node").filter("size(lists) >= least_overlap")
    buckets_expr = "array_distinct(slice(sort_array(lists), 1, size(lists) - least_overlap + 1).home) as homes"
    return candidates.selectExpr("node", "key", "size", buckets_expr)


def _link_within_buckets(
    sets: DataFrame, matcher: Matcher, scratch: ScratchDir
) -> DataFrame:
    """Link matching nodes that share a bucket and return the connected components as (node, root) edges."""

    def find_edges(tiles: DataFrame) -> DataFrame:
        tile_sets = tiles.join(sets.select("node", "values"), "node").repartition(
            "tile"
        )
        link_partition = partial(_link_tiles, matcher)
        return tile_sets.sortWithinPartitions("tile", "node").mapInArrow(
            link_partition, "node long, root long"
        )

    def count_blocks(weight: Column) -> Column:
        return F.ceil(weight / matcher.tile_weight)

    def add_block_counts(members: DataFrame) -> tuple[DataFrame, bool]:
        buckets = members.groupBy("home").agg(
            count_blocks(F.sum("weight")).alias("blocks"), F.count("*").alias("nodes")
        )
        buckets = scratch.table(buckets.filter("nodes > 1"))
        return members.join(buckets, "home"), not buckets.filter("blocks > 1").isEmpty()

    exploded = sets.withColumn("part", F.explode(matcher.partitions(F.col("size"))))
    exploded = exploded.withColumn("home", F.explode("homes"))
    members, has_large_buckets = add_block_counts(
        exploded.selectExpr("xxhash64(home, part) as home", "node", _WEIGHT_EXPR)
    )
    tiles = members.filter("blocks = 1").selectExpr("home as tile", "node")
    if has_large_buckets:
        large_bucket_sets = sets.join(
            members.filter("blocks > 1").select("node"), "node", "left_semi"
        )
        members, has_large_buckets = add_block_counts(
            scratch.table(
                _exact_prefix_buckets(large_bucket_sets, matcher.threshold, scratch)
            )
        )
        splits = members.selectExpr(
            "*", "explode(sequence(1, least(blocks, 2))) as cut"
        )
        splits = splits.selectExpr(
            "xxhash64(home, cut, pmod(xxhash64(node, cut), blocks)) as tile",
            "node",
            "home",
        )
        # The smallest set is the most likely to match the others, so replicate it to every tile of its bucket.
        tiles = tiles.union(
            splits.selectExpr("tile", "explode(array(node, home))").distinct()
        )
    components = connected_components(
        find_edges(tiles.withColumn("root", F.col("node"))), scratch
    )
    if not has_large_buckets:
        return components

    with_roots = members.filter("blocks > 1").join(components, "node", "left")
    with_roots = scratch.table(
        with_roots.selectExpr("home", "node", "nvl(root, node) as root", "weight")
    )
    remaining = scratch.table(_remaining_tiles(with_roots, count_blocks))
    return (
        components
        if remaining.isEmpty()
        else connected_components(
            components.unionByName(find_edges(remaining)), scratch
        )
    )


def _exact_prefix_buckets(
    sets: DataFrame, threshold: Fraction, scratch: ScratchDir
) -> DataFrame:
    """Return a (``home``, ``node``, ``weight``) row for each bucket in which a set may have a match.

    With values ordered rarest first, two sets become candidates at their first shared value. Their overlap cannot
    exceed either set's suffix from that position, which gives an upper bound (``reach``) on the other set's size.
    """
    numerator, denominator = (
        Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio()
    )
    postings = sets.select("node", "size", F.explode("values").alias("value"))
    value_counts = (
        postings.groupBy("value").agg(F.count("*").alias("length")).filter("length > 1")
    )
    shared = postings.join(scratch.table(value_counts), "value").groupBy("node", "size")
    ranked = shared.agg(
        F.sort_array(F.collect_list(F.struct("length", "value")))["value"].alias(
            "values"
        )
    )
    ranked = ranked.selectExpr(
        "node",
        "size",
        "bigint(size(values)) as n_shared",
        "posexplode(values) as (at, value)",
    )
    prefixes = ranked.filter(f"(n_shared - at) * {denominator} >= size * {numerator}")
    max_size_expr = (
        f"(n_shared - at) * {numerator + denominator} div {numerator} - size as reach"
    )
    prefixes = scratch.table(
        prefixes.selectExpr("value", "node", "size", max_size_expr)
    )

    size_bounds = prefixes.groupBy("value").agg(
        F.expr("min(struct(size, node)) as least"), F.expr("max(reach) as widest")
    )
    candidates = prefixes.join(allow_skew_join(size_bounds), "value").filter(
        "reach >= least.size and size <= widest"
    )
    return candidates.selectExpr("least.node as home", "node", _WEIGHT_EXPR).distinct()


def _remaining_tiles(
    members: DataFrame, count_blocks: Callable[[Column], Column]
) -> DataFrame:
    """Build tiles that pair each node outside its bucket's main component with every other node in the bucket.

    The main component is the one with the highest total weight. Nodes outside it go into the first blocks, and its
    own nodes into the rest. A tile is a pair of blocks, the first of which holds nodes outside the main component.
    """
    components = members.groupBy("home", "root").agg(F.sum("weight").alias("weight"))
    layouts = components.groupBy("home").agg(
        F.max(F.struct("weight", "root"))["root"].alias("main"),
        count_blocks(F.sum("weight") - F.max("weight")).alias("outside"),
        count_blocks(F.max("weight")).alias("inside"),
    )
    block_pairs = members.join(
        allow_skew_join(layouts.filter("outside > 0")), "home"
    ).selectExpr(
        "home",
        "node",
        "root",
        "if(root = main, outside + pmod(xxhash64(node), inside), pmod(xxhash64(node), outside)) as block",
        "explode(sequence(0, if(root = main, outside, outside + inside) - 1)) as other",
    )
    return block_pairs.selectExpr(
        "xxhash64(home, least(block, other), greatest(block, other)) as tile",
        "node",
        "root",
    )


def _link_tiles(
    matcher: Matcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Link the matching nodes in each tile. Input rows must be sorted by tile."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        starts = np.flatnonzero(run_start_mask(rows["tile"].to_numpy())).tolist()
        edge_batches = [
            _link_tile(matcher, rows[start:stop])
            for start, stop in zip(starts, starts[1:], strict=False)
        ]
        if edge_batches:
            yield pa.concat_batches(edge_batches)
        pending = [rows[starts[-1] :]]
    for rows in pending:
        yield _link_tile(matcher, rows)


def _link_tile(matcher: Matcher, tile: pa.RecordBatch) -> pa.RecordBatch:
    """Count overlaps using an inverted index of the tile, and merge the components of confirmed matches.

    Nodes that are already connected are not compared, so a group of near duplicates takes a single pass.
    """
    sets = Sets(*flatten_lists(tile["values"]))
    retained = matcher.retained(sets)
    min_overlaps = matcher.least_overlaps(sets.sizes)
    sort_order = np.argsort(retained.values)
    posting_values = retained.values[sort_order]
    posting_nodes = parent_indices(retained.offsets)[sort_order]

    initial_roots = tile["root"].to_numpy()
    roots = initial_roots.copy()
    for probe in range(len(tile) - 1):
        unconnected = probe + np.flatnonzero(roots[probe:] != roots[probe])
        if len(unconnected):
            starts, stops = (
                np.searchsorted(posting_values, retained.one(probe), side)
                for side in ("left", "right")
            )
            overlaps = np.bincount(
                posting_nodes[concat_ranges(starts, stops - starts)],
                minlength=len(tile),
            )
            candidates = unconnected[
                overlaps[unconnected]
                >= np.maximum(min_overlaps[unconnected], min_overlaps[probe])
            ]
            if len(candidates):
                matches = matcher.confirm(
                    sets, retained, probe, candidates, overlaps[candidates]
                )
                roots_to_merge = roots[np.append(matches, probe)]
                roots[np.isin(roots, roots_to_merge, kind="sort")] = (
                    roots_to_merge.min()
                )
    changed = roots != initial_roots
    return pa.record_batch({"node": initial_roots[changed], "root": roots[changed]})
