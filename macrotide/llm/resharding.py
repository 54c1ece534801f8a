"""Reshard a Parquet corpus while minimizing the bytes moved and the files rewritten.

A *layout* maps each file to a shard. A *unit* is a row, or a group of rows that must be colocated in one shard. Units
with a similar byte distribution across the old shards form an equivalence class, called a *kind*. Resharding solves a
minimum-cost flow from the kinds to the new capacities and applies each transfer as a contiguous range: a kind's units
are ordered by file and split at the byte offsets given by the flow. A transfer therefore covers whole files except at
its two boundaries. Only files that lose rows are rewritten, into a new directory. The new layout references all other
files in place, and existing files are never modified or deleted.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from os.path import commonprefix
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from macrotide.llm.columns import join_lookup, unique_column_name, text_or_empty
from macrotide.llm.flow import (
    FlowEdges,
    queue_byte_offsets,
    min_cost_flow,
    compute_retained_bytes,
    pooled_min_cost_flow,
)
from macrotide.llm.scratch import ScratchDir
from macrotide.operators.selection import MAX_BROADCAST_ROWS
from macrotide.session import materialize

# Maximum shard count for a dense flow network, which has an edge from every kind to every shard.
MAX_DENSE_SHARDS = 256
# A unit is heavy if it exceeds the mean shard size divided by this value, which bounds the heavy units per shard.
_HEAVY_PER_SHARD = 200
# Edge budget for the flow network. Heavy units and kinds are both coarsened if either would exceed it.
_MAX_EDGES = 1 << 22
# Maximum number of buckets used to quantize the fraction of a unit's bytes that are in its primary shard.
_SHARE_STEPS = 16
# If a file loses at most this many contiguous row ranges, their bounds are passed to the task that reads it.
_MAX_RUNS = 8


def row_bytes() -> Column:
    """Return a document's size: the UTF-8 byte length of its text (0 if null) plus one separator byte."""
    return F.octet_length(text_or_empty()).cast("long") + 1


@dataclass(frozen=True)
class Layout:
    """A sharded table, described by its ``schema`` and a manifest of ``files`` (``file``, ``shard``, ``n_rows``)."""

    schema: StructType
    files: DataFrame

    @classmethod
    def adopt(cls, spark: SparkSession, path: str, num_shards: int) -> "Layout":
        """Build a layout over an existing Parquet table, assigning files to shards round-robin in path order."""
        df = spark.read.parquet(path)
        file_counts = df.groupBy(
            df.metadataColumn("_metadata")["file_path"].alias("file")
        ).count()
        shard_id = (F.row_number().over(Window.orderBy("file")) - 1) % num_shards
        manifest = file_counts.select(
            "file", shard_id.alias("shard"), F.col("count").alias("n_rows")
        )
        return cls(df.schema, materialize(manifest, "layout"))

    def rows(self) -> DataFrame:
        """Return all rows with their ``shard`` and ``slot``, the zero-based position within the shard in file order."""
        window = Window.partitionBy("shard").orderBy("file")
        df, location_col = self.placed(
            self.files.withColumn(
                "first_slot", F.sum("n_rows").over(window) - F.col("n_rows")
            )
        )
        location = F.col(location_col)
        return df.withColumns(
            {
                "shard": location["shard"],
                "slot": location["first_slot"] + location["row"],
            }
        ).drop(location_col)

    def relative(self, file_path: Column) -> Column:
        """Return a file's path relative to the common parent directory. Base names can repeat across subdirectories."""
        common_prefix = commonprefix(
            [
                path or ""
                for path in self.files.agg(F.min("file"), F.max("file")).first()
            ]
        )
        return F.substr(file_path, F.lit(common_prefix.rfind("/") + 2))

    def placed(self, files: DataFrame) -> tuple[DataFrame, str]:
        """Read the given files, and return their rows and the name of an added location struct column.

        The struct holds the file's manifest columns and the ``row`` index within the file.
        """
        paths = [unquote(row.file) for row in files.select("file").collect()]
        df = (
            files.sparkSession.read.schema(self.schema)
            .option("recursiveFileLookup", "true")
            .parquet(*paths)
        )
        metadata_col = unique_column_name(df, "origin")
        df = df.withColumn(metadata_col, df.metadataColumn("_metadata"))
        files = F.broadcast(files) if len(paths) <= MAX_BROADCAST_ROWS else files
        joined, location_col = join_lookup(
            df, F.col(metadata_col)["file_path"], files.withColumn("key", F.col("file"))
        )
        return (
            joined.withColumn(
                location_col,
                F.col(location_col).withField("row", F.col(metadata_col)["row_index"]),
            ).drop(metadata_col),
            location_col,
        )


class ReshardResult(NamedTuple):
    """The new layout, and the row and byte counts moved from each ``old_shard`` to each other ``shard``."""

    layout: Layout
    transfers: DataFrame


def reshard(
    layout: Layout,
    capacities: Sequence[float],
    output_dir: str,
    group: Column | None = None,
    costs: np.ndarray | None = None,
    dense_shards: int = MAX_DENSE_SHARDS,
) -> ReshardResult:
    """Redistribute bytes across shards in proportion to ``capacities``, writing changed files to a new ``output_dir``.

    Rows with the same ``group``, including null, are colocated unless the group exceeds the largest shard.
    ``costs[old][new]`` is the integer cost of moving one byte; it defaults to 0 within a shard and 1 otherwise.
    All rows are preserved, including duplicates. Each shard is within about 0.5% of its target size, unless individual
    rows or groups are too large to allow it. Empty input gives empty output, and long texts are never split. The flow
    is optimal at the level of kinds. Rounding it to whole units can move up to one extra unit per split point.

    Any number of shards is supported. Above ``dense_shards``, and without ``costs``, all moves are routed through a
    single pool so that the network grows linearly. This is still optimal for units contained in one shard. However, a
    group that must leave its primary shard is not steered toward other shards that already hold some of its rows.
    """
    if sum(capacities) <= 0 or min(capacities) < 0:
        raise ValueError("give capacities, none of them negative and not all zero")
    spark = layout.files.sparkSession
    df, location_col = layout.placed(layout.files)
    location = F.col(location_col)
    row_id = F.xxhash64(layout.relative(location["file"]), location["row"])

    with ScratchDir(spark, "reshard") as scratch:
        row_sizes = df.select(
            location["shard"].alias("old_shard"),
            location["file"].alias("file"),
            location["row"].alias("row"),
            row_bytes().alias("bytes"),
            row_id.alias("by_itself"),
            (row_id if group is None else F.xxhash64(group)).alias("unit"),
        )
        row_sizes = scratch.table(row_sizes)
        total_bytes, num_old_shards = row_sizes.selectExpr(
            "coalesce(sum(bytes), 0)", "coalesce(max(old_shard), 0) + 1"
        ).first()
        weights = np.asarray(capacities, float)
        targets = np.floor(total_bytes * weights / weights.sum()).astype(np.int64) + (
            weights > 0
        )
        num_shards = max(num_old_shards, len(targets))
        is_pooled = costs is None and num_shards > dense_shards

        oversized = (
            row_sizes.groupBy("unit")
            .agg(F.sum("bytes").alias("bytes"))
            .filter(f"bytes > {targets.max()}")
        )
        is_oversized = F.col("unit").isin([unit for unit, _ in oversized.collect()])
        row_sizes = row_sizes.withColumn(
            "unit", F.when(is_oversized, F.col("by_itself")).otherwise(F.col("unit"))
        )
        units = scratch.table(
            _build_placement_units(
                row_sizes,
                targets,
                max(_MAX_EDGES // (num_shards if is_pooled else num_shards**2), 1),
            )
        )
        kinds, flow = (
            _solve_pooled_flow(units, targets)
            if is_pooled
            else _solve_dense_flow(units, targets, num_old_shards, costs)
        )
        moves = scratch.table(
            row_sizes.join(_assign_target_shards(units, kinds, flow), "unit").filter(
                "shard != old_shard"
            )
        )

        manifest = scratch.result(_rewrite_files(layout, moves, output_dir, scratch))
        aggregates = [F.count("*").alias("n_rows"), F.sum("bytes").alias("n_bytes")]
        return ReshardResult(
            Layout(layout.schema, manifest),
            scratch.result(moves.groupBy("old_shard", "shard").agg(*aggregates)),
        )


def _build_placement_units(
    row_sizes: DataFrame, targets: np.ndarray, max_kinds: int
) -> DataFrame:
    """Return each ``unit`` with its byte ``shares`` by old shard, first location in its primary shard, and ``kind``.

    Each heavy unit gets its own kind. Other units are bucketed by their two largest shards and the fraction of bytes in
    the largest. Each shard has at most about ``max_kinds`` heavy kinds and as many bucketed kinds.
    """
    share_buckets = min(max_kinds, _SHARE_STEPS)
    secondary_buckets = max(max_kinds // (_SHARE_STEPS * len(targets)), 1)
    first_location = F.min(F.struct("file", "row")).alias("place")
    shares = row_sizes.groupBy("unit", "old_shard").agg(
        F.sum("bytes").alias("bytes"), first_location
    )
    sorted_shares = F.sort_array(
        F.collect_list(F.struct("bytes", "old_shard", "place")), asc=False
    )
    units = shares.groupBy("unit").agg(
        F.sum("bytes").alias("bytes"), sorted_shares.alias("shares")
    )
    is_heavy = f"bytes > {int(targets[targets > 0].mean()) // min(max_kinds, _HEAVY_PER_SHARD)}"
    bucket_key = f"xxhash64(shares[0].old_shard, {share_buckets} * shares[0].bytes div bytes, get(shares, 1).old_shard % {secondary_buckets})"
    kind = f"if({is_heavy}, unit, {bucket_key})"
    return units.selectExpr(
        "*", "shares[0].place.file as file", "shares[0].place.row as row"
    ).withColumns({"is_heavy": F.expr(is_heavy), "kind": F.expr(kind)})


def _assign_target_shards(
    units: DataFrame, kinds: np.ndarray, flow: FlowEdges
) -> DataFrame:
    """Return the target ``shard`` of each ``unit``. A unit that spans a split point is assigned by its midpoint."""
    starts = queue_byte_offsets(flow.amounts, flow.sources, flow.sinks)
    columns = [
        kinds[flow.sources],
        flow.sinks.astype(np.int32),
        starts,
        starts + flow.amounts,
    ]
    byte_ranges = units.sparkSession.createDataFrame(
        pa.table(columns, names=["kind", "shard", "start", "stop"])
    )

    files = units.groupBy("kind", "file").agg(F.sum("bytes").alias("bytes"))
    files = files.selectExpr(
        "kind",
        "file",
        "sum(bytes) over (partition by kind order by file) - bytes as file_start",
    )
    midpoint = "sum(bytes) over (partition by kind, file order by row) - (bytes + 1) div 2 as middle"
    candidates = (
        units.selectExpr("unit", "kind", "file", midpoint)
        .join(files, ["kind", "file"])
        .join(byte_ranges, "kind")
    )
    return candidates.filter("file_start + middle between start and stop - 1").select(
        "unit", "shard"
    )


def _solve_pooled_flow(
    units: DataFrame, targets: np.ndarray
) -> tuple[np.ndarray, FlowEdges]:
    """Return the kinds and their flow when each kind either stays in its primary shard or moves through the pool.

    Heavy units are never split and are placed largest first. A heavy unit stays if it fits and at least half of its
    bytes would be retained. Otherwise it is assigned to the shard where it displaces the fewest bytes.
    """
    aggregates = map(
        F.expr,
        ("sum(bytes)", "min(shares[0].old_shard)", "sum(shares[0].bytes) / sum(bytes)"),
    )
    kind_stats = (
        units.groupBy("kind", "is_heavy").agg(*aggregates).toArrow().sort_by("kind")
    )
    kinds, is_heavy, supplies, primary_shards, savings = (
        column.to_numpy() for column in kind_stats.columns
    )
    heavy_units = np.flatnonzero(is_heavy)
    heavy_units = heavy_units[np.argsort(-supplies[heavy_units], kind="stable")]
    retained_bytes, spare_bytes = compute_retained_bytes(
        supplies, targets, primary_shards, savings
    )
    remaining_capacity = targets.copy()
    assignments = primary_shards.copy()
    for unit in heavy_units:
        if retained_bytes[unit]:
            spare_bytes[primary_shards[unit]] += retained_bytes[unit]
        if (
            2 * retained_bytes[unit] < supplies[unit]
            or remaining_capacity[primary_shards[unit]] < supplies[unit]
        ):
            candidates = np.flatnonzero(
                remaining_capacity >= min(supplies[unit], remaining_capacity.max())
            )
            assignments[unit] = candidates[spare_bytes[candidates].argmax()]
        remaining_capacity[assignments[unit]] -= supplies[unit]
        spare_bytes[assignments[unit]] -= supplies[unit]
    light_flow = pooled_min_cost_flow(
        np.where(is_heavy, 0, supplies),
        np.maximum(remaining_capacity, 0),
        primary_shards,
        savings,
    )
    return kinds, FlowEdges(
        *map(
            np.append,
            (heavy_units, assignments[heavy_units], supplies[heavy_units]),
            light_flow,
        )
    )


def _solve_dense_flow(
    units: DataFrame, targets: np.ndarray, num_old_shards: int, costs: np.ndarray | None
) -> tuple[np.ndarray, FlowEdges]:
    """Return the kinds and their flow, using a separate cost for every pair of kind and target shard."""
    costs = (
        1 - np.eye(num_old_shards, len(targets), dtype=np.int64)
        if costs is None
        else np.asarray(costs)
    )
    shard_totals = (
        units.select("kind", "is_heavy", F.inline("shares"))
        .groupBy("kind", "is_heavy", "old_shard")
        .sum("bytes")
    )
    kind, is_heavy, old_shard, num_bytes = (
        column.to_numpy() for column in shard_totals.toArrow().columns
    )
    kinds, kind_indices = np.unique(kind, return_inverse=True)
    bytes_by_shard = np.zeros((len(kinds), len(costs)), np.int64)
    bytes_by_shard[kind_indices, old_shard] = num_bytes
    flow = _solve_unsplit_flow(
        bytes_by_shard, np.unique(kind_indices[is_heavy]), targets, costs
    )
    return kinds, FlowEdges(*np.nonzero(flow), flow[flow > 0])


def _solve_unsplit_flow(
    bytes_by_shard: np.ndarray,
    heavy_units: np.ndarray,
    targets: np.ndarray,
    costs: np.ndarray,
) -> np.ndarray:
    """Return the bytes sent from each kind to each target shard, given each kind's bytes by old shard.

    Heavy units are never split. Each is assigned, largest first, to the shard that fits it and receives most of it in
    the relaxed (splittable) flow. A second flow then distributes the remaining kinds.
    """
    supplies = bytes_by_shard.sum(axis=1)
    remaining_capacity = targets.copy()
    edge_costs = np.rint(bytes_by_shard / supplies[:, None] @ costs * 2**16).astype(
        np.int64
    )
    edge_costs -= edge_costs.min(axis=1, keepdims=True)
    heavy_flow = np.zeros(edge_costs.shape, np.int64)
    if len(heavy_units):
        relaxed_flow = min_cost_flow(supplies, remaining_capacity, edge_costs)
        for unit in heavy_units[np.argsort(-supplies[heavy_units], kind="stable")]:
            shard = np.lexsort(
                (
                    -remaining_capacity,
                    edge_costs[unit],
                    -relaxed_flow[unit],
                    np.maximum(supplies[unit] - remaining_capacity, 0),
                )
            )[0]
            heavy_flow[unit, shard] = supplies[unit]
            remaining_capacity[shard] -= supplies[unit]
    return heavy_flow + min_cost_flow(
        supplies - heavy_flow.sum(axis=1), np.maximum(remaining_capacity, 0), edge_costs
    )


def route_rows(
    layout: Layout, moves: DataFrame, scratch: ScratchDir
) -> tuple[DataFrame, str]:
    """Return all rows of the files in ``moves`` (``file``, ``row``, ``shard``) and the target shard column's name.

    Files with only a few moved row ranges are routed at read time, without shuffling their rows. Only fragmented
    files, whose rows follow their groups to different shards, are joined with ``moves``.
    """
    island = "row - row_number() over (partition by file, shard order by row) as island"
    runs = moves.selectExpr("file", "shard", "row", island).groupBy(
        "file", "shard", "island"
    )
    runs = runs.agg(F.min("row").alias("first"), F.max("row").alias("last"))
    runs_by_file = runs.groupBy("file").agg(
        F.collect_list(F.struct("first", "last", "shard")).alias("runs")
    )
    inline_runs = runs_by_file.selectExpr(
        "file", f"if(size(runs) <= {_MAX_RUNS}, runs, null) as runs"
    )
    affected_files = scratch.table(layout.files.join(inline_runs, "file"))

    df, location_col = layout.placed(affected_files.filter("runs is not null"))
    location = F.col(location_col)
    shard_col = unique_column_name(df, "shard")

    def route_and_sort(df: DataFrame, move: Column) -> DataFrame:
        routed = df.withColumn(shard_col, F.coalesce(move["shard"], location["shard"]))
        return routed.sortWithinPartitions(
            shard_col, location["file"], location["row"]
        ).drop(location_col)

    range_routed = route_and_sort(
        df,
        F.get(
            F.filter(
                location["runs"],
                lambda run: location["row"].between(run["first"], run["last"]),
            ),
            0,
        ),
    )
    fragmented_files = affected_files.filter("runs is null").drop("runs")
    if fragmented_files.isEmpty():
        return range_routed, shard_col
    join_key = F.struct(location["file"].alias("file"), location["row"].alias("row"))
    # Use a sort-merge join, never a broadcast: moves grow with the table and are far larger in memory than on disk.
    keyed_moves = moves.select(F.struct("file", "row").alias("key"), "shard").hint(
        "merge"
    )
    joined, move_col = join_lookup(
        layout.placed(fragmented_files)[0], join_key, keyed_moves
    )
    return (
        range_routed.union(route_and_sort(joined, F.col(move_col)).drop(move_col)),
        shard_col,
    )


def _rewrite_files(
    layout: Layout, moves: DataFrame, output_dir: str, scratch: ScratchDir
) -> DataFrame:
    """Rewrite the files that lose rows, partitioned by target shard, and return the new file manifest."""
    routed, shard_col = route_rows(layout, moves, scratch)
    routed.write.partitionBy(shard_col).parquet(output_dir)

    written = moves.sparkSession.read.schema(routed.schema).parquet(output_dir)
    new_files = written.groupBy(
        written.metadataColumn("_metadata")["file_path"], shard_col
    ).count()
    unchanged_files = layout.files.join(
        moves.select("file").distinct(), "file", "left_anti"
    )
    return unchanged_files.unionByName(new_files.toDF("file", "shard", "n_rows"))
