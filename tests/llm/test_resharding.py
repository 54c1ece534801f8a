"""Test min-cost flow against brute force, and check that resharding preserves the data."""

import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from macrotide.llm.flow import min_cost_flow, pooled_min_cost_flow
from macrotide.llm.queries import balanced_shards, read_table
from macrotide.llm.resharding import (
    MAX_DENSE_SHARDS,
    Layout,
    reshard,
    route_rows,
    row_bytes,
)
from macrotide.llm.scratch import ScratchDir
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.support import sort_rows, rows

parametrize_networks = pytest.mark.parametrize(
    "dense_shards", [MAX_DENSE_SHARDS, 0], ids=["dense", "pooled"]
)


@pytest.fixture
def table(tmp_path):
    """Return a factory that writes one Parquet file per list of texts. IDs restart at 0 in each file."""

    def write_table(*files, **constant_columns):
        table_dir = tmp_path / "old table"
        table_dir.mkdir()
        for file_index, texts in enumerate(files):
            columns = {
                "doc_id": pa.array(range(len(texts)), pa.int64()),
                "text": pa.array(texts, pa.string()),
            }
            columns |= {
                name: [value] * len(texts) for name, value in constant_columns.items()
            }
            pq.write_table(pa.table(columns), table_dir / f"{file_index:02}.parquet")
        return str(table_dir)

    return write_table


def get_shard_bytes(layout):
    return dict(rows(layout.rows().groupBy("shard").agg(F.sum(row_bytes()))))


def assert_contiguous_slots(sharded_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in rows(sharded_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_flow_matches_brute_force_cost(seed):
    rng = np.random.default_rng(seed)
    supplies = rng.multinomial(6, [1 / 3] * 3)
    capacities = rng.multinomial(6 + seed % 2, [1 / 3] * 3)
    costs = rng.integers(0, 6, (3, 3))
    sources = np.repeat(range(3), supplies)
    feasible = (
        sinks
        for sinks in product(range(3), repeat=6)
        if (np.bincount(sinks, minlength=3) <= capacities).all()
    )
    flow = min_cost_flow(supplies, capacities, costs)
    assert (
        (flow >= 0).all()
        and (flow.sum(axis=1) == supplies).all()
        and (flow.sum(axis=0) <= capacities).all()
    )
    assert (flow * costs).sum() == min(
        costs[sources, sinks].sum() for sinks in feasible
    )


@pytest.mark.parametrize("seed", range(25))
def test_pooled_flow_matches_dense_flow_cost(seed):
    rng = np.random.default_rng(seed)
    supplies = rng.multinomial(40, [1 / 15] * 15)
    capacities = rng.multinomial(40 + seed % 3, rng.dirichlet([1] * 5))
    preferred_sinks = rng.integers(0, 7, 15)
    savings = rng.integers(0, 10, 15)
    costs = 9 - savings[:, None] * (preferred_sinks[:, None] == np.arange(5))
    sources, sinks, amounts = pooled_min_cost_flow(
        supplies, capacities, preferred_sinks, savings
    )
    assert (amounts > 0).all() and (np.bincount(sources, amounts, 15) == supplies).all()
    assert (np.bincount(sinks, amounts, 5) <= capacities).all()
    assert (
        costs[sources, sinks] @ amounts
        == (min_cost_flow(supplies, capacities, costs) * costs).sum()
    )


def test_pooled_flow_moves_only_surplus_across_a_million_shards():
    supplies = np.random.default_rng(1).integers(1, 2 * 10**8, 10**6)
    capacities = np.full(1_100_000, 10**8)
    sources, sinks, amounts = pooled_min_cost_flow(
        supplies, capacities, np.arange(10**6), np.ones(10**6)
    )
    assert amounts[sources != sinks].sum() == np.maximum(supplies - 10**8, 0).sum()
    assert np.bincount(sinks, amounts).max() == 10**8


def test_reshard_scales_to_thousands_of_shards_and_skips_zero_capacity_shards(
    spark, table, tmp_path
):
    before = Layout.adopt(spark, table(*[["x" * 9] * 500] * 6), 2)
    active_shards = (0, 1, 700, 2048, 3000, 4999)
    grown, transfers = reshard(
        before,
        [shard in active_shards for shard in range(5000)],
        str(tmp_path / "grown"),
    )
    assert get_shard_bytes(grown) == dict.fromkeys(active_shards, 5000)
    assert rows(transfers.agg(F.sum("n_bytes"))) == [(20_000,)]

    shrunk, transfers = reshard(grown, [1, 1], str(tmp_path / "shrunk"))
    assert rows(transfers, "old_shard", "n_bytes") == [
        (shard, 5000) for shard in active_shards[2:]
    ]
    assert rows(shrunk.rows(), "doc_id", "text") == rows(
        before.rows(), "doc_id", "text"
    )


def test_adding_or_removing_a_shard_moves_only_its_share(spark, table, tmp_path):
    before = Layout.adopt(spark, table(*[["x" * 9] * 100] * 12), 3)
    grown, transfers = reshard(before, [1, 1, 1, 1], str(tmp_path / "grown"))
    assert get_shard_bytes(grown) == {0: 3000, 1: 3000, 2: 3000, 3: 3000}
    assert rows(transfers) == [(old_shard, 3, 100, 1000) for old_shard in range(3)]
    assert len(set(rows(before.files)) & set(rows(grown.files))) == 9

    shrunk, transfers = reshard(grown, [2, 1, 1], str(tmp_path / "shrunk"))
    assert rows(transfers) == [(3, 0, 300, 3000)]
    assert rows(shrunk.rows(), "doc_id", "text") == rows(
        before.rows(), "doc_id", "text"
    )
    assert_contiguous_slots(shrunk.rows())


@pytest.mark.parametrize("scatters", [False, True])
def test_route_rows_shuffles_only_files_with_non_contiguous_moves(
    spark, frame, table, scatters
):
    layout = Layout.adopt(spark, table(*([name] * 40 for name in "abc")), 1)
    files = dict(
        zip("abc", (file for (file,) in rows(layout.files, "file")), strict=True)
    )
    moves = {("a", row): 1 + row // 30 for row in range(10, 40)}
    moves |= {("b", row): 3 for row in range(0, 30, 2 if scatters else 1)}
    moves_df = frame(
        "file string, row long, shard int",
        [(files[name], row, dest) for (name, row), dest in moves.items()],
    )
    with ScratchDir(spark, "routing") as scratch:
        routed_df, shard_col = route_rows(layout, moves_df, scratch)
        assert (
            "Exchange hashpartitioning"
            in routed_df._jdf.queryExecution().executedPlan().toString()
        ) == scatters
        expected = [
            (*row_key, moves.get(row_key, 0)) for row_key in product("ab", range(40))
        ]
        assert rows(routed_df, "text", "doc_id", shard_col) == expected


@parametrize_networks
def test_groups_are_colocated_unless_larger_than_a_shard(
    spark, table, tmp_path, dense_shards
):
    texts = (
        [generate_text(seed % 400, 20 + seed % 400) for seed in range(1000)]
        + [generate_text("hot", 200)] * 500
        + EDGE_CASE_TEXTS
    )
    path = table(
        texts[::3], texts[1::3], texts[2::3], shard="mine", found=1, origin=2, file=3
    )
    before = Layout.adopt(spark, path, 2)
    after = reshard(
        before, [1] * 6, str(tmp_path / "new"), F.col("text"), dense_shards=dense_shards
    ).layout
    sizes = get_shard_bytes(after).values()
    sharded_df = after.rows()
    assert len(sizes) == 6 and max(sizes) < 1.02 * min(sizes)
    assert rows(sharded_df, "text", "found", "origin", "file") == sort_rows(
        (text, 1, 2, 3) for text in texts
    )
    split_groups_df = (
        sharded_df.groupBy("text")
        .agg(F.count_distinct("shard").alias("shards"))
        .filter("shards > 1")
    )
    assert rows(split_groups_df, "text") == [(generate_text("hot", 200),)]


@parametrize_networks
def test_groups_move_to_the_shard_holding_most_of_their_bytes(
    spark, table, tmp_path, dense_shards
):
    def make_skewed_texts(heavy_parity):
        return [
            f"{group:09}"
            for group in range(1000)
            for _ in range(9 if group % 2 == heavy_parity else 1)
        ]

    before = Layout.adopt(spark, table(make_skewed_texts(0), make_skewed_texts(1)), 2)
    transfers = reshard(
        before, [1, 1], str(tmp_path / "new"), F.col("text"), dense_shards=dense_shards
    ).transfers
    assert rows(transfers) == [(0, 1, 500, 5000), (1, 0, 500, 5000)]


def test_bytes_moved_match_optimal_balanced_assignment_for_long_texts(
    spark, table, tmp_path
):
    copies = np.random.default_rng(3).multinomial(6, [0.5, 0.3, 0.2], size=9)
    files = (
        [str(group) * 99_999 for group in range(9) for _ in range(copies[group, shard])]
        for shard in range(3)
    )
    after, transfers = reshard(
        Layout.adopt(spark, table(*files), 3),
        [1] * 3,
        str(tmp_path / "new"),
        F.col("text"),
    )
    balanced = (
        shards
        for shards in product(range(3), repeat=9)
        if (np.bincount(shards, minlength=3) == 3).all()
    )
    min_rows_moved = min(
        copies.sum() - copies[range(9), shards].sum() for shards in balanced
    )
    assert rows(transfers.agg(F.sum("n_bytes"))) == [(100_000 * min_rows_moved,)]
    assert set(get_shard_bytes(after).values()) == {1_800_000}


@parametrize_networks
def test_empty_and_balanced_tables_need_no_transfers(
    spark, table, tmp_path, dense_shards
):
    path = table([], ["a"] * 10)
    balanced = Layout.adopt(spark, path, 1)
    assert (
        rows(
            reshard(
                balanced, [1], str(tmp_path / "same"), dense_shards=dense_shards
            ).transfers
        )
        == []
    )
    empty = Layout.adopt(spark, f"{path}/00.parquet", 2)
    assert (
        rows(
            reshard(
                empty, [1, 1], str(tmp_path / "none"), dense_shards=dense_shards
            ).layout.rows()
        )
        == []
    )


def test_balanced_shards_query_on_sample_data(spark, corpus_dir):
    sharded_df = balanced_shards(spark, corpus_dir)
    docs = rows(read_table(spark, corpus_dir, "documents"), "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in docs
    ]
    assert rows(sharded_df, "doc_id", "size", "text_crc32") == expected
    sizes = dict(rows(sharded_df.groupBy("shard").sum("size")))
    assert list(sizes) == list(range(8)) and max(sizes.values()) < 1.02 * min(
        sizes.values()
    )
    assert_contiguous_slots(sharded_df)
