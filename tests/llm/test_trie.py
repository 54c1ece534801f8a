"""Test the prefix trie against a brute-force reference. All chat turns here are synthetic."""

import random
from bisect import bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from macrotide.llm import trie
from macrotide.llm.queries import read_table
from macrotide.llm.trie import build_trie, with_ending_digests, with_turns
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.llm.tries import TURNS_SCHEMA, group_turns_by_conversation, brute_force_trie
from tests.support import rows


def generate_branching_turns(seed: int, count: int) -> list[tuple]:
    """Generate turns for conversations that share many prefixes. About a third of the conversations are identical."""
    rng = random.Random(seed)
    texts = ["hello", "how are you", "fine thanks and you"]
    turns = []
    for conv_id in rng.sample(range(-count, 10 * count), count):
        messages = (
            texts if rng.random() < 1 / 3 else rng.choices(texts, k=rng.randint(1, 6))
        )
        turns += [
            (conv_id, turn, ("user", "assistant")[turn % 2], text)
            for turn, text in enumerate(messages)
        ]
    rng.shuffle(turns)
    return turns


@pytest.mark.parametrize("turns_per_shard", [40, 1 << 19])
def test_trie_is_independent_of_shard_size(frame, turns_per_shard):
    turns = generate_branching_turns(1, 300)
    result = build_trie(frame(TURNS_SCHEMA, turns), turns_per_shard=turns_per_shard)
    assert rows(with_ending_digests(result)) == brute_force_trie(
        group_turns_by_conversation(turns)
    )


def test_truncated_splitters_and_chunked_endings_do_not_change_trie(frame, monkeypatch):
    monkeypatch.setattr(trie, "_SKELETON_STEPS", 30)
    monkeypatch.setattr(trie, "_IDS_PER_ROW", 7)
    turns = generate_branching_turns(2, 300)
    result = build_trie(frame(TURNS_SCHEMA, turns), turns_per_shard=100)
    assert rows(with_ending_digests(result)) == brute_force_trie(
        group_turns_by_conversation(turns)
    )
    assert rows(result.endings.selectExpr("max(size(ids))", "sum(size(ids))")) == [
        (7, 300)
    ]


def test_duplicate_conversations_do_not_skew_shards(spark):
    turns_df = spark.range(30_000).selectExpr(
        "id as conv_id",
        "0 as turn",
        "'user' as role",
        "if(id % 2 = 0, 'hello', string(id)) as text",
    )
    paths_df = trie._build_paths(turns_df, None)
    splitters = trie._sample_splitters(paths_df, turns_per_shard=3000)
    shard_sizes = Counter(
        bisect_right(splitters, key) for key in rows(paths_df, "path", "conv_id")
    )
    assert len(shard_sizes) >= 18 and max(shard_sizes.values()) < 3000


def test_handles_edge_case_rows_and_column_name_collisions(frame):
    turns = [
        (conv_id, 0, "user", text)
        for conv_id, text in enumerate([*EDGE_CASE_TEXTS, generate_text(1, 200_000)])
    ]
    turns += [
        (None, 0, "user", "nobody's"),
        (50, None, None, "first"),
        (50, -1, "", "second"),
    ]
    turns += [
        (51, 0, "b", "tie"),
        (51, 0, "a", "tie"),
        (51, 0, "a", "tie"),
        (52, 3, "a", "tie"),
        (52, 9, "a", "tie"),
    ]
    turns += [(53, 0, "ab", "c"), (54, 0, "a", "bc"), (2**63 - 1, 0, "a", "bc")]
    turns += [
        (conv_id, turn, "user", "again")
        for conv_id in (60, 61)
        for turn in range(1100 + conv_id)
    ]
    colliding_columns = {
        name: F.lit(1) for name in ("path", "step", "shard", "depth", "position")
    }
    result = build_trie(
        frame(TURNS_SCHEMA, turns).withColumns(colliding_columns),
        frame("conv_id long", [(-7,), (50,), (None,)]),
    )
    assert rows(with_ending_digests(result)) == brute_force_trie(
        group_turns_by_conversation(turns) | {-7: []}
    )


def test_conversations_can_be_reconstructed_from_trie_nodes(frame):
    turns = generate_branching_turns(3, 200) + [
        (None, 0, "user", "nobody's"),
        *[(9000, None, None, "twice")] * 2,
    ]
    turns += [
        (5000 + i, 0, "user", text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, generate_text(1, 50_000)])
    ]
    turns_df = frame(TURNS_SCHEMA, turns).withColumns(
        {"depth": F.lit(7), "n_convs": F.lit(7)}
    )
    result = build_trie(turns_df, frame("conv_id long", [(9001,)]), turns_per_shard=50)
    node_rows = rows(
        with_turns(result, turns_df),
        "conv_id",
        "depth",
        "parent_conv_id",
        "role",
        "text",
    )
    nodes = {(conv_id, depth): rest for conv_id, depth, *rest in node_rows}

    def reconstruct_turns(conv_id: int, depth: int) -> list[tuple]:
        parent, role, text = nodes[conv_id, depth]
        assert (role is None) == (text is None) == (depth == 0)
        return [*reconstruct_turns(parent, depth - 1), (role, text)] if depth else []

    restored = {
        member: reconstruct_turns(conv_id, depth)
        for conv_id, depth, ids in rows(result.endings)
        for member in ids
    }
    assert restored == group_turns_by_conversation(turns) | {9001: []}
    assert len(node_rows) == len(nodes) < len(turns) / 2
    assert with_turns(build_trie(frame(TURNS_SCHEMA)), frame(TURNS_SCHEMA)).isEmpty()


def test_empty_input_has_no_nodes_and_empty_conversation_has_only_root(frame):
    assert with_ending_digests(build_trie(frame(TURNS_SCHEMA))).isEmpty()
    root_only = build_trie(frame(TURNS_SCHEMA), frame("conv_id long", [(4,)]))
    assert rows(with_ending_digests(root_only)) == brute_force_trie({4: []})


def test_trie_matches_brute_force_on_sample_data(spark, corpus_dir):
    turns_df = read_table(spark, corpus_dir, "conversations")
    expected = brute_force_trie(
        group_turns_by_conversation(rows(turns_df, "conv_id", "turn", "role", "text"))
    )
    assert rows(with_ending_digests(build_trie(turns_df))) == expected
