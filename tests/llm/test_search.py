"""Test cover trees and dual-tree search against brute force."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from macrotide.llm.cover_tree import CoverTree, DualTreeSearch
from macrotide.llm.queries import best_matches, read_table
from macrotide.llm.search import find_top_k_matches
from macrotide.llm.vectors import to_fixed_point
from tests.support import assert_same_rows, sort_rows, rows

INTEGERS, DOUBLES = (
    f"vec_id long, embedding array<{kind}>" for kind in ("long", "double")
)


def brute_force_knn(
    queries: list[tuple], data: list[tuple], k: int, skip_own_id: bool = True
) -> list[tuple]:
    matches = []
    for query_id, query in queries:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in data
            if not (skip_own_id and vec_id == query_id)
        ]
        scored = sorted(
            (-sum(x * y for x, y in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in candidates
        )
        matches += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sort_rows(matches)


def generate_clustered_vectors(seed: int, count: int, width: int = 16) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 1000, (40, width))
    return (
        centres[rng.integers(40, size=count)] + rng.normal(0, 20, (count, width))
    ).astype(np.int64)


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    points = generate_clustered_vectors(1, 3000)
    tree = CoverTree.from_bytes(
        CoverTree.build(np.arange(3000), points, leaf_size=8).to_bytes()
    )
    assert (
        sorted(tree.ids) == list(range(3000))
        and (tree.points == points[tree.ids]).all()
    )
    for node, radius in enumerate(tree.radii):
        assert np.linalg.norm(
            tree.points[tree.run(node)] - tree.centres(node), axis=1
        ).max() == pytest.approx(radius)
        children = tree.children(np.array([node]))
        if not len(children):
            assert tree.sizes[node] <= 8
            continue
        assert (
            tree.starts[children[0]] == tree.starts[node]
            and tree.sizes[children].sum() == tree.sizes[node]
        )
        min_distance = min(
            np.linalg.norm(left - right)
            for left, right in combinations(tree.centres(children), 2)
        )
        assert min_distance >= tree.radii[children].max() - 1e-6


def test_search_prunes_most_pairs_of_clustered_vectors():
    points = generate_clustered_vectors(2, 20_000)
    ids = np.arange(20_000)
    query_tree = CoverTree.build(ids[::20], points[::20], leaf_size=16)
    search = DualTreeSearch(query_tree, 5, skip_own_id=True)
    for block in np.array_split(ids, 2):
        search.visit(CoverTree.build(block, points[block], leaf_size=16))
    scores = np.where(
        query_tree.ids[:, None] == ids, -(2**62), query_tree.points @ points.T
    )
    assert (search.ids == np.argsort(-scores, kind="stable")[:, :5]).all()
    assert search.n_scored < scores.size / 15


@pytest.mark.parametrize("seed", range(30))
def test_pruning_preserves_ties(seed):
    rng = np.random.default_rng(seed)
    count = rng.integers(1, 200)
    k = rng.integers(1, 9)
    leaf_size = rng.integers(1, 9)
    ids = rng.permutation(count) - 5
    points = rng.integers(-2, 3, (count, rng.integers(1, 4)))
    query_tree = CoverTree.build(ids[::3], points[::3], leaf_size)
    search = DualTreeSearch(query_tree, k, skip_own_id=True)
    for block in np.array_split(np.arange(count), min(count, 3)):
        search.visit(CoverTree.build(ids[block], points[block], leaf_size))
    actual = [
        (
            query_id,
            rank + 1,
            search.ids[query_index, rank],
            search.scores[query_index, rank],
        )
        for query_index, query_id in enumerate(query_tree.ids)
        for rank in range(search.counts[query_index])
    ]
    data = list(zip(ids.tolist(), points.tolist(), strict=True))
    assert sort_rows(actual) == brute_force_knn(data[::3], data, k)


def test_top_k_with_multiple_trees_per_side_and_heavily_duplicated_vector(frame):
    points = generate_clustered_vectors(3, 900, width=4)
    points[::3] = points[0]
    data = list(enumerate(points.tolist()))
    input_dfs = frame(INTEGERS, data[::7]), frame(INTEGERS, data).repartition(3)
    assert rows(
        find_top_k_matches(*input_dfs, 4, block_values=256, leaf_size=4)
    ) == brute_force_knn(data[::7], data, 4)


def test_handles_edge_case_vectors_and_column_name_collisions(frame):
    valid_rows = [
        (1, [1.5, 2.0]),
        (2, [0.0, 0.0]),
        (3, []),
        (4, [-1.0]),
        (5, [1.0, 1.0, 7.0]),
        (5, [1.0, 1.0, 7.0]),
    ]
    invalid_rows = [
        (None, [9.0, 9.0]),
        (6, None),
        (7, [None, 1.0]),
        (8, [math.nan, 1.0]),
        (9, [1.0, -math.inf]),
    ]
    df = frame(DOUBLES, valid_rows + invalid_rows).withColumns(
        {name: F.lit("x") for name in ("id", "vector", "score")}
    )
    assert_same_rows(
        rows(find_top_k_matches(df, df, 9)), brute_force_knn(valid_rows, valid_rows, 9)
    )
    matches_df = find_top_k_matches(df.filter("vec_id = 1"), df, 2, skip_own_id=False)
    assert rows(matches_df) == [(1, 1, 1, 6.25), (1, 2, 5, 3.5)]


def test_integer_scores_are_exact_up_to_int64_limits(frame):
    data = [
        (0, [2**31, 1]),
        (1, [2**31, 2]),
        (2, [2**31, 3]),
        (3, [2**62, 0]),
        (4, [-(2**62), 0]),
    ]
    matches_df = find_top_k_matches(frame(INTEGERS, data[:1]), frame(INTEGERS, data), 4)
    assert [row[2:] for row in rows(matches_df)] == [
        (3, 2**63 - 1),
        (2, 2**62 + 3),
        (1, 2**62 + 2),
        (4, -(2**63)),
    ]


def test_empty_or_single_row_input_returns_no_matches(frame):
    empty_df = frame(INTEGERS)
    single_row_df = frame(INTEGERS, [(1, [1] * 50_000)])
    for queries_df, data_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        matches_df = find_top_k_matches(queries_df, data_df, 3)
        assert matches_df.isEmpty() and [dtype for _, dtype in matches_df.dtypes] == [
            "bigint",
            "int",
            "bigint",
            "bigint",
        ]


def test_to_fixed_point_rounds_down_and_returns_null_for_unrepresentable_values(frame):
    df = frame(DOUBLES, [(1, [0.5, -0.001, None, math.nan, math.inf, 1e300])])
    assert rows(df.select(to_fixed_point("embedding", 256, 10))) == [
        ([138, 9, None, None, None, None],)
    ]


def test_best_matches_query_on_sample_data(spark, corpus_dir):
    embeddings = rows(
        read_table(spark, corpus_dir, "embeddings"), "vec_id", "embedding"
    )
    data = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in embeddings
    ]
    assert rows(best_matches(spark, corpus_dir)) == brute_force_knn(
        [row for row in data if row[0] % 50 == 0], data, 5
    )
