"""Exact top-k maximum inner product search, using cover trees over both the data and the queries.

Each task splits its rows into bounded-size blocks and stores one tree per block, so data vectors are never shuffled
and duplicates cannot skew a task. Query trees are then broadcast one at a time. Each task runs a dual-tree search
against its data trees (see ``cover_tree``) and emits at most k rows per query, which are reduced to the global top k.

Pruning is effective when vectors are clustered or have low intrinsic dimensionality. Otherwise the search degrades to
scoring every pair with blocked matrix multiplication.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from macrotide.llm.batches import limit_arrow_batch_size
from macrotide.llm.cover_tree import CoverTree, DualTreeSearch
from macrotide.llm.scratch import ScratchDir
from macrotide.llm.vectors import as_matrix, iter_vector_blocks
from macrotide.session import create_local_df


def find_top_k_matches(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_values: int = 1 << 20,
    leaf_size: int = 64,
) -> DataFrame:
    """Return each query's top ``k`` data rows by inner product, as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Ties are broken by the smaller id, and a query with fewer than ``k`` candidates returns all of them. If both inputs
    have integer vectors, scores are exact longs that saturate on overflow; otherwise they are doubles. Rows with a null
    id, a null vector, or a null or non-finite element are skipped. Short vectors are zero-padded. Inputs are not
    deduplicated: each duplicate data row is a separate candidate, and each duplicate query gets its own results. If
    either input is empty, so is the result. Other columns are ignored. Executes eagerly.

    Args:
        skip_own_id: Exclude data rows that have the same id as the query.
        block_values: Maximum number of vector elements per tree, which bounds task memory and broadcast size.
        leaf_size: Maximum number of points per leaf.
    """
    if min(k, leaf_size) < 1:
        raise ValueError("k and leaf_size must be at least 1")
    spark = data.sparkSession
    limit_arrow_batch_size(spark)
    is_integral = all(
        isinstance(df.schema[vector_column].dataType.elementType, IntegralType)
        for df in (queries, data)
    )
    score_type = "long" if is_integral else "double"

    def select_vectors(df: DataFrame) -> DataFrame:
        projected = df.select(
            F.col(id_column).cast("long").alias("id"),
            F.col(vector_column).alias("vector"),
        )
        return projected.filter("id is not null")

    with ScratchDir(spark, "search") as scratch:
        query_vectors = scratch.table(
            select_vectors(queries).withColumn(
                "vector", F.col("vector").cast(f"array<{score_type}>")
            )
        )
        # Dimensions beyond the longest query vector do not contribute to any score.
        n_queries, width = query_vectors.selectExpr(
            "count(*)", "greatest(max(size(vector)), 1)"
        ).first()
        build_trees = partial(_index, width, block_values, leaf_size)
        # Round-robin partitioning is slightly uneven, so target 90% of the block capacity.
        repartitioned = query_vectors.repartition(
            n_queries * width * 10 // (9 * block_values) + 1
        )
        query_trees = scratch.table(
            repartitioned.mapInArrow(build_trees, "tree binary").withColumn(
                "wave", F.spark_partition_id()
            )
        )
        if not (partition_ids := query_trees.select("wave").distinct().collect()):
            return create_local_df(
                spark, [], f"query_id long, rank int, vec_id long, score {score_type}"
            )
        data_trees = scratch.table(
            select_vectors(data).mapInArrow(build_trees, "tree binary")
        )

        def search_query_trees() -> Iterator[DataFrame]:
            for (partition_id,) in partition_ids:
                for (tree,) in (
                    query_trees.filter(F.col("wave") == partition_id)
                    .select("tree")
                    .collect()
                ):
                    broadcast_tree = spark.sparkContext.broadcast(bytes(tree))
                    search_fn = partial(
                        _search_partition, broadcast_tree, k, skip_own_id
                    )
                    yield _select_top_k(
                        data_trees.mapInArrow(
                            search_fn,
                            f"slot long, id long, match long, score {score_type}",
                        ),
                        k,
                    )
                    broadcast_tree.destroy()

        return scratch.result(scratch.gathered(search_query_trees()))


def _index(
    width: int, block_values: int, leaf_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_vector_blocks(batches, block_values, width):
        tree = CoverTree.build(
            block["id"].to_numpy(), as_matrix(block["vector"], width), leaf_size
        )
        yield pa.record_batch({"tree": [tree.to_bytes()]})


def _search_partition(
    shared: Broadcast, k: int, skip_own_id: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    query_tree = CoverTree.from_bytes(shared.value)
    search = DualTreeSearch(query_tree, k, skip_own_id)
    for batch in batches:
        for tree in batch["tree"]:
            search.visit(CoverTree.from_bytes(tree.as_py()))
    has_match = np.arange(k) < search.counts[:, None]
    query_indices, _ = np.nonzero(has_match)
    matches = {
        "slot": query_indices,
        "id": query_tree.ids[query_indices],
        "match": search.ids[has_match],
        "score": search.scores[has_match],
    }
    yield pa.record_batch(matches)


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("slot").orderBy(F.desc("score"), "match")
    )
    ranked = candidates.withColumn("rank", rank).filter(F.col("rank") <= k)
    return ranked.selectExpr("id as query_id", "rank", "match as vec_id", "score")
