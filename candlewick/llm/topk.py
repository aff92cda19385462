"""Exact inner-product search by reading sorted component lists, without random access.

Every component of the vectors is a list sorted by value.  Queries read the lists from the end that their own
component favours: from the top for a positive weight, from the bottom for a negative one.  What has been read
gives each vector a lower bound (unread components take the list's last value) and an upper bound (they take the
value reached so far).  A vector whose upper bound lies below the k-th best lower bound is out for good.  Reading
stops once few are left, and only those get their final scores.

Vectors and queries are dealt out in blocks: each task reads one block of vectors for one block of queries and
keeps its best k, and the best of all blocks are merged.  All queries of a block read the lists in step, so a
round of bounds for all of them is a matrix product.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows of a block of vectors and of a block of queries.
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 512

# Shares of each list that have been read after each round.
ROUNDS = (0.8, 0.92)


def block_rows(table: pa.Table, column: str) -> np.ndarray:
    """The vectors of an Arrow list column as a matrix."""
    values = table[column].combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def best_of_row(query: np.ndarray, score: np.ndarray, vec_id: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k highest scores, best first, ties to the smaller id."""
    order = np.lexsort((vec_id, -score, query))
    query = query[order]
    first = np.searchsorted(query, query)
    return order[np.arange(len(order)) - first < k]


def read_lists(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(query, vector) positions of every pair that may be among the query's best k.

    ``own`` marks pairs that don't count.
    """
    n = len(vectors)
    pairs = np.nonzero(~own)
    if n <= 2 * k:
        return pairs
    # Whole-number products are exact in the narrowest float type that can hold them.
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * vectors.shape[1]
    kind = np.float32 if largest < 1 << 22 else np.float64
    slack = 0 if largest < 1 << 50 else largest * 1e-12
    up, down = np.maximum(queries, 0).astype(kind), np.minimum(queries, 0).astype(kind)
    lists = np.sort(vectors, axis=0)
    for share in ROUNDS:
        read = int(share * n)
        # Components not yet read: from the top, values below this; from the bottom, values above that.
        top, bottom = lists[n - read], lists[read - 1]
        upper = up @ np.maximum(vectors, top).T.astype(kind) + down @ np.minimum(vectors, bottom).T.astype(kind)
        lower = up @ np.where(vectors < top, lists[0], vectors).T.astype(kind)
        lower += down @ np.where(vectors > bottom, lists[-1], vectors).T.astype(kind)
        lower[own] = -np.inf
        least = np.partition(lower, n - k - 1, axis=1)[:, n - k - 1 : n - k]
        pairs = np.nonzero((upper >= least - slack) & ~own)
        if len(pairs[0]) <= 4 * k * len(queries):
            break
    return pairs


def _search(key: tuple, left: pa.Table, right: pa.Table, k: int) -> pa.Table:
    query_id, vec_id = left["id"].to_numpy(), right["id"].to_numpy()
    found = [np.zeros(0, np.int64)] * 3
    if len(query_id) and len(vec_id):
        queries, vectors = block_rows(left, "vector"), block_rows(right, "vector")
        q, v = read_lists(queries, vectors, query_id[:, None] == vec_id[None, :], k)
        score = np.concatenate(
            [np.einsum("ij,ij->i", queries[q[i : i + 65536]], vectors[v[i : i + 65536]]) for i in range(0, len(q), 65536)]
            or [np.zeros(0, np.int64)]
        )
        best = best_of_row(q, score, vec_id[v], k)
        found = [query_id[q[best]], vec_id[v[best]], score[best]]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, found))))


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def search_top(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    scale: int = 64,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The k highest inner products of each query with all other vectors.

    Components are turned into ``floor(scale * x)``, so scores are whole numbers and exact.  ``is_query`` picks
    the queries by columns of the table.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties to
    the smaller id.  A query's own id is no candidate.  Vectors that are null, empty or hold null or non-finite
    components take no part, nor do rows without an id; repeated rows are one vector.  All others need the same
    number of components, and products within 64 bits.
    """
    whole = F.transform(vector_col, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long"))
    rows = vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), whole.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    ).distinct()
    sizes = rows.agg(F.count("*").alias("all"), F.count_if("asks").alias("asking")).first()
    n_vectors = max(1, -(-sizes["all"] // BLOCK_VECTORS))
    n_queries = max(1, -(-sizes["asking"] // BLOCK_QUERIES))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    part = F.xxhash64("id")
    left = rows.where("asks").select("id", "vector", F.pmod(part, F.lit(n_queries)).cast("int").alias("q"), every(n_vectors).alias("v"))
    right = rows.select("id", "vector", F.pmod(part, F.lit(n_vectors)).cast("int").alias("v"), every(n_queries).alias("q"))
    found = (
        left.groupBy("q", "v")
        .cogroup(right.groupBy("q", "v"))
        .applyInArrow(partial(_search, k=k), "query_id long, vec_id long, score long")
    )
    return rank_best(found, k)


def rank_best(found: DataFrame, k: int) -> DataFrame:
    """The best k rows of each query, from at most k a query and block."""
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id"))), 1, k)
    merged = found.groupBy("query_id").agg(best.alias("best"))
    return merged.select("query_id", F.posexplode("best").alias("at", "hit")).select(
        "query_id",
        (F.col("at") + 1).cast("int").alias("rank"),
        F.col("hit.vec_id").alias("vec_id"),
        (-F.col("hit.minus")).alias("score"),
    )


def highest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others."""
    return search_top(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
