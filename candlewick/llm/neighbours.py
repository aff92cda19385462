"""Approximate nearest neighbours by cosine: inverted lists scanned in blocks of rotated dimensions.

Vectors are scaled to length 1 and turned by one random rotation, so that any first part of the dimensions holds
its fair share of a squared distance.  They are filed under the nearest of a set of centres.  A query reads the lists of the centres nearest to
it.  Within a list, distances grow block by block of dimensions.  After each block a test asks whether the whole
distance could still be below the k-th best so far, given how far a partial distance usually strays from its
share; candidates that fail are dropped before their remaining dimensions are read.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.topk import best_of_row, block_rows, rank_best, usable
from candlewick.llm.words import mix

# Vectors read to place the centres; all vectors are indexed.
SAMPLE = 20_000

# Rows that a list has on average; one of more than four times as many is dealt out in parts.
LIST_ROWS = 2048

# Queries that meet a part of a list in one task, and those that are scanned at a time.
BLOCK_QUERIES, SCANNED_QUERIES = 8192, 512

# Share of all lists that a query reads.
PROBED = 0.9

# Dimensions read at a time, as shares of all, and how many usual strayings a partial distance is forgiven.
STEPS, FORGIVEN = (0.5, 0.75), 2.2


def rotation(n: int, seed: int = 7) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((n, n)))
    return q * np.sign(np.diag(r))


def place_centres(sample: np.ndarray, n: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means."""
    centres = sample[np.random.default_rng(3).permutation(len(sample))[:n]]
    for _ in range(rounds):
        nearest = np.argmax(sample @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-300), centres)
    return centres


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _own_lists(batches, centres: np.ndarray):
    for batch in batches:
        if batch.num_rows:
            near = unit_rows(block_rows(pa.Table.from_batches([batch]), "vector")) @ centres.T
            yield pa.RecordBatch.from_pydict({"list": pa.array(np.argmax(near, axis=1), pa.int64())})


def _file(batches, centres: np.ndarray | None, probed: int, parts: np.ndarray, blocks: int):
    """Each vector's part of its list, once for each block of queries, and all parts of the lists that a query reads."""
    before = np.cumsum(parts) - parts
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not table.num_rows:
            continue
        near = np.zeros((table.num_rows, 1)) if centres is None else unit_rows(block_rows(table, "vector")) @ centres.T
        mixed = mix(table["id"].to_numpy().astype(np.uint64))
        own = np.argmax(near, axis=1)
        own_part = before[own] + (mixed % parts[own].astype(np.uint64)).astype(np.int64)
        asking = np.flatnonzero(table["asks"].to_numpy())
        read = np.argpartition(-near[asking], probed - 1, axis=1)[:, :probed].ravel()
        times = parts[read]
        reader = np.repeat(np.repeat(asking, probed), times)
        read_part = np.repeat(before[read] - np.cumsum(times) + times, times) + np.arange(len(reader))
        at = np.concatenate([np.repeat(np.arange(len(own)), blocks), reader])
        part = np.concatenate([np.repeat(own_part, blocks), read_part])
        block = np.concatenate([np.tile(np.arange(blocks), len(own)), (mixed[reader] >> np.uint64(32)).astype(np.int64) % blocks])
        asks = np.arange(len(at)) >= len(own) * blocks
        for i in range(0, len(at), 16384):
            some = slice(i, i + 16384)
            out = table.select(["id", "vector"]).take(pa.array(at[some]))
            for name, values in (("part", part), ("block", block), ("asks", asks)):
                out = out.append_column(name, pa.array(values[some]))
            yield from out.to_batches()


def scan_list(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(query, vector) positions left after the dimension scan; rows are rotated unit vectors."""
    dims = vectors.shape[1]
    if len(vectors) <= 4 * k:
        return np.nonzero(~own)
    q, v = queries.astype(np.float32), vectors.astype(np.float32)
    # The k-th best whole distance among a first few candidates is the bar to beat.
    first = 2.0 - 2.0 * (q @ v[: max(4 * k, len(v) // 8)].T)
    first[own[:, : first.shape[1]]] = np.inf
    bar = np.partition(first, k - 1, axis=1)[:, k - 1]
    sets_bar = first <= bar[:, None]
    # Rounding of float32 sums, which is all that is left of the distance between equal vectors.
    noise = 1e-6 * dims
    done, pairs, partial_distance = 0, None, None
    for share in STEPS:
        end = max(done + 1, int(share * dims))
        if pairs is None:
            a, b = q[:, :end], v[:, :end]
            partial_distance = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2.0 * (a @ b.T)
            strays = FORGIVEN * np.sqrt(2.0 * (1 - end / dims) / end)
            near = partial_distance * (dims / end) <= bar[:, None] * (1 + strays) + noise
            near[:, : first.shape[1]] |= sets_bar
            pairs = np.nonzero(near & ~own)
            partial_distance = partial_distance[pairs]
        elif end < dims:
            step = q[pairs[0], done:end] - v[pairs[1], done:end]
            partial_distance = partial_distance + np.einsum("ij,ij->i", step, step)
            strays = FORGIVEN * np.sqrt(2.0 * (1 - end / dims) / end)
            keep = partial_distance * (dims / end) <= bar[pairs[0]] * (1 + strays) + noise
            early = np.flatnonzero(pairs[1] < first.shape[1])
            keep[early] |= sets_bar[pairs[0][early], pairs[1][early]]
            pairs, partial_distance = (pairs[0][keep], pairs[1][keep]), partial_distance[keep]
        done = end
    return pairs


def _scan(key: tuple, left: pa.Table, right: pa.Table, k: int) -> pa.Table:
    query_id, vec_id = left["id"].to_numpy(), right["id"].to_numpy()
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(query_id) and len(vec_id):
        queries, vectors = block_rows(left, "vector"), block_rows(right, "vector")
        turn = rotation(vectors.shape[1])
        turned_queries, turned = unit_rows(queries) @ turn, unit_rows(vectors) @ turn
        for start in range(0, len(queries), SCANNED_QUERIES):
            some = slice(start, start + SCANNED_QUERIES)
            q, v = scan_list(turned_queries[some], turned, query_id[some, None] == vec_id[None, :], k)
            q = q + start
            score = np.zeros(len(q))
            for i in range(0, len(q), 65536):
                a, b = queries[q[i : i + 65536]], vectors[v[i : i + 65536]]
                score[i : i + 65536] = np.einsum("ij,ij->i", a, b) / np.sqrt(
                    np.einsum("ij,ij->i", a, a) * np.einsum("ij,ij->i", b, b)
                )
            best = best_of_row(q, score, vec_id[v], k)
            found.append((query_id[q[best]], vec_id[v[best]], score[best]))
    return pa.table(dict(zip(("query_id", "vec_id", "score"), (pa.array(np.concatenate(x)) for x in zip(*found)))))


def search_near(
    vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The k nearest other vectors that each query finds, by cosine.

    The centres are placed on at most ``SAMPLE`` vectors, picked by a hash of their ids; every vector is indexed.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine of the original vectors in double
    precision, ties to the smaller id.  Vectors that are null, empty, zero or hold null or non-finite components take
    no part, nor do rows without an id; repeated rows are one vector.  All others need the same number of components.
    """
    vector = F.col(vector_col)
    rows = vectors.where(usable(vector) & F.exists(vector, lambda x: x != 0) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"),
        vector.cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    ).distinct()
    sizes = rows.agg(F.count("*").alias("all"), F.count_if("asks").alias("asking")).first()
    n_lists = max(1, min(SAMPLE // 40, sizes["all"] // LIST_ROWS))
    centres, in_list = None, np.array([sizes["all"]])
    if n_lists > 1:
        sample = rows.select("vector").orderBy(F.xxhash64("id")).limit(SAMPLE).toArrow()
        centres = place_centres(unit_rows(block_rows(sample, "vector")), n_lists)
        in_list = np.zeros(n_lists, np.int64)
        for row in rows.select("vector").mapInArrow(partial(_own_lists, centres=centres), "list long").groupBy("list").count().collect():
            in_list[row["list"]] = row["count"]
    file = partial(
        _file,
        centres=centres,
        probed=max(1, round(PROBED * n_lists)),
        parts=np.maximum(1, -(-in_list // (4 * LIST_ROWS))),
        blocks=max(1, -(-sizes["asking"] // BLOCK_QUERIES)),
    )
    filed = rows.mapInArrow(file, "id long, vector array<double>, part long, block long, asks boolean")
    found = (
        filed.where("asks")
        .groupBy("part", "block")
        .cogroup(filed.where("NOT asks").groupBy("part", "block"))
        .applyInArrow(partial(_scan, k=k), "query_id long, vec_id long, score double")
    )
    return rank_best(found, k)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest vectors of every fiftieth vector."""
    return search_near(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
