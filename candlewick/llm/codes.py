"""Short codes for vectors: each part of a vector is named by the nearest entry of that part's codebook.

Codebooks are fitted in rounds over whole-number components, so distances, ties and sums are exact and the result
doesn't depend on how the rows are dealt out.  Between rounds every vector keeps, per part and group of entries, a
lower bound on its distance to the nearest entry of that group, and the round in which that bound was measured.  All
earlier codebooks are kept too.  A bound then shrinks only by the net way an entry has come since its own round (the
norm of the summed steps), not by the length of every step in between.  A group is measured again only if its bound
no longer exceeds the distance to the vector's own entry.

Each round is one pass over the vectors.  Its tasks write the new codes and bounds together with their sums per entry;
only the summed codebooks, whose size doesn't depend on the data, come to the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.llm.topk import usable
from candlewick.session import new_run_dir

# Groups of entries that share a bound, for each part.
GROUPS = 16

# Largest whole-number component: squared distances then stay exact in double precision.
LARGEST = 1 << 22

# Columns that a round writes besides the id and the group: a vector's state and error, or the sums of an entry.
WRITTEN = "vector array<int>, codes binary, bounds binary, stamps binary, error bigint, entry int, sums array<bigint>"


def entry_groups(entries: np.ndarray, groups: int) -> np.ndarray:
    """The group of each entry: that of the nearest of the first ``groups`` entries."""
    seeds = entries[:groups].astype(np.float64)
    return ((entries[:, None, :] - seeds[None]) ** 2).sum(axis=2).argmin(axis=1)


def nearest_entries(
    x: np.ndarray,
    history: list[np.ndarray],
    group: np.ndarray,
    code: np.ndarray,
    bound: np.ndarray,
    stamp: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Each row's nearest entry of the newest codebook (ties: the lower index) and its squared distance.

    ``code`` holds the entries of the round before.  ``bound`` and ``stamp`` have a column for each group and are
    brought up to date in place.  The last value returned counts the distances measured.
    """
    now, entries = len(history) - 1, history[-1].astype(np.float64)
    moved = np.stack([np.sqrt(((entries - old) ** 2).sum(axis=1)) for old in history])
    way = np.zeros((len(history), bound.shape[1]))
    for g in np.unique(group):
        way[:, g] = moved[:, group == g].max(axis=1)
    exact = np.float32 if x.shape[1] * (np.abs(x).max(initial=0) + np.abs(entries).max()) ** 2 < 1 << 24 else np.float64
    x, entries = x.astype(exact), entries.astype(exact)
    norms, lengths = (entries**2).sum(axis=1), (x**2).sum(axis=1)
    old = code
    own = ((x - entries[old]) ** 2).sum(axis=1)
    reach = np.sqrt(own.astype(np.float64))
    current = bound - way[stamp, np.arange(bound.shape[1])]
    open_groups = current <= (reach * (1 + 1e-9) + 1e-9)[:, None]
    best, winner = own.copy(), old.copy()
    measured, nearest = len(x), {}
    for g in np.unique(group):
        rows, members = np.flatnonzero(open_groups[:, g]), np.flatnonzero(group == g)
        if not len(rows):
            continue
        squares = norms[members] - 2 * (x[rows] @ entries[members].T) + lengths[rows, None]
        measured += squares.size
        at = squares.argmin(axis=1)
        first = squares[np.arange(len(rows)), at]
        squares[np.arange(len(rows)), at] = np.inf
        nearest[g] = rows, first, squares.min(axis=1)
        better = (first < best[rows]) | ((first == best[rows]) & (members[at] < winner[rows]))
        best[rows[better]], winner[rows[better]] = first[better], members[at[better]]
    # Where the own entry was left, it is one more entry that its group's bound has to cover.
    left = np.flatnonzero((winner != old) & ~open_groups[np.arange(len(x)), group[old]])
    bound[left, group[old[left]]] = np.minimum(current[left, group[old[left]]], reach[left])
    stamp[left, group[old[left]]] = now
    for g, (rows, first, second) in nearest.items():
        bound[rows, g] = np.sqrt(np.where(group[winner[rows]] == g, second, first).astype(np.float64))
        stamp[rows, g] = now
    return winner, best, measured


def _bytes_column(values: np.ndarray) -> pa.Array:
    """One binary value for each row of a matrix."""
    values = np.ascontiguousarray(values)
    width = values.dtype.itemsize * values.shape[1]
    return pa.Array.from_buffers(pa.binary(width), len(values), [None, pa.py_buffer(values)]).cast(pa.binary())


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    """The rows of equally long binary or list values as a matrix."""
    if pa.types.is_binary(column.type):
        return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(len(column), -1).copy()
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _rounded_down(bound: np.ndarray) -> np.ndarray:
    """Bounds in half precision, never above the given ones."""
    return np.nextafter(np.clip(bound, 0, 65504).astype(np.float16), np.float16(-np.inf))


def _round(
    batches: Iterator[pa.RecordBatch], history: list[np.ndarray], groups: np.ndarray, scale: int
) -> Iterator[pa.RecordBatch]:
    """Codes of every vector by the newest codebooks; after them, the sums of this task's parts by entry."""
    parts, size, width = history[0].shape
    n_groups = int(groups.max()) + 1
    sums = np.zeros((parts, size, width + 1), dtype=np.int64)
    for batch in batches:
        n = len(batch)
        if not n:
            continue
        vector = batch["vector"]
        lengths = np.diff(vector.offsets.to_numpy())
        if (lengths != parts * width).any():
            raise ValueError(f"vectors need {parts * width} components each, some have {lengths[lengths != parts * width][0]}")
        if "codes" in batch.schema.names:
            whole = _matrix(vector, np.int64)
            codes = _matrix(batch["codes"], np.uint8)
            bounds = _matrix(batch["bounds"], np.float16).astype(np.float64).reshape(n, parts, n_groups)
            stamps = _matrix(batch["stamps"], np.uint8).reshape(n, parts, n_groups)
        else:
            floored = np.floor(_matrix(vector, np.float64) * scale)
            if np.abs(floored).max() > LARGEST:
                raise ValueError(f"components times {scale} must not exceed {LARGEST}")
            whole = floored.astype(np.int64)
            codes = np.zeros((n, parts), dtype=np.uint8)
            bounds = np.full((n, parts, n_groups), -np.inf)
            stamps = np.zeros((n, parts, n_groups), dtype=np.uint8)
        error = np.zeros(n, dtype=np.int64)
        for p in range(parts):
            x = whole[:, p * width : (p + 1) * width]
            books = [book[p] for book in history]
            found, squares, _ = nearest_entries(x, books, groups[p], codes[:, p].astype(np.int64), bounds[:, p], stamps[:, p])
            codes[:, p] = found
            error += squares.astype(np.int64)
            order = np.argsort(found, kind="stable")
            used, first = np.unique(found[order], return_index=True)
            sums[p, used, 1:] += np.add.reduceat(x[order], first, axis=0)
            sums[p, used, 0] += np.diff(np.append(first, n))
        schema = _written_schema(batch["group"].type)
        offsets = pa.array(np.arange(n + 1, dtype=np.int32) * (parts * width))
        state = {
            "vec_id": batch["vec_id"],
            "group": batch["group"],
            "vector": pa.ListArray.from_arrays(offsets, pa.array(whole.ravel().astype(np.int32))),
            "codes": _bytes_column(codes),
            "bounds": _bytes_column(_rounded_down(bounds).reshape(n, -1)),
            "stamps": _bytes_column(stamps.reshape(n, -1)),
            "error": pa.array(error),
        }
        yield _filled(state, n, schema)
    used = np.flatnonzero(sums[:, :, 0])
    if len(used):
        offsets = pa.array(np.arange(len(used) + 1, dtype=np.int32) * (width + 1))
        rows = pa.ListArray.from_arrays(offsets, pa.array(sums.reshape(parts * size, -1)[used].ravel()))
        yield _filled({"entry": pa.array(used.astype(np.int32)), "sums": rows}, len(used), schema)


def _written_schema(group: pa.DataType) -> pa.Schema:
    longs, ints, binary = pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()
    return pa.schema(
        {
            "vec_id": pa.int64(),
            "group": group,
            "vector": ints,
            "codes": binary,
            "bounds": binary,
            "stamps": binary,
            "error": pa.int64(),
            "entry": pa.int32(),
            "sums": longs,
        }
    )


def _filled(columns: dict[str, pa.Array], n: int, schema: pa.Schema) -> pa.RecordBatch:
    """A batch with all columns of the schema, nulls where none is given."""
    arrays = [columns[f.name].cast(f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def compress_vectors(
    vectors: DataFrame,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str | None = None,
) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, group, codes, error) of every vector, and the final codebooks as parts x entries x components.

    Components become ``floor(scale * x)``.  A part's codebook starts as that part of the vectors with the smallest
    ids (ties: the smaller vector); each round assigns all parts to their nearest entries and replaces each entry
    that was used by the floored mean of its parts.  ``codes`` has one byte for each part, ``error`` is the summed
    squared distance to the entries, and ``group`` repeats ``group_col`` if one is given.

    Vectors that are null, empty or hold null or non-finite components take no part, nor do rows without an id;
    repeated rows count as often as they stand there.  With fewer vectors than entries, the codebooks are smaller;
    an empty table gives no rows and empty codebooks.  All vectors need the same number of components, a multiple
    of ``parts``, of at most ``LARGEST / scale`` each; others raise ValueError.  Needs a checkpoint folder.
    """
    if not 1 <= entries <= 256:
        raise ValueError("entries are numbered by one byte: 1 to 256")
    spark = vectors.sparkSession
    group = F.col(group_col) if group_col else F.lit(None).cast("int")
    rows = vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("vec_id"), group.alias("group"), F.col(vector_col).cast("array<double>").alias("vector")
    )
    first = [row.vector for row in rows.select("vec_id", "vector").orderBy("vec_id", "vector").limit(entries).collect()]
    schema = T.StructType([*rows.drop("vector").schema.fields, *T.StructType.fromDDL(WRITTEN).fields])
    if not first:
        return spark.createDataFrame([], schema).select("vec_id", "group", "codes", "error"), np.zeros((parts, 0, 0), np.int64)
    if len({len(v) for v in first}) > 1 or len(first[0]) % parts:
        raise ValueError(f"vectors need equally many components, a multiple of {parts}")
    start = np.floor(np.array(first) * scale).astype(np.int64)
    history = [start.reshape(len(first), parts, -1).transpose(1, 0, 2)]
    groups = np.stack([entry_groups(book, min(GROUPS, len(first))) for book in history[0]])
    folder = new_run_dir(spark, "vector-codes")
    state = rows
    for number in range(rounds + 1):
        books = list(history)
        step = state.mapInArrow(lambda batches, books=books: _round(batches, books, groups, scale), schema)
        step.write.parquet(f"{folder}/{number}")
        written = spark.read.parquet(f"{folder}/{number}")
        state = written.where("entry IS NULL").drop("entry", "sums", "error")
        if number < rounds:
            history.append(_means(written, history[-1]))
    return written.where("entry IS NULL").select("vec_id", "group", "codes", "error"), history[-1]


def _means(written: DataFrame, books: np.ndarray) -> np.ndarray:
    """The next codebooks: floored means of the parts of each entry; entries without parts stay."""
    totals = written.where("entry IS NOT NULL").select("entry", F.posexplode("sums").alias("at", "value"))
    table = totals.groupBy("entry", "at").agg(F.sum("value").alias("value")).toArrow()
    parts, size, width = books.shape
    sums = np.zeros((parts * size, width + 1), dtype=np.int64)
    sums[table["entry"].to_numpy(), table["at"].to_numpy()] = table["value"].to_numpy()
    counts = sums[:, :1]
    return np.where(counts > 0, sums[:, 1:] // np.maximum(counts, 1), books.reshape(parts * size, width)).reshape(books.shape)


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of four bytes for all embeddings, with their errors and those of their whole label."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    coded, books = compress_vectors(table, group_col="label")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy(F.col("group").alias("label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("group").eqNullSafe(F.col("label"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
