"""Vector codes against plain k-means over whole numbers."""

import numpy as np
import pytest

from candlewick.llm import codes


def plain_codes(vectors, parts, entries, rounds, scale):
    whole = np.floor(np.array(vectors) * scale).astype(np.int64)
    width = whole.shape[1] // parts
    books, assigned, error = [], [], np.zeros(len(whole), np.int64)
    for p in range(parts):
        x = whole[:, p * width : (p + 1) * width]
        book = x[:entries].copy()
        for number in range(rounds + 1):
            squares = ((x[:, None] - book[None]) ** 2).sum(axis=2)
            nearest = squares.argmin(axis=1)
            if number < rounds:
                for e in set(nearest.tolist()):
                    own = x[nearest == e]
                    book[e] = own.sum(axis=0) // len(own)
        books.append(book)
        assigned.append(nearest)
        error += squares.min(axis=1)
    return np.stack(assigned, axis=1), error, np.stack(books)


def test_codes_and_codebooks_equal_plain_rounds(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(400, 8)).round(2)
    vectors[50:90] = vectors[10]  # ties and copies
    rows = [(int(i), v.tolist(), "x") for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, `group` string").repartition(5)
    coded, books = codes.compress_vectors(table, parts=2, entries=20, rounds=3, scale=100)
    got = coded.orderBy("vec_id").collect()
    assigned, error, expected = plain_codes(vectors, 2, 20, 3, 100)
    assert [list(r.codes) for r in got] == assigned.tolist()
    assert [r.error for r in got] == error.tolist()
    assert (books == expected).all()


def test_unusable_vectors_take_no_part_and_few_rows_make_small_codebooks(spark):
    nan = float("nan")
    rows = [(1, [0.5, 1.0]), (2, None), (3, [nan, 1.0]), (4, [None, 1.0]), (5, []), (6, [0.5, 1.0]), (6, [0.5, 1.0]), (None, [1.0, 1.0])]
    coded, books = codes.compress_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), parts=2, scale=2)
    assert sorted((r.vec_id, bytes(r.codes), r.error) for r in coded.collect()) == [(1, b"\0\0", 0), (6, b"\0\0", 0), (6, b"\0\0", 0)]
    assert books.tolist() == [[[1]] * 3, [[2]] * 3]


def test_no_vectors_give_no_codes(spark):
    coded, books = codes.compress_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert coded.collect() == [] and books.size == 0


def test_vectors_of_other_lengths_are_refused(spark):
    table = spark.createDataFrame([(i, [1.0] * (4 if i < 300 else 8)) for i in range(301)], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="components"):
        codes.compress_vectors(table)


def test_bounds_save_most_distances_once_entries_settle():
    rng = np.random.default_rng(1)
    centres = rng.integers(-5000, 5000, (40, 4))
    x = centres[rng.integers(0, 40, 3000)] + rng.integers(-20, 20, (3000, 4))
    book = centres + 3
    group = codes.entry_groups(book, 8)
    bound, stamp = np.full((3000, 8), -np.inf), np.zeros((3000, 8), dtype=int)
    code, _, everything = codes.nearest_entries(x, [book], group, np.zeros(3000, int), bound, stamp)
    again, squares, measured = codes.nearest_entries(x, [book, centres], group, code, bound, stamp)
    exact = ((x[:, None] - centres[None]) ** 2).sum(axis=2)
    assert (again == exact.argmin(axis=1)).all() and (squares == exact.min(axis=1)).all()
    assert measured < everything / 3


def test_registered_codes_sum_errors_over_labels(spark, tmp_path):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=8).tolist(), None if i % 3 == 0 else i % 3) for i in range(60)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = codes.vector_codes(spark, str(tmp_path)).collect()
    sums = {}
    for r in got:
        sums.setdefault(r.vec_id % 3, []).append(r)
    assert len(got) == 60 and all(len(r.code) == 8 and len(r.codebooks_sha256) == 64 for r in got)
    for own in sums.values():
        assert {r.label_error for r in own} == {sum(r.error for r in own)}
