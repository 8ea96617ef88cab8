"""Vector codes against a brute-force version on small made-up tables."""

import hashlib

import numpy as np
import pytest

from rfmlens.llm.vector_codes import choose_pivots, code_vectors, embedding_codes, nearest_entries, squared_gaps

ROWS = "vec_id bigint, embedding array<float>, label int, code string, error int"


def brute_codes(vectors, parts, entries, rounds, scale=256):
    """Codes, errors and codebooks by evaluating every distance; ``vectors`` come in order of their numbers."""
    values = [[int(np.floor(scale * float(x))) for x in v] for v in vectors]
    width = len(values[0]) // parts
    books = [[v[p * width : (p + 1) * width] for v in values[:entries]] for p in range(parts)]

    def nearest(v, p):
        own = v[p * width : (p + 1) * width]
        return min((sum((a - b) ** 2 for a, b in zip(own, entry)), i) for i, entry in enumerate(books[p]))

    for _ in range(rounds):
        moved = []
        for p in range(parts):
            held = [[] for _ in books[p]]
            for v in values:
                held[nearest(v, p)[1]].append(v[p * width : (p + 1) * width])
            moved.append([[sum(c) // len(own) for c in zip(*own)] if own else entry for own, entry in zip(held, books[p])])
        books = moved
    found = [[nearest(v, p) for p in range(parts)] for v in values]
    return [bytes(i for _, i in row) for row in found], [sum(gap for gap, _ in row) for row in found], books


@pytest.mark.parametrize("count", [300, 5])
def test_codes_equal_brute_force(spark, count):
    drawn = np.random.default_rng(3).normal(0, 0.05, (count, 8)).round(3).astype(np.float32)
    drawn[count // 2] = drawn[0]
    rows = [(i * 3, drawn[i].tolist(), i % 2, "kept", 1) for i in range(count)]
    coded = code_vectors(spark.createDataFrame(rows, ROWS).repartition(3), ("label",), parts=4, entries=16)
    codes, errors, books = brute_codes(drawn, 4, 16, 2)
    found = coded.codes.orderBy("vec_id").collect()
    assert [bytes(r["code"]) for r in found] == codes
    assert [r["error"] for r in found] == errors
    assert [r["label"] for r in found] == [i % 2 for i in range(count)]
    assert coded.codebooks.tolist() == books


def test_bounds_save_evaluations_and_keep_the_nearest():
    random = np.random.default_rng(8)
    points, codebook = random.integers(-130, 130, (2000, 4)), random.integers(-130, 130, (64, 4))
    codebook[40] = codebook[7]
    pivots = choose_pivots(codebook, 6)
    entry, best, evaluated = nearest_entries(points, squared_gaps(points, pivots), codebook, pivots)
    every = squared_gaps(points, codebook)
    assert (entry == every.argmin(axis=1)).all() and (best == every.min(axis=1)).all()
    assert evaluated < every.size / 8


def test_odd_vectors(spark):
    usual = [0.5, -0.25, 0.0, 1.0]
    rows = [
        (5, usual, None, None, 0), (5, usual, None, None, 0), (None, usual, 1, None, 0), (1, [0.0] * 4, 1, None, 0),
        (2, None, 1, None, 0), (3, [0.5, None, 0.0, 1.0], 1, None, 0), (4, [float("nan")] * 4, 1, None, 0),
        (6, [float("inf"), 0.0, 0.0, 0.0], 1, None, 0), (7, [1.0, 2.0], 1, None, 0), (8, [], 1, None, 0), (9, [3e38] * 4, 1, None, 0),
    ]
    table = spark.createDataFrame(rows, ROWS)
    coded = code_vectors(table, parts=2, entries=2)
    assert sorted((r["vec_id"] or 0, r["error"]) for r in coded.codes.collect()) == [(0, 0), (1, 0), (5, 0), (5, 0)]
    empty = code_vectors(table.limit(0), parts=2)
    assert empty.codes.count() == 0 and empty.codebooks.size == 0


def test_digests_of_a_stored_table(spark, tmp_path):
    drawn = np.random.default_rng(4).normal(0, 0.1, (90, 32)).astype(np.float32)
    rows = [(i, v.tolist(), None if i % 3 == 0 else i % 3, "", 0) for i, v in enumerate(drawn)]
    spark.createDataFrame(rows, ROWS).write.parquet(f"{tmp_path}/embeddings.parquet")
    codes, errors, books = brute_codes(drawn, 16, 64, 2)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = {r["vec_id"]: r for r in embedding_codes(spark, str(tmp_path)).collect()}
    for i in range(90):
        assert tuple(found[i]) == (i, codes[i].hex(), errors[i], sum(errors[i % 3 :: 3]), digest)
