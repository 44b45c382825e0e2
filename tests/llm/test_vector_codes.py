"""Vector codes against rounds of plain assignment over whole codebooks."""

import hashlib
import math

import numpy as np
import pytest

from tripkit.llm import vector_codes


def plain_codes(rows):
    """What the rounds give when each part is compared with each entry."""
    kept = [r for r in rows if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)]
    kept.sort(key=lambda r: r.vec_id)
    parts = np.array([[math.floor(1024 * x) for x in r.embedding] for r in kept]).reshape(len(kept), 4, -1).transpose(1, 0, 2)
    books = parts[:, :256].copy()
    for turn in range(5):
        squares = [((x[:, None] - b[None]) ** 2).sum(2) for x, b in zip(parts, books)]
        codes = [s.argmin(1) for s in squares]
        if turn < 4:
            for x, book, code in zip(parts, books, codes):
                for c in set(code):
                    book[c] = x[code == c].sum(0) // (code == c).sum()
    errors = sum(s.min(1) for s in squares).tolist()
    by_label = {}
    for r, e in zip(kept, errors):
        by_label[r.label] = by_label.get(r.label, 0) + e
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel().tolist()).encode()).hexdigest()
    return {
        r.vec_id: ("".join(f"{c[i]:02x}" for c in codes), errors[i], by_label[r.label], digest) for i, r in enumerate(kept)
    }


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_codes_equal_plain_ones(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet").collect()
    found = vector_codes.compressed_vectors(spark, f"{data_root}/{folder}").collect()
    assert {r.vec_id: tuple(r)[1:] for r in found} == plain_codes(rows)
    assert len(found) == len({r.vec_id for r in found})


def test_bounds_stay_true_while_entries_move():
    rng = np.random.default_rng(5)
    points, books = rng.integers(-40, 40, (3000, 3)), rng.integers(-40, 40, (60, 3))  # small numbers give many ties
    near, bounds = vector_codes.closest(points, books, 8)
    for kept in (8, 5, 5, 3, 2):
        new = books + rng.integers(-3, 4, books.shape) * (rng.random((60, 1)) < 0.5)
        moved = np.ceil(np.sqrt(((new - books) ** 2).sum(1))).astype(int)
        books = new
        near, bounds, needed = vector_codes.reassign(points, books, moved, near, bounds, kept)
        squares = vector_codes.distances(points, books)
        assert (near[:, 0] == squares.argmin(1)).all() and near.shape[1] == kept
        assert (np.maximum(bounds[:, :-1], 0) ** 2 <= np.take_along_axis(squares, near, 1)).all()
        others = squares.copy()
        np.put_along_axis(others, near, 2**40, 1)
        assert (bounds[:, -1] ** 2 <= others.min(1)).all()
        assert 0 < (needed == 1).sum()


def test_odd_vectors(spark):
    # Made-up rows: only two of them are usable, and these are equal.
    good = [0.5, -0.25, 0.0, 1.0]
    vectors = [(1, good), (1, good), (2, None), (3, [None, *good[1:]]), (4, [math.nan, *good[1:]]), (5, [math.inf, *good[1:]]), (6, []), (7, [1e9, *good[1:]])]
    rows = spark.createDataFrame([(i, v, None, "x") for i, v in vectors], "vec_id long, embedding array<double>, label int, code string")
    codes, books = vector_codes.fit_codes(rows, length=4)
    found = codes.collect()
    assert [(r.id, bytes(r.code), r.error) for r in found] == [(1, bytes(4), 0)] * 2
    assert vector_codes.decoded(bytes(found[0].code), books).tolist() == good
    assert vector_codes.fit_codes(rows.where("vec_id = 2"), length=4)[0].collect() == []
