"""Product codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Components are scaled to integers and vectors cut into equal parts; every part
position has a codebook of its own, fitted by rounds of assignment and
averaging.  All distances are exact integers, so a result never depends on how
rows are spread or added up.

An assignment rarely looks at a whole codebook.  For each part of each vector
the ``b`` closest entries are kept from round to round, in order, with a lower
bound on the distance to each, and one outer bound on the distance to any other
entry.  When entries move, the bounds shrink by as much.  A part whose own
entry is closer than all bounds keeps it.  Where only kept entries are in
reach, these are measured again; where the outer bound is in reach, all are.
The next round keeps as many entries as nearly all parts turned out to need.

Defined cases: vectors that are null, hold a null or non-finite component, have
another length than ``length`` or a component of ``LARGEST`` or more after
scaling are left out; ties go to the entry with the lower number; rows with
equal ids are vectors of their own, ordered by their components for the first
codebook; fewer vectors than entries make a smaller codebook.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.tables import read_corpus_table
from tripkit.sources.workspace import saved

SCALE, PARTS, ENTRIES, ROUNDS = 1024, 4, 256, 4
#: Components beyond this would not leave room for exact squares.
LARGEST = 2**21
#: Entries kept for each part at first, and at least; and the share of parts that they should settle.
FIRST_KEPT, LEAST_KEPT, SETTLED = 12, 2, 0.98

_STATE = "vec binary, near binary, bounds binary"


def scaled_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, length: int) -> DataFrame:
    """(id, label, vec) of the usable vectors, with integer components packed into ``vec``."""
    x = F.col(vector_col)
    scaled = F.transform(x, lambda v: F.floor(v.cast("double") * SCALE))
    fits = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) < LARGEST / SCALE)
    usable = vectors.where((F.size(x) == length) & F.forall(x, fits))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(2).flatten().to_numpy(zero_copy_only=False).astype("<i4")
            offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * 4 * length
            packed = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(offsets), pa.py_buffer(values)])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), packed], ["id", "label", "vec"])

    kinds = [vectors.schema[c].dataType.simpleString() for c in (id_col, label_col)]
    rows = usable.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), scaled.alias("vec"))
    return rows.mapInArrow(pack, f"id {kinds[0]}, label {kinds[1]}, vec binary")


def _unpacked(column: pa.Array, kind: str, *shape: int) -> np.ndarray:
    """The values of a binary column without nulls, one row for each of its rows."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), *shape)


def _packed(values: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in values], pa.binary())


def distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all entries."""
    product = (points.astype(float) @ entries.T.astype(float)).astype(np.int64)  # exact below LARGEST
    return (points**2).sum(1)[:, None] - 2 * product + (entries**2).sum(1)


def _floor_root(squares: np.ndarray) -> np.ndarray:
    """A whole number not above the root of each square, and less than 2 below it."""
    return np.maximum(np.sqrt(squares.astype(float)).astype(np.int64) - (squares > 2**50), 0)


def closest(points: np.ndarray, entries: np.ndarray, kept: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``kept`` closest entries of each point in order, and the bounds on these and on all others."""
    squares = distances(points, entries)
    numbers = np.arange(len(entries))
    order = np.argsort(squares * len(entries) + numbers, axis=1)[:, : kept + 1]  # ties by number
    bounds = _floor_root(np.take_along_axis(squares, order, 1))
    if order.shape[1] <= kept:  # no others
        bounds = np.column_stack([bounds, np.full(len(points), 2**31 - 1)])
    return order[:, :kept], bounds


def reassign(
    points: np.ndarray, entries: np.ndarray, moved: np.ndarray, near: np.ndarray, bounds: np.ndarray, kept: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``near`` and ``bounds`` after the entries have ``moved`` so far at most; and the kept entries each point needed.

    A point that needed all entries counts as needing one more than were kept.
    """
    bounds = bounds.astype(np.int64)
    near = near.astype(np.int64)
    bounds[:, :-1] -= moved[near]
    bounds[:, -1] -= np.where(bounds[:, -1] == 2**31 - 1, 0, moved.max(initial=0))
    bounds = np.maximum(bounds, 0)
    own = ((points - entries[near[:, 0]]) ** 2).sum(1)
    reached = bounds**2 <= own[:, None]
    reached[:, 0] = True
    needed = reached.shape[1] - np.argmax(reached[:, ::-1], axis=1)  # up to the last bound in reach
    some = np.flatnonzero((needed > 1) & ~reached[:, -1])
    if len(some):
        squares = ((points[some, None, :] - entries[near[some]]) ** 2).sum(2)
        order = np.argsort(squares * len(entries) + near[some], axis=1)
        near[some] = np.take_along_axis(near[some], order, 1)
        bounds[some, :-1] = _floor_root(np.take_along_axis(squares, order, 1))
    lost = np.flatnonzero(reached[:, -1])
    cut = min(kept, near.shape[1])
    if cut < near.shape[1]:  # the outer bound takes in the entries that are let go
        bounds = np.column_stack([bounds[:, :cut], bounds[:, cut:].min(1)])
        near = near[:, :cut]
    if len(lost):
        fresh, fresh_bounds = closest(points[lost], entries, cut)
        near[lost], bounds[lost] = fresh, fresh_bounds
    return near, bounds, needed


def _assign(state: DataFrame, books: np.ndarray, moved: np.ndarray | None, kept: int) -> DataFrame:
    """``state`` with the closest entries under ``books``, squared ``error`` and how many entries each part ``needed``."""
    parts, _, width = books.shape
    ids = [f for f in state.schema.fields if f.name in ("id", "label")]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            points = _unpacked(batch.column("vec"), "<i4", parts, width).astype(np.int64)
            if moved is not None:
                old_near = _unpacked(batch.column("near"), np.uint8, parts, -1)
                old_bounds = _unpacked(batch.column("bounds"), "<i4", parts, -1)
            nears, bounds, needs, error = [], [], [], np.zeros(n, np.int64)
            for p in range(parts):
                if moved is None:
                    near, bound = closest(points[:, p], books[p], kept)
                    need = np.full(n, near.shape[1] + 1)
                else:
                    near, bound, need = reassign(points[:, p], books[p], moved[p], old_near[:, p], old_bounds[:, p], kept)
                error += ((points[:, p] - books[p][near[:, 0]]) ** 2).sum(1)
                nears.append(near)
                bounds.append(bound)
                needs.append(need)
            packed = [
                _packed(np.stack(nears, 1).astype(np.uint8)), _packed(np.stack(bounds, 1).astype("<i4")),
                _packed(np.stack(needs, 1).astype(np.uint8)), pa.array(error),
            ]
            columns = [batch.column(f.name) for f in ids] + [batch.column("vec"), *packed]
            yield pa.RecordBatch.from_arrays(columns, [*[f.name for f in ids], "vec", "near", "bounds", "needed", "error"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ids)
    return state.mapInArrow(assign, f"{fields}, {_STATE}, needed binary, error long")


def _sums(state: DataFrame, shape: tuple[int, int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each codebook entry the sum and number of its parts; and how many parts needed 0, 1, 2... entries."""
    parts, entries, width = shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        needs = np.zeros(256, np.int64)
        for batch in batches:
            if batch.num_rows:
                points = _unpacked(batch.column("vec"), "<i4", parts, width)
                near = _unpacked(batch.column("near"), np.uint8, parts, -1)[:, :, 0].astype(np.int64)
                slots = (near + np.arange(parts) * entries).ravel()
                np.add.at(sums, slots, points.reshape(-1, width))
                counts += np.bincount(slots, minlength=parts * entries)
                needs += np.bincount(_unpacked(batch.column("needed"), np.uint8, parts).ravel(), minlength=256)
        rows = [*np.column_stack([counts, sums]), needs]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(rows)), pa.int32()), pa.array([r.tolist() for r in rows], pa.list_(pa.int64()))], ["slot", "sums"]
        )

    partial = state.select("vec", "near", "needed").mapInArrow(add, "slot int, sums array<long>")
    spread = partial.select("slot", F.posexplode("sums").alias("at", "value"))
    total = np.zeros((parts * entries + 1, max(256, width + 1)), np.int64)
    for slot, at, value in spread.groupBy("slot", "at").agg(F.sum("value")).collect():  # as many as a codebook has numbers
        total[slot, at] = value
    found = total[:-1].reshape(parts, entries, -1)
    return found[:, :, 1 : width + 1], found[:, :, 0], total[-1]


def fit_codes(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", length: int = 64
) -> tuple[DataFrame, np.ndarray]:
    """(id, label, code, error) for each usable vector, and the codebooks by part, entry and position.

    ``code`` has a byte for each part; ``error`` is the squared distance to
    the entries that it names.
    """
    state = saved(scaled_vectors(vectors, id_col, vector_col, label_col, length), "scaled-vectors")
    first = [bytes(r.vec) for r in state.orderBy("id", "vec").limit(ENTRIES).select("vec").collect()]
    if not first:
        return state.select("id", "label", F.lit("").cast("binary").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((PARTS, 0, 0))
    books = np.frombuffer(b"".join(first), "<i4").reshape(len(first), PARTS, -1).transpose(1, 0, 2).astype(np.int64)
    moved, kept = None, FIRST_KEPT
    for turn in range(ROUNDS):
        state = saved(_assign(state, books, moved, kept), "assigned-vectors")
        sums, counts, needs = _sums(state, books.shape)
        means = np.where(counts[:, :, None] > 0, sums // np.maximum(counts, 1)[:, :, None], books)
        moved = _floor_root(((means - books) ** 2).sum(2)) + 2 * (means != books).any(2)  # rounded up
        books = means
        if turn > 0:
            kept = max(LEAST_KEPT, int(np.searchsorted(np.cumsum(needs), SETTLED * needs.sum())))
    coded = _assign(state, books, moved, kept)
    every = F.col("near")
    width = F.length(every) / PARTS
    code = F.concat(*[F.substring(every, (width * p + 1).cast("int"), F.lit(1)) for p in range(PARTS)])
    return coded.select("id", "label", code.alias("code"), "error"), books


def decoded(code: bytes, books: np.ndarray) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([books[p][c] for p, c in enumerate(code)]) / SCALE


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code and error of each embedding, beside the summed error of its label and a digest of the codebooks."""
    codes, books = fit_codes(read_corpus_table(spark, data_dir, "embeddings"))
    codes = saved(codes, "vector-codes")
    digest = hashlib.sha256(",".join(map(str, books.astype(int).ravel().tolist())).encode()).hexdigest()
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
