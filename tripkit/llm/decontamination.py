"""Removal of benchmark passages from training documents.

The benchmark's word n-grams are broadcast as a hash set.  One pass over the
documents hashes every window of words, looks the hashes up, and verifies
each hit word by word.  What follows is a choice: drop documents of which
enough is benchmark text, or cut the hit spans out.

A broadcast holds about ``BLOCK_BYTES`` of benchmark text, as sorted arrays.
A larger benchmark is split into blocks, each with its own pass over the rows.
The rows are written between the passes, so no part of the benchmark is left
out and no worker holds more than one block of it.

Defined cases: a null or wordless text has no words and no hits; an item
without words hits nothing; an item shorter than a window is one window; an
item given twice counts once.  Documents keep all their columns.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit.llm.hashing import rolling_hashes
from tripkit.llm.tables import read_corpus_table
from tripkit.sources.workspace import saved

WINDOW_WORDS = 13
BLOCK_BYTES = 32_000_000
#: A document is contaminated when at least one word in so many is hit.
CONTAMINATED_ONE_IN = 20

#: Bytes of a UTF-8 text with A-Z lower-cased and all that is no word as a space.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256)
)
#: Words scanned at a time, so that long documents and large batches fit in memory.
_CHUNK_WORDS = 1_000_000

SPANS = T.ArrayType(
    T.StructType([T.StructField("start", T.IntegerType()), T.StructField("stop", T.IntegerType())])
)


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of digits, letters a-z and non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class Windows(NamedTuple):
    """All windows of one length, by hash; a window that an item repeats is there once."""

    hashes: np.ndarray
    #: where each begins in the words of all items
    starts: np.ndarray
    #: the number of the item that has it
    owners: np.ndarray


class NgramIndex(NamedTuple):
    """The windows of some benchmark items."""

    vocabulary: dict[bytes, int]
    items: list[str]
    #: the word ids of all items, one item after the other
    words: np.ndarray
    #: length of a window -> hashes, starts and owners
    windows: dict[int, tuple]


def build_index(items: list[tuple[str, str | None]], window: int) -> NgramIndex:
    vocabulary: dict[bytes, int] = {}
    texts = [
        np.fromiter((vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of(text)), np.int32)
        for _, text in items
    ]
    words = np.concatenate([np.zeros(0, np.int32), *texts])
    found: dict[int, list[Windows]] = defaultdict(list)
    start = 0
    for owner, ids in enumerate(texts):
        length = min(window, len(ids))
        if length:
            hashes = rolling_hashes(ids, length)
            starts = np.arange(start, start + len(hashes), dtype=np.int32)
            found[length].append(Windows(hashes, starts, np.full(len(hashes), owner, np.int32)))
        start += len(ids)
    windows = {n: _sorted_windows(words, n, Windows(*map(np.concatenate, zip(*parts, strict=True)))) for n, parts in found.items()}
    return NgramIndex(vocabulary, [item for item, _ in items], words, windows)


def _sorted_windows(words: np.ndarray, length: int, found: Windows) -> tuple:
    order = np.lexsort((found.owners, found.hashes))
    hashes, starts, owners = (values[order] for values in found)
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (owners[1:] == owners[:-1])) + 1
    at = np.lib.stride_tricks.sliding_window_view(words, length)
    again = [i for i in again.tolist() if np.array_equal(at[starts[i]], at[starts[i - 1]])]
    return tuple(np.delete(values, again) for values in (hashes, starts, owners))


def window_hits(index: NgramIndex, ids: np.ndarray) -> Iterator[tuple[int, int, set[str]]]:
    """(position, length, items) of each known window in ``ids``; 0 stands for unknown words."""
    gaps = np.concatenate([[0], np.cumsum(ids == 0)])
    for length, known in index.windows.items():
        if len(ids) < length:
            continue
        hashes, starts, owners = known
        known_words = np.lib.stride_tricks.sliding_window_view(index.words, length)
        at = np.flatnonzero(gaps[length:] == gaps[:-length])
        wanted = rolling_hashes(ids, length)[at]
        first, last = (np.searchsorted(hashes, wanted, side) for side in ("left", "right"))
        found = last > first
        for i, a, b in zip(at[found].tolist(), first[found].tolist(), last[found].tolist(), strict=True):
            same = (known_words[starts[a:b]] == ids[i : i + length]).all(axis=1)
            if same.any():
                yield i, length, {index.items[k] for k in owners[a:b][same].tolist()}


def mark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` with the benchmark passages found in each text.

    Adds ``bench_words`` (words in the text), ``bench_spans`` (disjoint ranges
    of hit words, in order) and ``bench_items`` (ids, as strings, of the items
    with a window in the text, sorted).  Columns of these names are replaced.
    """
    items = benchmark.select(
        F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"),
        F.col("text"),
    )
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // block_bytes))
    marked = docs.drop("bench_words", "bench_spans", "bench_items").withColumns(
        {
            "bench_words": F.lit(None).cast("long"),
            "bench_spans": F.lit(None).cast(SPANS),
            "bench_items": F.lit(None).cast("array<string>"),
        }
    )
    context = docs.sparkSession.sparkContext
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        index = context.broadcast(tuple(build_index([tuple(r) for r in rows], window)))
        marked = marked.mapInArrow(_marking(index, text_col), marked.schema)
        if block < blocks - 1:
            marked = saved(marked, "benchmark-block")
    return marked


def _marking(broadcast, text_col: str):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = NgramIndex(*broadcast.value)
        for batch in batches:
            at = batch.schema.get_field_index("bench_words")
            earlier = list(zip(*(batch.column(at + i).to_pylist() for i in (1, 2)), strict=True))
            found = _scan(index, batch.column(text_col), earlier)
            columns = [*batch.columns[:at]]
            for values, field in zip(zip(*found, strict=True), list(batch.schema)[at:], strict=True):
                columns.append(pa.array(values, field.type))
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return mark


def _scan(index: NgramIndex, texts: pa.Array, earlier: list) -> list[tuple]:
    """(words, spans, items) of each text, with what earlier blocks have found."""
    out: list[tuple] = []
    chunk: list[np.ndarray] = []
    known = index.vocabulary.get

    def flush() -> None:
        starts = np.cumsum([0, *(len(x) + 1 for x in chunk)])
        ids = np.concatenate([x for c in chunk for x in (c, np.zeros(1, np.int32))])
        edges = np.zeros(len(ids) + 1, np.int32)
        items: dict[int, set[str]] = defaultdict(set)
        for i, length, of in window_hits(index, ids):
            edges[i] += 1
            edges[i + length] -= 1
            items[int(np.searchsorted(starts, i, "right")) - 1] |= of
        for k, words in enumerate(chunk):
            spans, before = earlier[len(out)]
            if k in items or spans:
                own = edges[starts[k] : starts[k + 1]].copy()
                for span in spans or ():
                    own[span["start"]] += 1
                    own[span["stop"]] -= 1
                hit = np.concatenate([[False], np.cumsum(own) > 0, [False]])
                turns = np.flatnonzero(hit[1:] != hit[:-1]).tolist()
                spans = [{"start": a, "stop": b} for a, b in zip(turns[::2], turns[1::2], strict=True)]
            out.append((len(words), spans or [], sorted({*(before or ()), *items.get(k, ())})))
        chunk.clear()

    size = 0
    for text in texts:
        words = words_of(text.as_py())
        chunk.append(np.fromiter((known(w, 0) for w in words), np.int32, len(words)))
        size += len(words)
        if size >= _CHUNK_WORDS:
            flush()
            size = 0
    if chunk:
        flush()
    return out


def hit_words() -> F.Column:
    """The number of words within ``bench_spans``."""
    return F.aggregate("bench_spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])


def is_contaminated() -> F.Column:
    return (hit_words() > 0) & (CONTAMINATED_ONE_IN * hit_words() >= F.col("bench_words"))


def _mark_apart(docs: DataFrame, benchmark: DataFrame, text_col: str, **options) -> tuple[DataFrame, list[str]]:
    """``docs`` with its passages marked, and new names for its columns, which so can't clash with the marks."""
    names = [f"column_{i}" for i in range(len(docs.columns))]
    return mark_passages(docs.toDF(*names), benchmark, names[docs.columns.index(text_col)], **options), names


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` without those of which at least a twentieth is benchmark text."""
    marked, names = _mark_apart(docs, benchmark, text_col, **options)
    return marked.where(~is_contaminated()).select(*names).toDF(*docs.columns)


def cut_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` with the benchmark passages cut out of their texts.

    The rest of a text, white space and punctuation included, stays as it is.
    """

    @F.pandas_udf("string")
    def without(texts, spans):
        return texts.combine(spans, lambda text, cut: _cut(text, cut) if len(cut) else text)

    marked, names = _mark_apart(docs, benchmark, text_col, **options)
    text = names[docs.columns.index(text_col)]
    cut = F.when(F.size("bench_spans") > 0, without(F.col(text), F.col("bench_spans")))
    return marked.withColumn(text, F.coalesce(cut, F.col(text))).select(*names).toDF(*docs.columns)


def _cut(text: str, spans) -> str:
    raw = text.encode("utf-8", "surrogatepass")
    space = np.frombuffer(b" " + raw.translate(_WORD_BYTES) + b" ", np.uint8) == 32
    starts = np.flatnonzero(space[:-1] & ~space[1:])
    stops = np.flatnonzero(~space[:-1] & space[1:])
    kept, at = [], 0
    for span in spans:
        kept.append(raw[at : starts[span["start"]]])
        at = stops[span["stop"] - 1]
    return b"".join([*kept, raw[at:]]).decode("utf-8", "surrogatepass")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    marked = mark_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return marked.select(
        "doc_id",
        F.col("bench_words").alias("n_words"),
        hit_words().alias("n_hit"),
        F.size("bench_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "bench_items"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
