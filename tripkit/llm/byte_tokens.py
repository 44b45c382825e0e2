"""Byte-level BPE tokens, found by dynamic programming over prefixes.

A text is split into pieces, each of which is encoded alone.  The encoding of
a piece's first i bytes ends in exactly one token, whatever follows later.  So
it is enough to keep this last token for each prefix: of the tokens that end
at byte i, it is the one that BPE would leave standing after the last token of
the prefix before it.  Walking back over the last tokens gives the encoding.

Kept last tokens stay true when bytes are appended, and those before an edit
stay true after it.  Past an edit, they repeat once as many in a row as the
longest token has bytes are the old ones.  ``encode_edits`` uses the same on
whole texts: only the words around an edit are encoded anew.

Defined cases: null counts as empty and has no tokens; names of special tokens
within a text are plain text; decoding gives back the bytes of a text exactly.
"""

from __future__ import annotations

import base64
import math
import os
import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit.llm.tables import read_corpus_table

#: How this family of vocabularies splits a text.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Where a piece begins whatever the rest of the text is: white space after something else.
_SURE_START = regex.compile(r"(?<=\S)\s")
#: White space with the word after it; each begins at a sure start.
_RUNS = re.compile(r"\s*[^\s]+|\s+")
#: Encoded runs that an encoder remembers before it starts over.
REMEMBERED = 500_000
#: Bytes in a short piece, and how many of these are encoded side by side.
SHORT, SIDE_BY_SIDE = 24, 20_000

#: Texts that are encoded together.
TEXTS_AT_ONCE = 1_000

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def default_ranks() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder(dict):
    """Runs of text with their token ids, packed as 32-bit numbers; an unknown run is encoded when asked for."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.pairs: dict[tuple[int, int], bool] = {}
        self.halves: dict[bytes, list[bytes]] = {}
        self.edges: dict[tuple[bytes, int], list[tuple[bytes, float]]] = {}
        self.endings = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.endings.add_word(token.decode("latin-1"), (rank, len(token)))
        self.endings.make_automaton()
        self.table = PieceTable(self)

    def __missing__(self, text: str) -> bytes:
        pieces = PIECES.findall(text)
        if len(pieces) == 1:
            data = text.encode()
            whole = self.ranks.get(data)
            packed = np.array(Prefixes(self, data).ids() if whole is None else [whole], "<i4").tobytes()
        else:
            packed = b"".join(map(self.__getitem__, pieces))
        self[text] = packed
        return packed

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, _RUNS.findall(text)))

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The packed tokens of each text; unknown pieces are encoded side by side."""
        runs = [_RUNS.findall(t) for t in texts]
        if len(self) >= REMEMBERED:
            self.clear()
        split = {run: PIECES.findall(run) for run in set().union(*runs).difference(self)}
        unknown = set().union(*split.values()).difference(self)
        short = [(p, data) for p in unknown if len(data := p.encode()) <= SHORT]
        short.sort(key=lambda x: len(x[1]))
        for i in range(0, len(short), SIDE_BY_SIDE):
            pieces, data = zip(*short[i : i + SIDE_BY_SIDE], strict=True)
            self.update(zip(pieces, self.table.encode(data), strict=True))
        self.update({run: b"".join(map(self.__getitem__, pieces)) for run, pieces in split.items() if len(pieces) > 1})
        return [b"".join(map(self.__getitem__, r)) for r in runs]

    def _merged_from(self, token: bytes) -> list[bytes]:
        """The two tokens that ``token`` is merged from; itself if it is one byte."""
        found = self.halves.get(token)
        if found is None:
            parts = [token[i : i + 1] for i in range(len(token))]
            while len(parts) > 2:
                _, i = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(pairwise(parts)))
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            found = self.halves[token] = parts
        return found

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """What stands at the left (0) or right (-1) edge of ``token`` while it is merged, and the rank that ends each."""
        found = self.edges.get((token, side))
        if found is None:
            found, part = [(token, math.inf)], token
            while len(part) > 1:
                until, part = self.ranks[part], self._merged_from(part)[side]
                found.append((part, until))
            self.edges[token, side] = found
        return found

    def stand_together(self, before: int, token: int) -> bool:
        """Whether merging the bytes of both tokens, lowest rank first, leaves just these two.

        It does not if two parts that meet between them have a rank that comes
        before either is merged into its own token.  Of equal pairs, the left one comes first.
        """
        found = True
        for left, left_until in self._edge(self.tokens[before], -1):
            for right, right_until in self._edge(self.tokens[token], 0):
                rank = self.ranks.get(left + right)
                if rank is not None and rank < left_until and rank <= right_until:
                    found = False
        self.pairs[before, token] = found
        return found


class PieceTable:
    """Finds the last tokens of many short pieces side by side, one byte position after the other."""

    def __init__(self, encoder: Encoder) -> None:
        self.encoder = encoder
        tokens = [t for t in encoder.ranks if len(t) <= SHORT]
        ranks, sizes = np.array([encoder.ranks[t] for t in tokens]), np.array(list(map(len, tokens)))
        hashes = np.zeros(len(tokens), np.uint64)
        for at, byte in enumerate(_columns(tokens)):
            hashes = np.where(sizes > at, _grown(hashes, byte), hashes)
        order = np.argsort(hashes)
        self.hashes, self.ranks = hashes[order], ranks[order]
        self.lengths = np.zeros(max(encoder.tokens) + 1, np.int64)
        self.lengths[ranks] = sizes
        self.maybe = np.zeros(2**22, bool)
        self.maybe[self.hashes >> np.uint64(42)] = True
        # Answers for pairs of tokens; one that is overwritten is asked for again.
        self.asked, self.answers = np.full(2**20, -1), np.zeros(2**20, bool)

    def _tokens(self, hashes: np.ndarray) -> np.ndarray:
        """The token with each hash, or -1."""
        found = np.full(hashes.shape, -1)
        at = np.nonzero(self.maybe[hashes >> np.uint64(42)])
        place = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        found[at] = np.where(self.hashes[place] == hashes[at], self.ranks[place], -1)
        return found

    def _stand_together(self, before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        pairs = before << 32 | tokens
        slots = (pairs.astype(np.uint64) * _MULTIPLIER >> np.uint64(44)).astype(np.int64)
        new = np.flatnonzero(self.asked[slots] != pairs)
        answers = self.answers[slots]
        if len(new):
            every, of = np.unique(pairs[new], return_inverse=True)
            known = self.encoder.pairs
            found = [(a >> 32, a & 0xFFFFFFFF) for a in every.tolist()]
            told = np.array([known[p] if p in known else self.encoder.stand_together(*p) for p in found])
            answers[new] = told[of]
            self.asked[slots[new]], self.answers[slots[new]] = pairs[new], answers[new]
            clash = self.asked[slots[new]] != pairs[new]  # of two in one slot, the last one stays, with its own answer
            self.asked[slots[new][clash]] = -1
        return answers

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """The packed tokens of each piece, none of which is empty or longer than ``SHORT``."""
        sizes = np.array([len(p) for p in pieces])
        data = _columns(pieces)
        last = np.full((sizes.max(), len(pieces)), -1)
        hashes = np.zeros((len(last), len(pieces)), np.uint64)
        for end in range(len(last)):
            hashes[: end + 1] = _grown(hashes[: end + 1], data[end])
            tokens = self._tokens(hashes[: end + 1])
            for start in range(end + 1):  # the longest token first
                at = np.flatnonzero((tokens[start] >= 0) & (last[end] < 0) & (sizes > end))
                if start and len(at):
                    at = at[self._stand_together(last[start - 1, at], tokens[start, at])]
                last[end, at] = tokens[start, at]
        return self._walk_back(last, sizes)

    def _walk_back(self, last: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        columns, left = [], sizes.copy()
        while left.any():
            tokens = np.where(left > 0, last[left - 1, np.arange(len(left))], -1)
            left = left - np.where(left > 0, self.lengths[tokens], 0)
            columns.append(tokens)
        found = np.column_stack(columns[::-1]).astype("<i4")
        packed, width = found.tobytes(), 4 * found.shape[1]
        counts = (found >= 0).sum(1) * 4
        return [packed[stop - n : stop] for stop, n in zip(range(width, len(packed) + 1, width), counts.tolist(), strict=True)]


def _columns(pieces: list[bytes]) -> np.ndarray:
    """The bytes at each position of all ``pieces``."""
    return np.frombuffer(b"".join(p.ljust(SHORT) for p in pieces), np.uint8).reshape(-1, SHORT).T.astype(np.uint64)


def _grown(hashes: np.ndarray, byte: np.ndarray) -> np.ndarray:
    """The hashes of byte strings that are one ``byte`` longer."""
    hashes = (hashes + byte + np.uint64(1)) * _MULTIPLIER
    return hashes ^ hashes >> np.uint64(32)


class Prefixes:
    """The bytes of a piece and, for each of its prefixes, the last token of the prefix's encoding."""

    def __init__(self, encoder: Encoder, data: bytes = b"") -> None:
        self.encoder, self.data, self.last = encoder, b"", []
        self.replace(0, 0, data)

    def append(self, data: bytes) -> None:
        self.replace(len(self.data), len(self.data), data)

    def replace(self, start: int, stop: int, data: bytes) -> None:
        """Put ``data`` in the place of the bytes from ``start`` to ``stop``."""
        old, shift = self.last, start + len(data) - stop
        self.data = self.data[:start] + data + self.data[stop:]
        self.last = last = old[:start]
        encoder, pairs, same, done = self.encoder, self.encoder.pairs, 0, start
        for end, (token, length) in encoder.endings.iter(self.data.decode("latin-1"), max(0, start + 1 - encoder.longest)):
            if end != done:
                continue  # this prefix has its token
            if length <= end:
                together = pairs.get((last[end - length], token))
                if together is None:
                    together = encoder.stand_together(last[end - length], token)
                if not together:
                    continue
            last.append(token)
            done += 1
            if end - shift >= stop and old:
                same = same + 1 if old[end - shift] == token else 0
                if same == encoder.longest:
                    last += old[end - shift + 1 :]
                    break

    def ids(self) -> list[int]:
        found, end = [], len(self.last)
        while end:
            found.append(self.last[end - 1])
            end -= len(self.encoder.tokens[found[-1]])
        return found[::-1]


def _common(a: str, b: str) -> int:
    """How many characters ``a`` and ``b`` have in common at the start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def encode_edited(encoder: Encoder, before: str, ids: bytes, after: str) -> bytes:
    """The tokens of ``after``, given those of ``before``; only what lies around the change is encoded."""
    head = _common(before, after)
    starts = [m.start() for m in _SURE_START.finditer(before, max(0, head - 1000), head)]
    start = starts[-1] if starts else 0
    tail = _common(before[:start:-1], after[:start:-1])
    found = _SURE_START.search(before, len(before) - tail + 1) if tail > 1 else None
    stop = found.start() if found else len(before)
    numbers = np.frombuffer(ids, "<i4")
    ends = np.cumsum([len(encoder.tokens[i]) for i in numbers.tolist()], dtype=np.int64)
    kept = np.searchsorted(ends, [len(before[:start].encode()), len(before[:stop].encode())], "right")
    fresh = encoder.encode(after[start : len(after) - (len(before) - stop)])
    return ids[: 4 * kept[0]] + fresh + ids[4 * kept[1] :]


def _lists(packed: list[bytes]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, packed)]) // 4
    values = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(packed))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _replaced(rows: DataFrame, used: list[str], made: dict[str, T.DataType], make: Callable, ranks_path: str | None) -> DataFrame:
    """``rows`` with the columns ``used`` replaced by those that ``make(encoder, *used)`` gives.

    The encoder is built once for each Python worker and keeps what it has
    learned from one task to the next.
    """
    shared = rows.sparkSession.sparkContext.broadcast({"ranks": read_ranks(ranks_path or default_ranks())})
    kept = [f for f in rows.schema.fields if f.name not in (*used, *made)]
    names = [*[f.name for f in kept], *made]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shared.value
        if "encoder" not in held:
            held["encoder"] = Encoder(held["ranks"])
        for whole in batches:
            for i in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(i, TEXTS_AT_ONCE)
                columns = make(held["encoder"], *[batch.column(len(kept) + n) for n in range(len(used))])
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *columns], names)

    inputs = [F.col(f"`{f.name}`") for f in kept] + [F.col(f"`{c}`") for c in used]
    return rows.select(*inputs).mapInArrow(convert, T.StructType([*kept, *[T.StructField(*x) for x in made.items()]]))


IDS = T.ArrayType(T.IntegerType())


def encode_texts(rows: DataFrame, text_col: str = "text", tokens_col: str = "tokens", ranks_path: str | None = None) -> DataFrame:
    """``rows`` with each whole text replaced by its token ids."""

    def encoded(encoder: Encoder, texts: pa.Array) -> list[pa.Array]:
        return [_lists(encoder.encode_all([t or "" for t in texts.to_pylist()]))]

    return _replaced(rows, [text_col], {tokens_col: IDS}, encoded, ranks_path)


def encode_edits(
    rows: DataFrame, before_col: str, tokens_col: str, text_col: str = "text", ranks_path: str | None = None
) -> DataFrame:
    """``rows`` with the tokens of ``text_col`` in ``tokens_col``, which has had those of the text in ``before_col``."""

    def edited(encoder: Encoder, before: pa.Array, ids: pa.Array, after: pa.Array) -> list[pa.Array]:
        packed = [np.array(x or [], "<i4").tobytes() for x in ids.to_pylist()]
        texts = zip(before.to_pylist(), packed, after.to_pylist(), strict=True)
        return [_lists([encode_edited(encoder, a or "", x, b or "") for a, x, b in texts])]

    return _replaced(rows, [before_col, tokens_col, text_col], {tokens_col: IDS}, edited, ranks_path)


def decoded(encoder: Encoder, ids: pa.Array) -> pa.Array:
    """The bytes that each list of token ids stands for."""
    ends = np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()]).tolist()
    tokens = list(map(encoder.tokens.__getitem__, ids.flatten().to_numpy().tolist()))
    return pa.array([b"".join(tokens[a:b]) for a, b in pairwise(ends)], pa.binary())


def decode_tokens(rows: DataFrame, tokens_col: str = "tokens", bytes_col: str = "decoded", ranks_path: str | None = None) -> DataFrame:
    """``rows`` with their tokens replaced by the bytes that these stand for."""
    return _replaced(rows, [tokens_col], {bytes_col: T.BinaryType()}, lambda encoder, ids: [decoded(encoder, ids)], ranks_path)


def encode_and_decode(rows: DataFrame, text_col: str = "text", ranks_path: str | None = None) -> DataFrame:
    """``rows`` with each text replaced by its ``tokens`` and by the bytes that these give back in ``decoded``."""

    def both(encoder: Encoder, texts: pa.Array) -> list[pa.Array]:
        ids = _lists(encoder.encode_all([t or "" for t in texts.to_pylist()]))
        return [ids, decoded(encoder, ids)]

    return _replaced(rows, [text_col], {"tokens": IDS, "decoded": T.BinaryType()}, both, ranks_path)


def tokenised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number and digest of each document's tokens, and the digest of the bytes that these decode to."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_and_decode(docs).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
