"""Chat formatting with shared turns stored once.

Conversations that begin with the same turns share a path in a prefix tree.
The tree is laid out depth-first as one token stream in which each node, a
turn after its particular past, occurs once.  A node carries the position id
of its first token, which continues from its ancestors, and the stream
intervals of these ancestors, which are all that its tokens may attend to
besides themselves.  The loss mask covers the texts of assistant turns.

A turn is written as ``### role: text</turn>`` and a line break.  Control
strings within a text are replaced by escapes, so texts can neither end a turn
nor begin one, and reading the stream gives them back unchanged.

Defined cases: a null text or role is empty; turns of one conversation with
equal numbers follow each other by role and text; repeated rows are turns of
their own; null conversation ids form one conversation.  A conversation's list
of turns has to fit in a task, as a text does.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripkit.sources.workspace import saved

TURN, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"
#: What must not occur in a text, and what stands for it; in a role, ``ROLE_END`` must not either.
ESCAPES = {"\\": "\\\\", "###": "\\h", "</turn>": "\\e"}
_ROLE_END_ESCAPE = "\\c"
_CONTROL = re.compile("|".join(map(re.escape, ESCAPES)))
_ESCAPED = re.compile(r"\\[\\hec]")
_ORIGINALS = {v: k for k, v in ESCAPES.items()} | {_ROLE_END_ESCAPE: ROLE_END}

INTERVALS = "array<struct<start: bigint, stop: bigint>>"


def escaped(text: str) -> str:
    return _CONTROL.sub(lambda m: ESCAPES[m[0]], text)


def unescaped(text: str) -> str:
    return _ESCAPED.sub(lambda m: _ORIGINALS[m[0]], text)


def default_tokenizer() -> str:
    """A byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _load(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # a special token's name within a text is plain text
    return tokenizer


def find_nodes(conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, node, role, text) for each turn; ``node`` is a digest of the turn and all before it."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, past, depth = object(), b"", 0
        for batch in batches:
            nodes, depths = [], []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if conv != current:
                    current, past, depth = conv, b"", 0
                turn = f"{len(role)} {role}{text}".encode("utf-8", "surrogatepass")
                past = hashlib.blake2b(past + turn, digest_size=16).digest()
                nodes.append(past)
                depths.append(depth)
                depth += 1
            columns = [batch.column("conv_id"), pa.array(depths, pa.int32()), pa.array(nodes, pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [*columns, batch.column("role"), batch.column("text")], ["conv_id", "depth", "node", "role", "text"]
            )

    kind = conversations.schema["conv_id"].dataType.simpleString()
    rows = conversations.select(
        "conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(walk, f"conv_id {kind}, depth int, node binary, role string, text string")


def encode_turns(nodes: DataFrame, tokenizer_path: str) -> DataFrame:
    """``nodes`` with role and text replaced by ``tokens`` and the token range under the loss mask."""
    kept = [f for f in nodes.schema.fields if f.name not in ("role", "text")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _load(tokenizer_path)
        ids = lambda texts: [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
        (end,) = ids([TURN_END])
        for batch in batches:
            roles = batch.column("role").to_pylist()
            heads = ids([f"{TURN}{escaped(r).replace(ROLE_END, _ROLE_END_ESCAPE)}{ROLE_END}" for r in roles])
            bodies = ids([escaped(t) for t in batch.column("text").to_pylist()])
            tokens = [h + b + end for h, b in zip(heads, bodies, strict=True)]
            first = [len(h) for h in heads]
            last = [len(h) + len(b) * (r == "assistant") for h, b, r in zip(heads, bodies, roles, strict=True)]
            columns = [batch.column(f.name) for f in kept]
            columns += [pa.array(tokens, pa.list_(pa.int32())), pa.array(first, pa.int32()), pa.array(last, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, [*[f.name for f in kept], "tokens", "loss_start", "loss_stop"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept)
    return nodes.mapInArrow(encode, f"{fields}, tokens array<int>, loss_start int, loss_stop int")


def build_chat_tree(conversations: DataFrame, tokenizer_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The token stream and the conversations in it.

    Stream: (node, start, tokens, loss_start, loss_stop, position, ancestors),
    one row for each node; ``start`` is its place in the stream.
    Turns: (conv_id, depth, node), one row for each turn.
    """
    turns = saved(find_nodes(conversations), "chat-turns")
    paths = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("depth", "node")))["node"].alias("path"))
    # Sorted by path, conversations with a common beginning are neighbours: depth-first order.
    ranked = saved(
        paths.orderBy("path", "conv_id").select(F.col("conv_id").alias("of"), F.monotonically_increasing_id().alias("rank")),
        "chat-order",
    )
    owned = (
        turns.join(ranked, turns["conv_id"].eqNullSafe(ranked["of"]))
        .groupBy("node")
        .agg(F.min("rank").alias("rank"), F.min("depth").alias("depth"), F.any_value("role").alias("role"), F.any_value("text").alias("text"))
    )
    nodes = saved(encode_turns(owned, tokenizer_path or default_tokenizer()), "chat-nodes")
    placed = saved(_with_starts(nodes), "chat-starts")
    seen = _with_ancestors(turns.select("conv_id", "depth", "node").join(placed, "node"))
    # All conversations through a node agree on its ancestors.
    context = seen.groupBy("node").agg(F.any_value("position").alias("position"), F.any_value("ancestors").alias("ancestors"))
    stream = nodes.join(placed.select("node", "start"), "node").join(context, "node").select(
        "node", "start", "tokens", "loss_start", "loss_stop", "position", "ancestors"
    )
    return stream, turns.select("conv_id", "depth", "node")


def _with_starts(nodes: DataFrame) -> DataFrame:
    """(node, start, size): places in the stream, by prefix sums over chunks and then within them."""
    sized = nodes.select("node", "rank", "depth", F.size("tokens").cast("long").alias("size")).withColumn(
        "chunk", F.shiftright("rank", 12)
    )
    earlier = Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)  # a row for thousands of conversations
    offsets = sized.groupBy("chunk").agg(F.sum("size").alias("chunk_size")).select(
        "chunk", F.coalesce(F.sum("chunk_size").over(earlier), F.lit(0)).alias("offset")
    )
    within = Window.partitionBy("chunk").orderBy("rank", "depth").rowsBetween(Window.unboundedPreceding, -1)
    return sized.join(offsets, "chunk").select(
        "node", "size", (F.col("offset") + F.coalesce(F.sum("size").over(within), F.lit(0))).alias("start")
    )


def _with_ancestors(turns: DataFrame) -> DataFrame:
    """(node, position, ancestors) for each turn of each conversation."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, seen, position = object(), [], 0
        for batch in batches:
            positions, ancestors = [], []
            for conv, start, size in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "start", "size")), strict=True):
                if conv != current:
                    current, seen, position = conv, [], 0
                positions.append(position)
                ancestors.append([{"start": a, "stop": b} for a, b in seen])
                position += size
                if seen and seen[-1][1] == start:
                    seen[-1] = (seen[-1][0], start + size)
                else:
                    seen.append((start, start + size))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array(positions, pa.int64()), pa.array(ancestors, kind)], ["node", "position", "ancestors"]
            )

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "depth")
    return ordered.mapInArrow(walk, f"node binary, position bigint, ancestors {INTERVALS}")


def read_chat_tree(stream: DataFrame, turns: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """(conv_id, depth, role, text, loss_text, formatted_chars) for each turn, decoded from the stream."""
    path = tokenizer_path or default_tokenizer()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _load(path)
        for batch in batches:
            tokens, starts, stops = (batch.column(c).to_pylist() for c in ("tokens", "loss_start", "loss_stop"))
            texts = tokenizer.decode_batch(tokens, skip_special_tokens=False)
            under = [t[a:b] for t, a, b in zip(tokens, starts, stops, strict=True)]
            losses = [unescaped(t) for t in tokenizer.decode_batch(under, skip_special_tokens=False)]
            heads = [t.removeprefix(TURN).removesuffix(TURN_END).partition(ROLE_END) for t in texts]
            columns = [[unescaped(h[0]) for h in heads], [unescaped(h[2]) for h in heads], losses, [len(t) for t in texts]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("depth"), *map(pa.array, columns[:3]), pa.array(columns[3], pa.int64())],
                ["conv_id", "depth", "role", "text", "loss_text", "formatted_chars"],
            )

    kind = turns.schema["conv_id"].dataType.simpleString()
    return turns.join(stream.select("node", "tokens", "loss_start", "loss_stop"), "node").mapInArrow(
        decode, f"conv_id {kind}, depth int, role string, text string, loss_text string, formatted_chars long"
    )


def summarise_chats(conversations: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Format ``conversations``, read the stream back and return a digest of each conversation."""
    read = read_chat_tree(*build_chat_tree(conversations, tokenizer_path), tokenizer_path)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        open_row: list | None = None

        def closed(rows: list) -> pa.RecordBatch:
            columns = list(zip(*[[c, n, t.hexdigest(), k, s.hexdigest(), f] for c, n, t, k, s, f in rows], strict=True))
            kinds = [key_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        for batch in batches:
            key_type, done = batch.column("conv_id").type, []
            for conv, role, text, loss, chars in zip(
                *(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "loss_text", "formatted_chars")), strict=True
            ):
                if open_row is None or open_row[0] != conv:
                    done += [open_row] * (open_row is not None)
                    open_row = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                open_row[1] += 1
                open_row[2].update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                open_row[3] += len(loss)
                open_row[4].update(loss.encode("utf-8", "surrogatepass"))
                open_row[5] += chars
            if done:
                yield closed(done)
        if open_row is not None:
            yield closed([open_row])

    kind = conversations.schema["conv_id"].dataType.simpleString()
    return read.repartition("conv_id").sortWithinPartitions("conv_id", "depth").mapInArrow(
        digest,
        f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
