"""Token ids against the tiktoken library, and exact round trips."""

import hashlib
import random

import numpy as np
import pytest
import tiktoken

from tripkit.llm import byte_tokens


@pytest.fixture(scope="module")
def encoder():
    return byte_tokens.Encoder(byte_tokens.read_ranks(byte_tokens.default_ranks()))


@pytest.fixture(scope="module")
def library(encoder):
    return tiktoken.Encoding("test", pat_str=byte_tokens.PIECES.pattern, mergeable_ranks=encoder.ranks, special_tokens={})


def ids(packed):
    return np.frombuffer(packed, "<i4").tolist()


def made_texts(count):
    """Made-up texts of fragments that merge in many ways."""
    rng = random.Random(3)
    parts = ["a", "b", "th", "ing", "==", "-", "é", "\n", " ", "  ", "1", "日本", " the", "ZZ", "\0", "aaaa", "'s", "\x1c", "　", "🙂", "<|endoftext|>"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(count)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_get_the_library_tokens(spark, data_root, library, folder):
    found = {r.doc_id: tuple(r)[1:] for r in byte_tokens.tokenised_documents(spark, f"{data_root}/{folder}").collect()}
    for r in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").collect():
        tokens, sha = library.encode_ordinary(r.text or ""), lambda x: hashlib.sha256(x).hexdigest()
        assert found[r.doc_id] == (len(tokens), sha(" ".join(map(str, tokens)).encode()), sha((r.text or "").encode()))


def test_odd_texts_and_long_pieces(encoder, library):
    texts = [*made_texts(3000), "", "ab-cd" * 5000, "x" * 9999, "\n" * 3000 + "a"]
    for text, packed in zip(texts, encoder.encode_all(texts)):
        assert ids(packed) == library.encode_ordinary(text) == ids(encoder.encode(text))


def test_appended_and_edited_pieces(encoder):
    rng = random.Random(4)
    for text in made_texts(800):
        data = (text * 9).encode()
        start, stop = sorted(rng.choices(range(len(data) + 1), k=2))
        piece = byte_tokens.Prefixes(encoder, data[:start])
        piece.append(data[start:])
        assert piece.last == byte_tokens.Prefixes(encoder, data).last
        piece.replace(start, min(stop, start + 5), b"qu")
        whole = byte_tokens.Prefixes(encoder, data[:start] + b"qu" + data[min(stop, start + 5) :])
        assert (piece.data, piece.last, piece.ids()) == (whole.data, whole.last, whole.ids())


def test_edited_texts(spark):
    rng, rows = random.Random(5), [(0, None, "new"), (1, "old", None), (2, "same one", "same one")]
    for i, text in enumerate(made_texts(400), 3):
        at = rng.randint(0, len(text))
        rows.append((i, text * 2, text[:at] + rng.choice(["", " the", "é", "\n"]) + text[at + rng.randint(0, 3) :] + text))
    table = spark.createDataFrame(rows, "id long, before string, text string")
    encode = byte_tokens.encode_texts
    edited = byte_tokens.encode_edits(encode(table.withColumn("old", table.before), "old"), "before", "tokens")
    assert sorted(edited.collect()) == sorted(encode(table.drop("before")).collect())


def test_tokens_decode_to_the_bytes(spark):
    rows = [(i, t, "own column") for i, t in enumerate([None, "", *made_texts(50)])]
    encoded = byte_tokens.encode_texts(spark.createDataFrame(rows, "id long, text string, decoded string"))
    found = {r.id: bytes(r.decoded) for r in byte_tokens.decode_tokens(encoded).collect()}
    assert found == {i: (t or "").encode() for i, t, _ in rows}
