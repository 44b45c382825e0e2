"""Copies and near copies against brute force, on texts made up for the tests."""

import random

import pytest

from tripkit.llm import exact_copies

SCHEMA = "doc_id long, text string, name string, component long"


def frame(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "extra", 5) for i, t in rows], SCHEMA)


def test_exact_copies_are_grouped_by_normalised_text(spark):
    long = "x" * 5000
    rows = [(1, "a  b"), (2, "a\tb"), (3, "a b "), (4, None), (5, ""), (6, long + "a"), (7, long + "b"), (8, long + "a"), (8, long + "a")]
    found = exact_copies.find_exact_copies(frame(spark, rows)).collect()
    got = sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found)
    assert got == [
        (1, 1, 2, True), (2, 1, 2, False), (3, 3, 1, True), (4, 4, 2, True), (5, 4, 2, False),
        (6, 6, 3, True), (7, 7, 1, True), (8, 6, 3, False), (8, 6, 3, False),
    ]


def test_long_texts_are_told_apart_in_few_levels(spark, monkeypatch):
    named = []
    name_keys = exact_copies.name_keys
    monkeypatch.setattr(exact_copies, "name_keys", lambda rows, level=0: named.append(level) or name_keys(rows, level))
    blocks = ["".join(random.Random(i).choices("abcdef", k=exact_copies.BLOCK_BYTES)) for i in range(250)]
    text = "".join(blocks)
    swapped = "".join([*blocks[:100], blocks[101], blocks[100], *blocks[102:]])
    rows = [(1, text), (2, swapped), (3, text), (4, text[:-1]), (5, text[: 16 * exact_copies.BLOCK_BYTES]), (6, swapped)]
    found = exact_copies.find_exact_copies(frame(spark, rows)).collect()
    assert {r.doc_id: r.keep_id for r in found} == {1: 1, 2: 2, 3: 1, 4: 4, 5: 5, 6: 2}
    assert len(named) == 3


def test_one_row_of_repeated_rows_stays(spark):
    docs = frame(spark, [(1, "a"), (1, "a"), (2, "a"), (3, "b"), (None, "c")])
    kept = exact_copies.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "c"), (1, "a"), (3, "b")]


def brute_force(rows, ngram, percent):
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + ngram]) for k in range(max(1, len(words) - ngram + 1))} if words else set()
    least = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                common = len(a & b)
                if common and 100 * common >= percent * (len(a) + len(b) - common) and least[j] < least[i]:
                    least[i], changed = least[j], True
    return sorted((i, len(s), least[i]) for i, s in sets.items())
