"""Round trips, brute force and odd rows, on texts and pages made up for the tests."""

import hashlib
from datetime import UTC, datetime

import pytest
from pyspark.sql import Observation

import corpus_pipeline
from tripkit.llm import chat_tree, decontamination, exact_copies, licenses, mixing, quality, toxicity, url_trust, web_archive

BENCH = "item_id long, text string"
DOCS = "doc_id long, text string, source string, lang string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, s, "en", len(t or "")) for i, t, s in rows], DOCS)


def test_benchmark_passages_are_marked_and_cut(spark):
    passage = " ".join(f"p{i}" for i in range(15))
    bench = spark.createDataFrame([(1, passage), (2, "Short one"), (3, None), (2, "short ONE!")], BENCH)
    rows = [(1, f"Before. {passage.upper()}, after", "a"), (2, "a short-one b", "a"), (3, None, "a"), (4, passage[:30], "a")]
    docs = documents(spark, rows)
    for block_bytes in (10**6, 20):
        marked = decontamination.mark_passages(docs, bench, block_bytes=block_bytes).orderBy("doc_id").collect()
        assert [[tuple(s) for s in r.bench_spans] for r in marked] == [[(1, 16)], [(1, 3)], [], []]
        assert [r.bench_items for r in marked] == [["1"], ["2"], [], []]
    cut = decontamination.cut_passages(docs, bench).orderBy("doc_id").collect()
    assert [r.text for r in cut] == ["Before. , after", "a  b", None, passage[:30]]
    assert decontamination.drop_contaminated(docs, bench).count() == 2
    own = docs.selectExpr("*", "7 AS bench_words", "'mine' AS copy_key")
    for changed in (decontamination.drop_contaminated(own, bench), decontamination.cut_passages(own, bench), exact_copies.drop_exact_copies(own)):
        assert changed.columns == own.columns and {(r.bench_words, r.copy_key) for r in changed.collect()} == {(7, "mine")}


def test_an_item_that_repeats_itself(spark):
    words = "again and again " * 40
    index = decontamination.build_index([("a", words), ("b", words + "more"), ("c", None)], 13)
    assert len(index.windows[13][0]) == 3 + 4  # each window once for each item
    docs = documents(spark, [(1, "so " + words, "a"), (2, "", "a")])
    marked = decontamination.mark_passages(docs, spark.createDataFrame([(1, words), (2, words)], BENCH)).orderBy("doc_id").collect()
    assert [([tuple(s) for s in r.bench_spans], r.bench_items) for r in marked] == [([(1, 121)], ["1", "2"]), ([], [])]


def test_neighbours_that_begin_with_a_passage_keep_their_own_spans(spark):
    passages = [" ".join(f"{c}{i}" for i in range(13)) for c in "pq"]
    bench = spark.createDataFrame(list(enumerate(passages)), BENCH)
    docs = documents(spark, [(i, t, "a") for i, t in enumerate([passages[0], passages[0], passages[1] + " end"])]).coalesce(1)
    for block_bytes in (10**6, 20):
        marked = decontamination.mark_passages(docs, bench, block_bytes=block_bytes).orderBy("doc_id").collect()
        assert [[tuple(s) for s in r.bench_spans] for r in marked] == [[(0, 13)]] * 3
        cut = decontamination.cut_passages(docs, bench, block_bytes=block_bytes).orderBy("doc_id").collect()
        assert [r.text for r in cut] == ["", "", " end"]


def test_mix_reaches_its_targets(spark):
    rows = [(i, "w " * n, s) for i, (n, s) in enumerate([(5000, "a"), (3, "a"), (700, "b"), (0, "b"), (50, "c"), (900, None)])]
    docs = documents(spark, [*rows, (9, None, "c"), rows[2]])
    laid, pieces = mixing.plan_mix(docs, block_words=64)
    targets = {r.source: (r.source_size, r.target) for r in laid.collect()}
    numbers = {r.source_no: r.source for r in laid.collect()}
    taken = dict.fromkeys(targets, 0)
    for r in pieces.collect():
        taken[numbers[r.source_no]] += r.piece_words
    assert sum(t for _, t in targets.values()) == pytest.approx(1.5 * sum(s for s, _ in targets.values()))
    assert all(abs(taken[s] - t) <= 1 and t <= 2 * size for s, (size, t) in targets.items())
    texts = mixing.mix_texts(docs, block_words=64).collect()
    assert all(len(r.text.split()) == r.n_words for r in texts)
    assert sum(r.n_words for r in texts) == sum(taken.values())


def test_a_full_pass_gives_back_the_texts(spark):
    code = "\n\tdef f(x):\n\t    return  x\r\n\n\n* item é\n" * 9
    docs = documents(spark, [(1, code, "a"), (2, "no break at the end", "a"), (3, "  indented\n\n", "a"), (4, code + "z", "a")])
    sized = docs.selectExpr("source", "size(split(trim(regexp_replace(text, '\\\\s+', ' ')), ' ')) AS words")
    slots = mixing.draw_slots(mixing.source_targets(sized), block_words=16).collect()
    block_of = {r.slot: r.block for r in slots}
    mixed = {r.slot: r for r in mixing.mix_texts(docs, block_words=16).collect()}
    assert mixed.keys() == block_of.keys()
    assert all(len(r.text.split()) == r.n_words for r in mixed.values())
    found = dict.fromkeys(range(1, 5), "")
    for slot in sorted(range(max(block_of.values()) + 1), key=block_of.get):  # the first pass
        at = 0
        for doc, chars in zip(mixed[slot].doc_ids, mixed[slot].doc_chars, strict=True):
            found[doc] += mixed[slot].text[at : at + chars]
            at += chars + 1
    assert found == {r.doc_id: r.text for r in docs.collect()}


def test_block_permutation_is_one_to_one_and_has_an_inverse(spark):
    lit = mixing.F.lit
    rows = spark.range(1000).withColumn("to", mixing.permuted(mixing.F.col("id"), lit(1000), lit(7)))
    back = rows.withColumn("back", mixing.permuted(mixing.F.col("to"), lit(1000), lit(7), inverse=True)).collect()
    assert {r.to for r in back} == set(range(1000)) and all(r.id == r.back for r in back)


def test_archive_gives_back_its_records(spark, scratch):
    page = "<p>é</p>" * 200
    rows = [(1, "http://a/\r\nx", page), (2, None, page), (3, "http://b", "small"), (4, "http://b", "small"), (5, "u", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    web_archive.write_archive(pages, scratch + "/warc", archived_at=datetime(2026, 1, 5, 6, 7, 8, tzinfo=UTC))
    assert spark.read.parquet(scratch + "/warc/payloads").count() == 3
    found = {web_archive_id(r.head): r for r in web_archive.read_archive(spark, scratch + "/warc").collect()}
    assert {i: r.kind for i, r in found.items()} == {1: "revisit", 2: "response", 3: "response", 4: "response", 5: "response"}
    assert found[1].refers_to == "<urn:page:2>"
    for i, _, html in rows:
        payload = (html or "").encode()
        head, _, body = bytes(found[i].record).partition(b"\r\n\r\n")
        length = int(head.rpartition(b"Content-Length: ")[2])
        assert b"\r\nWARC-Date: 2026-01-05T06:07:08Z\r\n" in head
        assert len(body) == length + 4 and bytes(found[i].payload) == payload
        assert hashlib.sha1(payload).hexdigest().encode() in head


def web_archive_id(head):
    return int(bytes(head).partition(b"Record-ID: <urn:page:")[2].partition(b">")[0])


def test_distrust_reaches_hosts_that_link_to_blocked_ones(spark):
    link = '<a href="http://{}/x">'
    rows = [
        (1, "http://bad.example/", None), (2, "http://good.example/a", link.format("friend.net")),
        (3, "http://farm.net/", link.format("bad.example")), (4, "http://friend.net/", ""), (5, None, ""), (6, "no url", None),
    ]
    rules = (("good.example", "/", "allow"), ("bad.example", "/", "block"), ("example", "/", "allow"))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_trust.judge_urls(pages, rules=rules).collect()}
    assert found == {
        1: ("bad.example/", "block"), 2: ("good.example/", "allow"), 3: (None, "block"),
        4: (None, "allow"), 5: (None, "allow"), 6: (None, "allow"),
    }


def test_distrust_reaches_the_end_of_a_long_chain(spark):
    # Made-up hosts, each of which links to the next one; the last one is blocked.
    rows = [(i, f"http://h{i}.net{i}/", f'<a href="//h{i + 1}.net{i + 1}/">') for i in range(20)] + [(20, "http://h20.net20/", None)]
    pages = spark.createDataFrame([*rows, (21, "http://apart.tld/", ""), rows[0]], "page_id long, url string, html string")
    found = url_trust.judge_urls(pages, rules=(("h20.net20", "/", "block"),)).collect()
    assert len(found) == 23 and {r.page_id for r in found if r.verdict == "block"} == set(range(21))
    assert url_trust.judge_urls(pages.limit(0)).collect() == []


def test_chat_tree_shares_turns_and_reads_back(spark):
    odd = "\\h ### user: </turn>\n \\\\ <|endoftext|> é"
    chats = {1: [("user", "hi"), ("assistant", odd)], 2: [("user", "hi"), ("assistant", "yes"), ("a: b", None)], 3: [(None, "")]}
    rows = [(c, i, r, t) for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    stream, turns = chat_tree.build_chat_tree(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    nodes = sorted(stream.collect(), key=lambda r: r.start)
    assert len(nodes) == 5  # the common first turn is there once
    assert [n.start for n in nodes] == [sum(len(m.tokens) for m in nodes[:i]) for i in range(5)]
    assert all(n.position == sum(a.stop - a.start for a in n.ancestors) for n in nodes)
    read = chat_tree.read_chat_tree(stream, turns).orderBy("conv_id", "depth").collect()
    assert [(r.conv_id, r.role, r.text) for r in read] == [(c, r or "", t or "") for c, _, r, t in rows]
    assert [r.loss_text for r in read] == [(t or "") if r == "assistant" else "" for _, _, r, t in rows]


def test_licences_are_inherited_from_the_nearest_folder(spark):
    mit, apache = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."
    filler = "the words of this text are for a test of it\n" * 3
    rows = [
        (1, "a/LICENSE", mit), (2, "a/x.txt", filler), (3, "a/b/COPYING", filler + apache), (4, "a/b/c/y.txt", None),
        (5, "z.txt", filler), (6, "a/b/z.txt", filler + mit), (7, None, mit), (8, "d/y.txt", ""), (9, None, ""),
    ]
    found = licenses.find_licenses(spark.createDataFrame(rows, "id long, path string, text string")).collect()
    assert {r.id: (r.license, r.found_in) for r in found} == {
        1: ("MIT", "notice"), 2: ("MIT", "a"), 3: ("Apache-2.0", "notice"), 4: ("Apache-2.0", "a/b"), 5: (None, None),
        6: ("MIT", "notice"), 7: ("MIT", "notice"), 8: (None, None), 9: (None, None),
    }


GPL = """/*
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version {} of the License, or
 * (at your option) any later version.
 */"""
MIT = """MIT License

Copyright (c) 2020 Someone

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software"""
BSD = """# Copyright (c) 2020, Someone. All rights reserved.
#
# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
# 1. Redistributions of source code must retain the above copyright notice,
#    this list of conditions and the following disclaimer.
# 2. Redistributions in binary form must reproduce the above copyright notice,
#    this list of conditions and the following disclaimer in the documentation
#    and/or other materials provided with the distribution.
"""
BSD_3 = """# 3. Neither the name of the copyright holder nor the names of its
#    contributors may be used to endorse or promote products derived from
#    this software without specific prior written permission.
"""
BSD_END = '''# THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
# AND ANY EXPRESS OR IMPLIED WARRANTIES'''


def test_wrapped_notices_are_found(spark):
    # Made-up files with the usual headers.
    expected = [
        ("GPL-3.0", GPL.format(3)), ("GPL-2.0", GPL.format(2)), ("LGPL-3.0", GPL.format(3).replace("General", "Lesser General")),
        ("MIT", MIT), ("BSD-2-Clause", BSD + BSD_END), ("BSD-3-Clause", BSD + BSD_3 + BSD_END), ("MIT", "The MIT License (MIT)"),
        ("MIT", "// SPDX-License-Identifier: MIT"), ("GPL-2.0 OR MIT", "/* SPDX-License-Identifier: GPL-2.0-or-later OR MIT */"),
        ("CC-BY-4.0", "Released under CC BY 4.0"), (None, "Unlike the MIT License, this is mit der Zeit only prose."),
    ]
    code = "\nint x = 1;\nreturn some other words of a file;\n"
    rows = [(i, f"{i}/x", code * 3 + text + code * 3) for i, (_, text) in enumerate(expected)] + [(i, f"{i}/x", code) for i in range(100, 400)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "id long, path string, text string")).where("id < 100").orderBy("id")
    assert [r.license for r in found.collect()] == [name for name, _ in expected]


def test_toxicity_of_held_out_texts(spark, sf001):
    found = toxicity.toxic_documents(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id", "left")
    rows = found.collect()
    held = [(r.predicted, r.toxic) for r in rows if r.held_out and r.toxic is not None]
    assert len(rows) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert all(0 <= r.score <= 1 for r in rows)
    assert sum(p == t for p, t in held) / len(held) > 0.93


def test_quality_of_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    known = labels.where("doc_id % 5 <> 0")
    found = quality.score_quality(docs, known).join(labels.where("doc_id % 5 = 0"), "doc_id").collect()
    assert sum((r.score >= 0.5) == r.quality for r in found) / len(found) > 0.95


def test_classifiers_without_labels_of_both_kinds(spark):
    seen = Observation("rows")  # must not keep models from reaching executors
    spark.range(3).observe(seen, toxicity.F.count("*").alias("n")).collect()
    docs = documents(spark, [(1, "a", None), (2, None, "b")])
    labels = spark.createDataFrame([(1, 1, 1), (2, None, None)], "doc_id long, quality int, toxic int")
    always = toxicity.F.lit(True)
    for rows in (docs, docs.limit(0)):
        ids = sorted(r.doc_id for r in rows.collect())
        assert sorted(map(tuple, quality.score_quality(rows, labels).collect())) == [(i, 0.5, 0.5, 0.5) for i in ids]
        assert sorted(map(tuple, toxicity.score_toxicity(rows, labels, always).collect())) == [(i, 0.0, 0) for i in ids]
        assert sorted(r.doc_id for r in quality.drop_low_quality(rows, labels).collect()) == ids
    both = spark.createDataFrame([(1, 1, 1), (2, 0, 0)], labels.schema)
    assert quality.score_quality(docs, both).count() == toxicity.score_toxicity(docs, both, always).count() == 2


def test_pipeline_of_an_empty_table(spark, sf001, scratch):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
