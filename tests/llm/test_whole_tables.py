"""Results over whole tables against plain Python, a row at a time."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.ml.feature import VectorAssembler

from tripkit.llm import decontamination, exact_copies, mixing, quality, url_trust, web_archive


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_overlap_with_the_benchmark(spark, sf001):
    words_of = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
    owners = defaultdict(set)
    for item in spark.read.parquet(f"{sf001}/benchmark.parquet").collect():
        words = words_of(item.text)
        n = min(13, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            owners[tuple(words[i : i + n])].add(str(item.item_id))
    lengths = {len(w) for w in owners}
    expected = {}
    for doc in spark.read.parquet(f"{sf001}/documents.parquet").collect():
        words, hit, items = words_of(doc.text), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if found := owners.get(tuple(words[i : i + n])):
                    hit.update(range(i, i + n))
                    items |= found
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        expected[doc.doc_id] = (len(words), len(hit), len(items), digest, bool(hit) and 20 * len(hit) >= len(words))
    found = decontamination.benchmark_overlap(spark, sf001).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected and len(found) == len(expected)
    assert any(e[4] for e in expected.values())


def test_exact_copies(spark, sf001):
    texts = {r.doc_id: re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "") for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    groups = defaultdict(list)
    for doc, text in texts.items():
        groups[text].append(doc)
    expected = {
        (d, min(ids), len(ids), d == min(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for d in ids
    }
    found = exact_copies.exact_copies(spark, sf001).collect()
    assert set(map(tuple, found)) == expected and len(found) == len(texts)


def test_archived_pages(spark, sf001, scratch):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    # Made-up copies: a third of the pages again, under larger ids and with a long common ending.
    copied = "page_id + 1000000 * n AS page_id", "url", "concat(html, repeat('é', 600)) AS html"
    copies = pages.where("page_id % 3 = 0").selectExpr("*", "explode(array(1, 2)) AS n").selectExpr(*copied)
    pages.select("page_id", "url", "html").unionByName(copies).write.parquet(f"{scratch}/pages.parquet")
    payloads = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{scratch}/pages.parquet").collect()}
    latest = {payload: page for page, payload in sorted(payloads.items())}
    expected = {}
    for page, payload in payloads.items():
        revisit = len(payload) >= 1000 and latest[payload] != page
        expected[page] = (
            len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", latest[payload] if revisit else None
        )
    found = web_archive.archived_pages(spark, scratch).collect()
    assert {r.page_id: tuple(r)[1:] for r in found} == expected and len(found) == len(expected)
    assert Counter(e[2] for e in expected.values())["revisit"] > 10


def test_url_rules(spark, sf001):
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}

    def judged(url):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (lowered(m[1]), m[2]) if m else ("", "")
        fits = []
        for rule in rules:
            of, slash, start = rule.partition("/")
            if (host == of or host.endswith("." + of)) and path.startswith(slash + start):
                fits.append(rule)
        return host, path, max(fits, key=len, default=None)

    found = {r.page_id: r for r in url_trust.url_verdicts(spark, sf001).collect()}
    pages = spark.read.parquet(f"{sf001}/pages.parquet").collect()
    assert len(found) == len(pages)
    for page in pages:
        r, expected = found[page.page_id], judged(page.url)
        assert (r.host, r.path, r.rule) == expected
        assert r.verdict == rules[r.rule] if r.rule else r.verdict in ("allow", "block")


def test_source_mix(spark, sf001):
    docs = {r.doc_id: (r.source, len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    sizes = Counter()
    for source, size in docs.values():
        sizes[source] += size
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    targets, left, open_ = {}, 1.5 * sum(sizes.values()), set(sizes)
    while True:
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * sizes[s]}
        targets |= {s: 2.0 * sizes[s] for s in full} if full else share
        if not full:
            break
        left, open_ = left - sum(targets[s] for s in full), open_ - full
    found = mixing.source_mix(spark, sf001).collect()
    taken = Counter()
    for r in found:
        source, size = docs[r.doc_id]
        assert (r.size, r.source_size) == (size, sizes[source]) and r.target == pytest.approx(targets[source])
        assert r.taken <= 2 * size
        taken[source] += r.taken
    assert len(found) == len(docs) and all(abs(taken[s] - t) <= 0.01 * t + 1 for s, t in targets.items())


def view_rows(spark, rows):
    """(text, meta, label): both views as vectors of one number."""
    df = spark.createDataFrame(rows, "t double, m double, label double")
    for name, column in (("text", "t"), ("meta", "m")):
        df = VectorAssembler(inputCols=[column], outputCol=name).transform(df)
    return df.select("text", "meta", "label")


def test_views_label_documents_for_each_other(spark):
    # Made-up numbers: below 0.5 means bad.
    value = lambda i, good: (i % 50) / 100 + (0.5 if good else 0) + 0.001
    known = view_rows(spark, [(value(i, i % 2), value(i * 7, i % 2), float(i % 2)) for i in range(200)])
    pool = view_rows(spark, [(value(i, i % 2), value(i * 3, i % 2), None) for i in range(100)])
    given = quality.exchange_labels(known, pool, known)
    for view in ("text", "meta"):
        labels = Counter(r.label for r in given[view].collect())
        assert labels[0.0] > 120 and labels[1.0] > 120  # 100 each were known
    # A view that tells nothing passes nothing on, but learns from the other.
    known = view_rows(spark, [(value(i, i % 2), 0.5, float(i % 2)) for i in range(200)])
    given = quality.exchange_labels(known, pool, known)
    assert given["text"].count() == 200 and given["meta"].count() > 240
