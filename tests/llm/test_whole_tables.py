"""Named text queries against plain Python on whole tables."""

import base64
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import duckdb
import pytest

from spokeflow.llm import licenses, mixing, quality_rules, secrets, sharding, url_reputation, warc

SPACE = r"\x20\x09-\x0D"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    if not os.path.isdir(f"{data_dir}/{request.param}"):
        pytest.skip("no such tables")
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def documents(folder):
    return duckdb.sql(f"SELECT doc_id, text, source FROM '{folder}/documents.parquet'").fetchall()


@pytest.fixture(scope="module")
def pages(folder):
    return duckdb.sql(f"SELECT page_id, url, html FROM '{folder}/pages.parquet'").fetchall()


def found(df, columns):
    return Counter(tuple(row) for row in df.select(*columns.split()).collect())


def ascii_lower(text):
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")


def test_shards(spark, folder, documents):
    rows = sharding.balanced_shards(spark, folder).collect()
    sizes = lambda text: len((text or "").encode()) + 1
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == Counter(
        (i, sizes(text), zlib.crc32((text or "").encode())) for i, text, _ in documents
    )
    shards, slots = Counter(), defaultdict(list)
    for row in rows:
        shards[row.shard] += row["size"]
        slots[row.shard].append(row.slot)
    assert all(sorted(places) == list(range(len(places))) for places in slots.values())
    copies = Counter()
    for _, text, _ in documents:
        copies[text] += sizes(text)
    # Longest first ends within one group of the mean.
    assert max(shards.values()) <= sum(shards.values()) / 16 + max(copies.values())
    assert {row.law for row in rows} == {"bytes"}


def test_secrets(spark, folder, documents):
    kinds = [
        ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    expected = Counter()
    for doc_id, text, _ in documents:
        spans = [
            (match.start(), n, match.end(), kind)
            for n, (kind, pattern, group, least) in enumerate(kinds)
            for match in pattern.finditer(text or "") if len(match[group]) >= least
        ]
        written = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
        counts = [sum(span[1] == n for span in spans) for n in range(3)]
        expected[doc_id, *counts, hashlib.sha256(written.encode()).hexdigest()] += 1
    assert found(secrets.document_secrets(spark, folder), "doc_id n_assign n_access n_hex base_sha256") == expected


def test_archives(spark, folder, pages):
    first = {}
    for page_id, _, html in sorted(pages, key=lambda page: page[0]):
        first.setdefault(html or "", page_id)
    digest = lambda html: base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
    expected = Counter(
        (i, len((html or "").encode()), digest(html), *(("response", None) if first[html or ""] == i else ("revisit", first[html or ""])))
        for i, _, html in pages
    )
    assert found(warc.archived_pages(spark, folder), "page_id payload_bytes payload_digest record_type refers_to") == expected


def test_quality_rules(spark, folder, documents):
    expected = Counter()
    for doc_id, text, _ in documents:
        text = text or ""
        words, lines = re.findall(f"[^{SPACE}]+", text), [line for line in text.split("\n") if re.search(f"[^{SPACE}]", line)]
        windows = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {n + k for n, window in enumerate(windows) if often[window] > 1 for k in range(8)}
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        expected[doc_id, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed] += 1
    rows = quality_rules.document_rules(spark, folder)
    assert found(rows, "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed") == expected
    assert rows.where("base_failed and kept").isEmpty()


def test_licenses(spark, folder, documents):
    phrases = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
    expected = Counter()
    for doc_id, text, _ in documents:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        places = [
            (n, label) for label, phrase in phrases.items() for n in range(len(words)) if words[n : n + len(phrase.split())] == phrase.split()
        ]
        starts = [n for n, _ in places]
        labels = ",".join(sorted({label for _, label in places}))
        expected[doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None), labels] += 1
    rows = licenses.document_licenses(spark, folder)
    assert found(rows, "doc_id n_words n_base first_word last_word base_labels") == expected
    assert all(set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) for row in rows.collect())


def test_url_rules(spark, folder, pages):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    expected = Counter()
    for page_id, url, _ in pages:
        match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (ascii_lower(match[1]), match[2]) if match else ("", "")
        fits = [
            rule for rule in rules
            if f".{host}".endswith("." + rule.split("/", 1)[0]) and path.startswith("/" + rule.split("/", 1)[1])
        ]
        rule = max(fits, key=len, default=None)
        expected[page_id, host, path, rule, rules.get(rule)] += 1
    rows = Counter()
    for row in url_reputation.page_verdicts(spark, folder).collect():
        assert row.verdict in ("allow", "block")
        rows[row.page_id, row.host, row.path, row.rule, row.verdict if row.rule else None] += 1
    assert rows == expected


def test_mixed_sources(spark, folder, documents):
    sizes = Counter()
    for _, text, source in documents:
        sizes[source] += len(re.findall(f"[^{SPACE}]+", text or ""))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted(sizes, key=lambda name: (name is None, name or "")))}
    targets, left = {}, sum(sizes.values())
    while True:
        free = [source for source in sizes if source not in targets]
        total = sum(weights[source] for source in free)
        over = [source for source in free if left * weights[source] / total > 3 * sizes[source]]
        if not over:
            targets |= {source: left * weights[source] / total for source in free}
            break
        targets |= {source: 3 * sizes[source] for source in over}
        left -= sum(3 * sizes[source] for source in over)
    taken, rows = Counter(), mixing.mixed_documents(spark, folder).collect()
    for row in rows:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 3 * row["size"]
        taken[row.source] += row.taken
    assert len(rows) == len(documents)
    assert all(abs(taken[source] - target) <= 2 * mixing.BLOCK_WORDS for source, target in targets.items())
