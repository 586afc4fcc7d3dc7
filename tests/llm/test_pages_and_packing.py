"""Archives, URL verdicts and packing on small rows made up for the tests."""

import gzip
import os
import struct
import zlib

import numpy as np
from tokenizers import Tokenizer

from spokeflow.llm import cutting_stock, packing, url_reputation, warc
from spokeflow.session import new_work_dir


def test_archive_round_trip(spark):
    html = "<p>é WARC/1.1\r\nx</p>\r\n\r\n"
    rows = [(1, "http://a/ b", html), (2, None, html), (3, "http://c", None), (4, "http://d", ""), (None, "x", html)]
    folder = new_work_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    read = {r.record_id: r for r in warc.read_archives(spark, folder).collect()}
    assert len(read) == 5 and all(r.damage is None for r in read.values())
    assert bytes(read["urn:page:1"].payload).decode() == html
    assert (read["urn:page:2"].record_type, read["urn:page:2"].refers_to) == ("revisit", "urn:page:1")
    assert read["urn:page:2"].payload_bytes == len(html.encode())
    assert read["urn:page:4"].refers_to == "urn:page:3"


def test_salvage_recovers_records_after_damage():
    # Deliberately corrupted archive, made up for the test.
    records = [(warc.page_record(i, f"http://a/{i}", f"page {i}" * 20, None) + "\r\n\r\n").encode() for i in range(5)]
    broken = records[1].replace(b"page 1page", b"page 1pagX", 1)
    member = gzip.compress(records[3])
    data = records[0] + broken + records[2] + member[:40] + b"\0" * 9 + gzip.compress(records[4]) + b"tail"
    found = list(warc.salvage(data))
    assert [r["record_id"] for r in found if "damage" not in r] == ["urn:page:0", "urn:page:2", "urn:page:4"]
    gaps = [(r["offset"], r["length"]) for r in found if "damage" in r]
    assert gaps[0] == (len(records[0]), len(broken)) and len(gaps) == 3
    assert sum(r["length"] for r in found) == len(data)


def test_salvage_recovers_records_around_damage_inside_a_gzip_member():
    # Deliberately corrupted archive, made up for the test.
    texts = [np.random.default_rng(i).bytes(3000).hex() for i in range(5)]
    records = [(warc.page_record(i, f"http://a/{i}", text, None) + "\r\n\r\n").encode() for i, text in enumerate(texts)]
    ids = lambda data: [r["record_id"][-1] if "record_id" in r else "gap" for r in warc.salvage(data)]
    changed = records[2].replace(texts[2][:9].encode(), b"corrupted")
    assert ids(gzip.compress(b"".join([*records[:2], changed, *records[3:]]))) == ["0", "1", "gap", "3", "4"]
    for level in (0, 9):
        whole = gzip.compress(b"".join(records), level)
        assert sorted(ids(whole[: len(whole) * 7 // 10] + gzip.compress(records[4]))) == ["0", "1", "2", "4", "gap"]


def test_url_rules_and_reputation(spark):
    urls = ["http://A.net/x", "https://b.example.net/en/1", "http://example.com/de/?q", "http://x.org/fr/#a", "http://net?x",
            None, "no scheme", "http://spam.biz/1", "http://fine.biz/1"]
    pages = spark.createDataFrame([(i, url) for i, url in enumerate(urls)], "page_id long, url string")
    outcomes = spark.createDataFrame([("spam.biz", 1)] * 300 + [("fine.biz", 0)] * 300 + [(None, 1)], "host string, bad int")
    rows = sorted(url_reputation.judge_urls(pages, outcomes).collect())
    assert [r.verdict for r in rows] == ["block", "allow", "block", "allow", "allow", "allow", "allow", "block", "allow"]
    assert (rows[0].host, rows[0].path, rows[0].rule) == ("a.net", "/x", "net/")
    assert (rows[4].host, rows[4].path, rows[5].host) == ("net", "", "")


def test_hosts_without_outcomes_have_the_reputation_of_their_domain_or_suffix(spark):
    hosts = ["new.spam.biz", "new.fine.biz", "other.bad", "unknown.zone"]
    pages = spark.createDataFrame([(i, f"http://{host}/1") for i, host in enumerate(hosts)], "page_id long, url string")
    known = [("a.spam.biz", 1), ("b.spam.biz", 1), ("a.fine.biz", 0), ("b.fine.biz", 0), ("a.bad", 1), ("b.bad", 1), ("a.good", 0)]
    outcomes = spark.createDataFrame([row for row in known for _ in range(300)], "host string, bad int")
    rows = sorted(url_reputation.judge_urls(pages, outcomes, rules=(("allow", "rule.example", "/"),)).collect())
    assert [r.verdict for r in rows] == ["block", "allow", "block", "allow"]
    assert [r.bad_rate is None for r in rows] == [False, False, False, True]


def test_patterns_hold_every_piece_once_with_little_waste():
    rng = np.random.default_rng(1)
    sizes, counts = np.arange(1, 65), rng.integers(1, 500, 64)
    patterns = cutting_stock.cut_patterns(sizes, counts, 64)
    assert (sum(pattern * times for pattern, times in patterns) == counts).all()
    assert all(pattern @ sizes <= 64 for pattern, _ in patterns)
    _, usage = cutting_stock.fractional_patterns(sizes, counts, 64, 3000)
    assert sum(times for _, times in patterns) <= usage.sum() + len(sizes) / 2


def test_pieces_hold_the_tokenizers_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    texts = ["It's DON'T", None, "", "À la École ΑΣ 日本 ½ 12.5 <|endoftext|> x", "word " * 5000, "word " * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack(docs, path, keep_ids=True).collect()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        assert [i for piece in pieces for i in piece.ids] == ids
        assert all(r.ids_crc32 == zlib.crc32(struct.pack(f"<{r.length}I", *r.ids)) for r in pieces)
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for row in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert row.offset == end
            end += row.length
        assert end <= packing.CAPACITY
    assert packing.pack(docs.limit(0), path).count() == 0


def test_reputation_follows_registered_domains(spark):
    bad = [("spam.co.uk", 1)] * 30 + [("fine.co.uk", 0)] * 30 + [("10.0.0.1", 1)] * 30 + [("good.org", 0)] * 200
    hosts = ["honest.co.uk", "spam.co.uk:8080", "user@www.spam.co.uk", "10.0.0.1:80", "10.0.0.2", "[::1]:80", "new.good.org"]
    pages = spark.createDataFrame([(n, f"http://{host}/") for n, host in enumerate(hosts)], "page_id long, url string")
    outcomes = spark.createDataFrame(bad, "host string, bad int")
    rows = url_reputation.judge_urls(pages, outcomes, rules=(("allow", "rule.example", "/"),)).collect()
    assert {row.host for row in rows if row.verdict == "block"} == {"spam.co.uk:8080", "user@www.spam.co.uk", "10.0.0.1:80"}
    assert url_reputation.judge_urls(pages.limit(0), outcomes.limit(0)).collect() == []
