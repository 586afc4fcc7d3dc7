"""The corpus pipeline on documents made up for the tests."""

import random

import pytest

import corpus_pipeline

WORDS = [a + b + c for a in ("ba", "do", "ki", "lu", "me") for b in ("ran", "sel", "tos", "vin") for c in ("da", "le", "mo", "pi")]


def text_of(seed, words=80):
    return " ".join(random.Random(seed).choices(WORDS, k=words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("corpus"))
    item = text_of(900, 30)
    rows = [(n, text_of(n), "en", "site", 1) for n in range(40)]
    rows += [(100, text_of(1), "en", None, 1), (101, f"{text_of(101)} {item} {text_of(102)}", None, "site", None)]
    # A made-up credential.
    rows += [(102, f"{text_of(103)} password: hunter2hunter2", "en", "site", 1), (103, None, None, None, None), (104, "", "en", "site", 0)]
    rows += [(None, text_of(104), "en", "site", 1), (105, text_of(105, 9000), "en", "site", 1)] * 2
    save = lambda name, data, schema: spark.createDataFrame(data, schema).write.parquet(f"{base}/{name}.parquet")
    save("documents", rows, "doc_id long, text string, lang string, source string, n_chars long")
    save("labels", [(n, 1, 0) for n in range(40)], "doc_id long, quality int, toxic int")
    save("benchmark", [(1, item), (2, "bakery"), (3, None)], "item_id long, text string")
    return base


def test_all_stages(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        assert docs.columns == corpus_pipeline.COLUMNS
        kept[name] = {row.doc_id for row in docs.collect()}
    assert 1 in kept["near duplicates"] and 100 not in kept["near duplicates"]
    assert kept["near duplicates"] - kept["benchmark decontamination"] == {101}
    assert not docs.where("text like '%hunter2%'").count() and {102, 103, 104, 105, None} <= kept["secret scan"]

    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {row.doc_id for row in pieces} == kept["secret scan"]
    sequences = {}
    for row in pieces:
        assert len(row.ids) == row.length
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(places))]
        assert ends[:-1] == [offset for offset, _ in sorted(places)] and ends[-1] <= 4096


def test_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).collect() == []
