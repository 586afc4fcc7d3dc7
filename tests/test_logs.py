import pytest
from pyspark.sql import functions as F

from spokeflow.operators import logs
from spokeflow.plans import logs as plans
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_log_fields_match_sql(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    assert_same(plans.log_fields(spark, source), source, plans.LOG_FIELDS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_article_count_matches_sql(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    assert_same(plans.article_count(spark, source), source, plans.ARTICLE_COUNT_SQL)


def _lines(spark, values):
    rows = [("f", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_name string, line_no long, value string")


def test_split_keeps_empty_tokens_and_punctuation(spark):
    lines = _lines(
        spark,
        [
            '1.2.3.4 - - [01/Jun/2025:00:00:01 +0000] "GET /article/7 HTTP/1.1" 200 5 "-" "a"',
            '1.2.3.4 - -  [01/Jun/2025:00:00:01 +0000] "GET /x HTTP/1.1" 200 5',
            "short line",
            "",
        ],
    )
    got = {r.line_no: r for r in logs.log_fields(lines).collect()}
    assert (got[1].ip, got[1].date, got[1].method, got[1].url) == (
        "1.2.3.4",
        "[01/Jun/2025:00:00:01",
        '"GET',
        "/article/7",
    )
    assert got[2].date == "" and got[2].url == '"GET'
    assert (got[3].ip, got[3].date, got[3].url) == ("short", None, None)
    assert (got[4].ip, got[4].date) == ("", None)


def test_article_count_tests_url_only(spark):
    lines = _lines(
        spark,
        [
            'a - - [d +0000] "GET /articles/1 HTTP/1.1" 200 1 "http://x/article/9" "b"',
            'a - - [d +0000] "POST /articles/1 HTTP/1.1" 500 1 "-" "b"',
            'a - - [d +0000] "GET /Articles/1 HTTP/1.1" 200 1 "-" "b"',
            'a - - [d +0000] "GET /home HTTP/1.1" 200 1 "http://x/article/9" "b"',
            'a - - [d +0000] "GET /blog/article-3?x=1 HTTP/1.1" 200 1 "-" "b"',
            "cut",
        ],
    )
    got = {r.url: r["count"] for r in logs.article_count(logs.log_fields(lines)).collect()}
    assert got == {"/articles/1": 2, "/blog/article-3?x=1": 1}


def test_fixed_size_sample_is_exact_distinct_and_repeatable(spark):
    lines = _lines(spark, [f"10.0.0.{i} - - [t +0000] \"GET /p/{i} H\"" for i in range(200)])
    fields = logs.log_fields(lines)
    one = logs.fixed_size_sample(fields, 19, 7, ["file_name", "line_no"]).collect()
    two = logs.fixed_size_sample(fields, 19, 7, ["file_name", "line_no"]).collect()
    assert len(one) == 19 and len({r.line_no for r in one}) == 19
    assert sorted(one) == sorted(two)
    few = logs.fixed_size_sample(fields.where(F.col("line_no") <= 5), 19, 7, ["file_name", "line_no"])
    assert few.count() == 5


def test_fixed_size_sample_is_roughly_uniform(spark):
    lines = _lines(spark, [str(i) for i in range(40)])
    fields = logs.log_fields(lines)
    hits = [0] * 40
    for seed in range(200):
        for r in logs.fixed_size_sample(fields, 10, seed, ["file_name", "line_no"]).collect():
            hits[r.line_no - 1] += 1
    # each line is drawn with probability 1/4, so about 50 times in 200 draws
    assert min(hits) > 20 and max(hits) < 85


def test_preview_rows_come_from_result(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    full = {r.url: r["count"] for r in plans.article_count(spark, source).collect()}
    shown = plans.preview(spark, source).collect()
    assert len(shown) == min(5, len(full))
    assert all(full[r.url] == r["count"] for r in shown)
