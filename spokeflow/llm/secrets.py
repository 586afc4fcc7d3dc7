"""Secret scan behind a trigram inverted index.

Each rule's regex yields a Boolean query over trigrams.  An index from trigrams
to documents answers the queries by intersecting postings, and only the
documents left over are matched against the regex.  A rule without mandatory
trigrams scans every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.llm.common import join_on_row_key, read_table, row_key, stored
from spokeflow.llm.trigrams import trigram_query
from spokeflow.session import new_name


@dataclass(frozen=True)
class Rule:
    """A kind of secret; a match counts when ``group`` has ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
FORMAT_RULES = (
    # To the end line, or to the end of the key's own lines where that is missing.
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\\,:\s-]*?-----END [A-Z ]*PRIVATE KEY-----|[A-Za-z0-9+/=\r\n]*)",
    ),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
RULES = BASE_RULES + FORMAT_RULES

SPANS = "array<struct<start:int,rule:int,end:int>>"


def _trigrams(rules: tuple[Rule, ...]) -> list[str]:
    queries = (trigram_query(rule.pattern) for rule in rules)
    return sorted({gram for query in queries for clause in query for grams in clause for gram in grams})


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index of the given trigrams: one row (trigram, key) per document holding it."""
    lower = docs.select(row_key(F.col("doc_id"), F.col("text")).alias("key"), F.lower("text").alias("lower"))
    present = F.array_compact(F.array(*[F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lower.select("key", F.explode_outer(present).alias("trigram")).where("trigram is not null")


def candidates(index: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Documents whose postings satisfy some rule's query: (key, rules)."""
    passed = []
    for number, rule in enumerate(rules):
        clauses = [
            reduce(or_, [reduce(and_, [F.array_contains("grams", g) for g in sorted(grams)]) for grams in clause])
            for clause in trigram_query(rule.pattern)
        ]
        if clauses:
            passed.append(F.when(reduce(and_, clauses), F.lit(number)))
    return (
        index.groupBy("key")
        .agg(F.collect_set("trigram").alias("grams"))
        .select("key", F.array_compact(F.array(*passed)).alias("rules"))
        .where(F.size("rules") > 0)
    )


def _matches(text: Column, number: int, rule: Rule) -> Column:
    """Spans of a rule's matches, from the text between them and their own lengths."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.char_length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.char_length).alias("whole"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.char_length).alias("part"),
    )

    def advance(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.coalesce(part["whole"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(number).alias("rule"), end.alias("end"))
        kept = F.when(part["part"] >= rule.min_length, F.array(span)).otherwise(F.array().cast(SPANS))
        return F.struct(end.alias("at"), F.concat(state["spans"], kept).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.aggregate(parts, start, advance, lambda state: state["spans"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, column: str = "secret_spans") -> DataFrame:
    """Add ``column``, an array of (start, rule, end) sorted by start, then rule.

    Positions count code points and ends are exclusive.  A NULL or empty text
    has no spans; repeated rows are each scanned; NULL ids and ids used by
    several texts are kept apart by the text's hash.  A column that already has the
    name is replaced.
    """
    found = stored(candidates(postings(docs, _trigrams(rules)), rules), "secret-candidates")
    rules_passed = new_name("rules")
    marked = join_on_row_key(docs, found.withColumnRenamed("rules", rules_passed), "left")
    text, none = F.col("text"), F.array().cast(SPANS)
    spans = []
    for number, rule in enumerate(rules):
        check = text.rlike(rule.pattern)
        if trigram_query(rule.pattern):
            check = F.array_contains(rules_passed, number) & check
        spans.append(F.when(check, _matches(text, number, rule)).otherwise(none))
    return marked.withColumn(column, F.array_sort(F.concat(*spans))).drop(rules_passed)


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mask: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` by a mask; all rows and columns stay.

    Overlapping spans become one mask.  Texts without secrets, NULL and empty
    ones included, are unchanged.
    """
    text = F.col("text")

    def advance(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] >= state["at"], F.concat(state["out"], gap, F.lit(mask)))
            .otherwise(state["out"])
            .alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def finish(state: Column) -> Column:
        return F.concat(state["out"], F.substring(text, state["at"] + 1, F.char_length(text)))

    spans = new_name("spans")
    found = find_secrets(docs, rules, spans)
    masked = F.when(F.size(spans) > 0, F.aggregate(spans, start, advance, finish)).otherwise(text)
    return found.withColumn("text", masked).select(*docs.columns)


def _written(spans: Column, rules: tuple[Rule, ...]) -> Column:
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rule"]), s["start"], s["end"])), ","
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts per base kind, a digest of the base spans, all spans."""
    found = find_secrets(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    spans = F.col("secret_spans")
    kinds = spans["rule"]
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, number))).cast("long").alias(f"n_{rule.kind}")
        for number, rule in enumerate(BASE_RULES)
    ]
    base = F.filter(spans, lambda s: s["rule"] < len(BASE_RULES))
    return found.select(
        "doc_id", *counts, F.sha2(_written(base, RULES), 256).alias("base_sha256"), _written(spans, RULES).alias("spans")
    )
