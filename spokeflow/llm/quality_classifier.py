"""Quality classifier that knows where a document comes from.

A logistic regression on words and simple text statistics judges the document
itself.  Labelled outcomes summed by host and by section of the host give
posterior rates, shrunk toward the host and the global rate where a site has few
labels.  Both are added as log-odds.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.llm.common import read_table, stored
from spokeflow.llm.shrinkage import prior_strength, shrunk
from spokeflow.session import new_name

# Labelled documents that the text model is fitted on, drawn by hash of their id.
TRAINING_ROWS = 6_000
MAX_FEATURES = 300
MIN_DOCUMENTS = 6
MIN_Z = 4.0
HASHES = 1 << 20
RIDGE = 1.0

WORD = re.compile(r"\w+")
SYMBOL = re.compile(r"[^\w\s]")
# Upper edges of the bins that turn a text statistic into a feature.
BINS = np.array([0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 0.9, 1.5, 3.0])


def text_features(text: str) -> np.ndarray:
    """Hashed presence features: the distinct words and the bins of four statistics."""
    words = WORD.findall(text.lower())
    distinct = set(words)
    total = max(1, len(words))
    statistics = (
        len(SYMBOL.findall(text)) / total,
        len(distinct) / total,
        sum(map(str.isupper, text)) / max(1, len(text)),
        text.count("\n") / total,
    )
    bins = [f"{i} {b}" for i, b in enumerate(np.searchsorted(BINS, statistics))]
    return np.array([zlib.crc32(name.encode()) % HASHES for name in [*distinct, *bins]], dtype=np.int32)


def _features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"good": batch["good"], "features": [text_features(text or "") for text in batch["text"]]})


def fit(examples: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Feature hashes, their weights and the bias of a ridge logistic regression.

    Only features that tell the classes apart beyond chance are used.
    """
    good = examples["good"].to_numpy(dtype=float)
    if len(good) == 0 or good.min() == good.max():
        return np.zeros(0, dtype=np.int64), np.zeros(0), 0.0
    lists = [np.unique(row) for row in examples["features"]]
    row = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    feature = np.concatenate(lists)
    seen = np.bincount(feature, minlength=HASHES)
    in_good = np.bincount(feature, weights=good[row], minlength=HASHES)
    rate = seen / len(good)
    gap = in_good / good.sum() - (seen - in_good) / (1 - good).sum()
    noise = np.sqrt(np.maximum(rate * (1 - rate), 1e-12) * (1 / good.sum() + 1 / (1 - good).sum()))
    z = np.where(seen >= MIN_DOCUMENTS, np.abs(gap) / noise, 0)
    chosen = np.sort(np.argsort(-z, kind="stable")[:MAX_FEATURES])
    chosen = chosen[z[chosen] >= MIN_Z]

    place = np.full(HASHES, -1)
    place[chosen] = np.arange(len(chosen))
    matrix = np.zeros((len(good), len(chosen) + 1), dtype=np.float32)
    used = place[feature] >= 0
    matrix[row[used], place[feature[used]]] = 1
    matrix[:, -1] = 1
    ridge = np.diag([RIDGE] * len(chosen) + [1e-6])
    weights = np.zeros(len(chosen) + 1)
    for _ in range(25):
        rate = 1 / (1 + np.exp(-np.clip(matrix @ weights, -30, 30)))
        slope = matrix.T @ (good - rate) - ridge @ weights
        step = np.linalg.solve((matrix * (rate * (1 - rate))[:, None]).T @ matrix + ridge, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return chosen, weights[:-1], float(weights[-1])


def text_evidence(docs: DataFrame, labels: DataFrame) -> Callable[[Column], Column]:
    """A column function giving a text's log-odds of being good, learned from labels (doc_id, good)."""
    drawn = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    examples = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("good", "text")
    chosen, weights, bias = fit(examples.mapInPandas(_features, "good int, features array<int>").toPandas())
    weight = dict(zip(chosen.tolist(), weights.tolist()))

    @F.pandas_udf("double")
    def evidence(texts: pd.Series) -> pd.Series:
        features = (set(text_features(text or "").tolist()) for text in texts)
        return pd.Series([bias + sum(weight[f] for f in found & weight.keys()) for found in features], dtype=float)

    return evidence


def site_rates(outcomes: DataFrame, host: str, section: str) -> tuple[DataFrame, DataFrame, float]:
    """Posterior rates of good documents per host and per section of a host, and the global rate."""
    counts = [F.count("*").alias("n"), F.sum("good").alias("bad")]
    sections = stored(outcomes.groupBy(host, section).agg(*counts), "site-outcomes")
    hosts = sections.groupBy(host).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    overall, strength = prior_strength(hosts)
    host_rates = hosts.select(host, shrunk(F.col("bad"), F.col("n"), F.lit(overall), strength).alias("__host_rate"))
    _, strength = prior_strength(sections)
    section_rates = sections.join(host_rates, host).select(
        host, section, shrunk(F.col("bad"), F.col("n"), F.col("__host_rate"), strength).alias("__section_rate")
    )
    return stored(host_rates, "host-rates"), stored(section_rates, "section-rates"), overall


def good_documents(docs: DataFrame, labels: DataFrame, host: str = "source", section: str = "lang") -> DataFrame:
    """Documents that are more likely good than not, with ``good_probability`` added.

    ``labels`` holds (doc_id, quality, toxic); a document is good when its quality
    is 1 and it is not toxic, and one with contradicting labels is not good.  All
    labels count for the site rates.  NULL and empty texts are judged as texts
    without words.  A site without labels has its host's rate or the global one,
    and without any label every document stays.  Repeated rows are each judged.
    """
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    known = labels.where("doc_id is not null and quality is not null")
    known = stored(known.groupBy("doc_id").agg(F.min(good.cast("int")).alias("good")), "labels")
    evidence = text_evidence(docs, known)
    outcomes = docs.select("doc_id", host, section).join(known, "doc_id")
    host_rates, section_rates, overall = site_rates(outcomes, host, section)

    def log_odds(rate: Column) -> Column:
        safe = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), rate))
        return F.log(safe / (1 - safe))

    # Names that no column of the documents has.
    host_rate, section_rate = new_name("host_rate"), new_name("section_rate")
    section_rates = section_rates.withColumnRenamed("__section_rate", section_rate)
    host_rates = host_rates.withColumnRenamed("__host_rate", host_rate)
    usual = min(1 - 1e-6, max(1e-6, overall))
    site = F.coalesce(section_rate, host_rate, F.lit(usual))
    score = evidence(F.col("text")) + log_odds(site) - log(usual / (1 - usual))
    judged = docs.join(section_rates, [host, section], "left").join(host_rates, host, "left")
    return (
        judged.withColumn("good_probability", 1 / (1 + F.exp(-score)))
        .where("good_probability >= 0.5")
        .select(*[name for name in docs.columns if name != "good_probability"], "good_probability")
    )


def accepted_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ids of all documents the classifier accepts, with their probability of being good."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    return good_documents(docs, labels).select("doc_id", "good_probability")
