"""Grouping of spelling variants that differ by one letter.

Letters are hashed to a few symbols, so that a word has few possible neighbours.
Every reduced word within one edit of a word's reduced form is generated and joined
to the reduced vocabulary, and the original spellings are compared at the end.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.llm.common import ascii_lower, stored

MIN_LENGTH = 7
MIN_COUNT = 2
# A form must be this many times as frequent as its variant.
DOMINANCE = 10
SYMBOLS = 4
BASE = np.uint64(0x9E3779B97F4A7C15)
# Forms grow tenfold with each step, so no chain of long counts is longer than this power of two.
CHAIN_DOUBLINGS = 5


def letter_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Runs of Latin letters with A-Z in lower case, one row per occurrence: (doc_id, word)."""
    runs = F.split(ascii_lower(F.col("text")), r"[^a-zÀ-ÿ]+")
    return docs.select("doc_id", F.explode(F.filter(runs, lambda run: F.char_length(run) >= min_length)).alias("word"))


def reduced_neighbourhood(words: pd.Series) -> pd.Series:
    """Hashes of each word's reduced form and of the reduced words one edit away.

    The form itself comes first.  Of the others, only shorter words and those with
    a letter replaced by a higher symbol are listed: the opposite edits lead from
    the other word of the pair.  Hashes are polynomials, so an edit changes one term
    and a long word costs no more than its length.
    """
    result = np.empty(len(words), dtype=object)
    lengths = words.str.len().to_numpy()
    with np.errstate(over="ignore"):
        for length in np.unique(lengths).tolist():
            at = np.flatnonzero(lengths == length)
            letters = np.frombuffer("".join(words.iloc[at]).encode("utf-32-le"), dtype="<u4").reshape(len(at), length)
            symbols = letters.astype(np.uint64) % np.uint64(SYMBOLS) + np.uint64(1)
            powers = np.cumprod(np.full(length, BASE, dtype=np.uint64))[::-1]
            terms = symbols * powers
            own = terms.sum(axis=1, dtype=np.uint64)
            # Without letter i, the letters before it stand one place lower.
            lower = symbols[:, :-1] * powers[1:]
            head = np.concatenate([np.zeros((len(at), 1), dtype=np.uint64), np.cumsum(lower, axis=1, dtype=np.uint64)], axis=1)
            shorter = head + (own[:, None] - np.cumsum(terms, axis=1, dtype=np.uint64))
            # Any letter of a run of equal symbols leaves the same word.
            new_run = np.concatenate([np.ones((len(at), 1), dtype=bool), symbols[:, 1:] != symbols[:, :-1]], axis=1)
            keys, keep = [own[:, None], shorter], [np.ones((len(at), 1), dtype=bool), new_run]
            for step in range(1, SYMBOLS):
                keys.append(own[:, None] + np.uint64(step) * powers)
                keep.append(symbols + np.uint64(step) <= SYMBOLS)
            keys, keep = np.concatenate(keys, axis=1).view(np.int64), np.concatenate(keep, axis=1)
            ends = np.cumsum(keep.sum(axis=1))[:-1]
            for row, found in zip(at.tolist(), np.split(keys[keep], ends)):
                result[row] = found
    return pd.Series(result)


def near_pairs(vocabulary: DataFrame) -> DataFrame:
    """Pairs of words one edit apart, each once: (a, a_n, b, b_n).  ``vocabulary`` holds distinct (word, n)."""
    neighbourhood = F.pandas_udf(reduced_neighbourhood, "array<long>")
    keyed = stored(vocabulary.select("word", "n", neighbourhood("word").alias("keys")), "word-neighbourhoods")
    probes = keyed.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.posexplode("keys").alias("place", "key"))
    index = keyed.select(F.col("word").alias("b"), F.col("n").alias("b_n"), F.get("keys", F.lit(0)).alias("key"))
    once = (F.col("place") > 0) | (F.col("a") < F.col("b"))
    return probes.join(index, "key").where(once & (F.levenshtein("a", "b", 1) == 1)).select("a", "a_n", "b", "b_n")


def spelling_variants(words: DataFrame) -> DataFrame:
    """Near words and dominant forms of a vocabulary: (word, form, root, n, n_near, form_n).

    ``words`` has a row per occurrence of a ``word``; NULL and short words are left
    out, and so are words seen once.  ``form`` is the most frequent word one edit
    away if it is ten times as frequent, and ties go to the first in code-point
    order.  ``root`` follows the forms to their end.  An empty table gives an empty result.
    """
    vocabulary = stored(
        words.where(F.char_length("word") >= MIN_LENGTH).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_COUNT),
        "vocabulary",
    )
    sides = F.array(
        F.struct(F.col("a").alias("word"), F.struct((-F.col("b_n")).alias("rank"), F.col("b").alias("form")).alias("near")),
        F.struct(F.col("b").alias("word"), F.struct((-F.col("a_n")).alias("rank"), F.col("a").alias("form")).alias("near")),
    )
    best = near_pairs(vocabulary).select(F.inline(sides)).groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("near"))
    dominant = -F.col("near.rank") >= DOMINANCE * F.col("n")
    formed = stored(
        vocabulary.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(dominant, F.col("near.form")).alias("form"), F.when(dominant, -F.col("near.rank")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(CHAIN_DOUBLINGS):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
