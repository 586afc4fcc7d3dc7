"""License scan by diagonal voting.

Every rolling word k-gram of a document is joined to the positions it has in
the license templates.  A hit votes for its diagonal, the document position at
which the template would start.  Diagonals close to each other belong to one
copy with words inserted or left out, so they are merged, and a merged span
counts when it covers enough of the template without much else in between.
Licenses that differ in one word are told apart by the words in the span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeflow.llm.common import ascii_lower, read_table, row_key, split_words, stored, with_windows

GRAM = 3
MAX_DIAGONAL_GAP = 4
MIN_COVERAGE = 0.7
MIN_DENSITY = 0.6

# Phrases that have to stand word by word: (label, phrase).
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
# Notices that may be changed a little: (label, text).
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files"),
    ("apache-2", "Licensed under the Apache License, Version 2.0; you may not use this file except in "
                 "compliance with the License"),
    ("gpl-3", "licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the "
            "GNU General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
            "fee is hereby granted"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("gpl-2", "licensed under the GNU General Public License, version 2"),
    ("lgpl", "licensed under the GNU Lesser General Public License, version 3"),
    ("agpl", "licensed under the GNU Affero General Public License, version 3"),
    ("lgpl", "This library is free software: you can redistribute it and/or modify it under the terms of the "
             "GNU Lesser General Public License as published by the Free Software Foundation"),
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the "
             "GNU Affero General Public License as published by the Free Software Foundation"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-nd", "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    ("cc-by-nc-sa", "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    ("cc-by-nc-nd", "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
)
# Words that tell similar licenses apart: label to (groups of which one word each is needed,
# words that belong to another license).
NC, ND, SA = ("noncommercial", "commercial"), ("noderivatives", "noderivs", "derivatives", "derivs"), ("sharealike", "alike")
DECIDING = {
    **{label: ([part for name, part in (("nc", NC), ("nd", ND), ("sa", SA)) if name in label.split("-")],
               [word for name, part in (("nc", NC), ("nd", ND), ("sa", SA)) if name not in label.split("-") for word in part])
       for label in ("cc-by", "cc-by-sa", "cc-by-nc", "cc-by-nd", "cc-by-nc-sa", "cc-by-nc-nd")},
    "gpl": ([], ["lesser", "library", "affero"]),
    "gpl-2": ([("2",)], ["lesser", "library", "affero"]),
    "gpl-3": ([("3",)], ["lesser", "library", "affero"]),
    "lgpl": ([("lesser", "library")], []),
    "agpl": ([("affero",)], []),
    "apache-2": ([("2",)], []),
    "mpl-2": ([("2",)], []),
}

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"


def _words(text: Column) -> Column:
    return split_words(ascii_lower(text), SEPARATORS)


def _grams(df: DataFrame) -> DataFrame:
    """Add ``grams``, the k-gram hashes of a text's words."""
    return with_windows(df.withColumn("words", _words(F.col("text"))), "words", GRAM, "grams")


def template_positions(spark: SparkSession) -> DataFrame:
    """Each k-gram of each template with its position: (template, label, phrase, size, at, gram)."""
    rows = [(i, label, i < len(PHRASES), text) for i, (label, text) in enumerate(PHRASES + NOTICES)]
    templates = _grams(spark.createDataFrame(rows, "template int, label string, phrase boolean, text string"))
    return templates.select("template", "label", "phrase", F.size("grams").alias("size"), F.posexplode_outer("grams").alias("at", "gram"))


def find_licenses(docs: DataFrame) -> DataFrame:
    """Places of licenses: (key, label, phrase, first_word, last_word, score).

    ``key`` identifies the document by id and text, so repeated rows share their
    places.  ``phrase`` tells exact phrases from notices; words count from 0 and
    ``score`` is the share of the template's k-grams that was found.  NULL, empty
    and very short texts have no places.
    """
    grams = _grams(docs.select(row_key(F.col("doc_id"), F.col("text")).alias("key"), "text"))
    hits = grams.select("key", F.posexplode_outer("grams").alias("place", "gram")).join(
        F.broadcast(template_positions(docs.sparkSession)), "gram"
    )
    # Phrases and notices both read the diagonals; unless stored, every text would be split and hashed for each.
    diagonals = stored(
        hits.withColumn("diagonal", F.col("place") - F.col("at"))
        .groupBy("key", "template", "label", "phrase", "size", "diagonal")
        .agg(F.collect_set("at").alias("voters")),
        "license-diagonals",
    )
    whole = F.size("voters") == F.col("size")
    phrases = diagonals.where("phrase").where(whole).select(
        "key", "label", "phrase", F.col("diagonal").alias("first_word"),
        (F.col("diagonal") + F.col("size") + GRAM - 2).alias("last_word"), F.lit(1.0).alias("score"),
    )

    order = Window.partitionBy("key", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(order) > MAX_DIAGONAL_GAP
    merged = (
        diagonals.where("not phrase")
        .withColumn("starts", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("run", F.sum("starts").over(order))
        .groupBy("key", "template", "label", "phrase", "size", "run")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("voters")))).alias("votes"),
            F.min(F.col("diagonal") + F.array_min("voters")).alias("first_word"),
            F.max(F.col("diagonal") + F.array_max("voters") + GRAM - 1).alias("last_word"),
            F.max(F.array_max("voters")).alias("last_gram"),
        )
        .withColumn("score", F.col("votes") / F.col("size"))
    )
    span = F.col("last_word") - F.col("first_word") + 1
    verified = (F.col("score") >= MIN_COVERAGE) & (F.col("votes") + GRAM - 1 >= span * MIN_DENSITY)
    notices = stored(merged.where(verified), "license-notices")
    return phrases.unionByName(_decided(notices, docs).select(*phrases.columns))


def _decided(notices: DataFrame, docs: DataFrame) -> DataFrame:
    """The notices whose span has the deciding words of their label.

    A span whose last words were not matched is read on by as many words, and a
    few more.  Of several version numbers the first one counts.
    """
    keyed = docs.select(row_key(F.col("doc_id"), F.col("text")).alias("key"), "text")
    texts = keyed.join(notices.select("key").distinct(), "key").dropDuplicates(["key"])
    words = texts.select("key", _words(F.col("text")).alias("words"))
    missing = F.col("size") - 1 - F.col("last_gram")
    after = F.when(missing > 0, missing + MAX_DIAGONAL_GAP).otherwise(0)
    length = F.col("last_word") - F.col("first_word") + 1 + after
    spans = notices.join(words, "key").withColumn("span", F.slice("words", F.col("first_word") + 1, length.cast("int")))
    has = lambda group: F.arrays_overlap("span", F.array(*map(F.lit, group)))
    version = F.get(F.filter("span", lambda word: word.rlike(r"^v?[1-3]$")), F.lit(0))
    decided = F.lit(True)
    for label, (needed, others) in DECIDING.items():
        fits = F.lit(True)
        for group in needed:
            fits &= F.coalesce(F.ltrim(version, F.lit("v")) == group[0], F.lit(False)) if group[0].isdigit() else has(group)
        if others:
            fits &= ~has(others)
        decided &= (F.col("label") != label) | fits
    return spans.where(decided)


def _joined(labels: Column) -> Column:
    return F.coalesce(F.array_join(F.array_sort(labels), ","), F.lit(""))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License labels of every document, with the number and extent of exact phrases."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    exact = F.col("phrase")
    found = stored(
        find_licenses(docs)
        .groupBy("key")
        .agg(
            F.count(F.when(exact, 1)).alias("n_base"),
            F.min(F.when(exact, F.col("first_word"))).cast("long").alias("first_word"),
            F.max(F.when(exact, F.col("first_word"))).cast("long").alias("last_word"),
            F.collect_set(F.when(exact, F.col("label"))).alias("base_labels"),
            F.collect_set("label").alias("labels"),
            F.max("score").alias("score"),
        ),
        "license-places",
    )
    return (
        docs.select(
            "doc_id",
            row_key(F.col("doc_id"), F.col("text")).alias("key"),
            F.size(_words(F.col("text"))).cast("long").alias("n_words"),
        )
        .join(found, "key", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
            "first_word",
            "last_word",
            _joined(F.col("base_labels")).alias("base_labels"),
            _joined(F.col("labels")).alias("labels"),
            F.coalesce("score", F.lit(0.0)).alias("score"),
        )
    )
