"""Packing of tokenised documents into fixed-length training sequences.

Documents are cut into pieces of at most one sequence.  The histogram of piece
lengths goes through a cutting-stock program, whose patterns say which lengths
share a sequence, and pieces ranked within their length class are dealt to the
patterns.  Only the histogram, which has a fixed size, reaches the driver.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from struct import pack as pack_ids

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spokeflow.llm.common import numbered, read_table, stored
from spokeflow.llm.cutting_stock import cut_patterns
from spokeflow.session import session_settings

CAPACITY = 4096
# Length classes are this many tokens wide, which bounds the linear program.
CLASS_WIDTH = 16
END_OF_DOCUMENT = 2
TOKENIZER_FILE = "word_bpe_49k.json"
# Words a worker remembers, at about 200 bytes each.
CACHED_WORDS = 500_000
CACHED_PARTS = 50_000
# Documents handed to a worker at once.
BATCH_DOCUMENTS = 1000

WORD = re.compile(r"[^ \t\n\r\x0b\x0c]+")
# Composed Latin letters, digits and punctuation, whose lower case needs no context.
LATIN = re.compile(r"[\x21-\x7e\xa1-\xac\xae-\xff]+")
# The pieces of a lower-cased Latin word that the vocabulary's merges stay within:
# endings, letters, single digits and runs of other characters.
PART = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-ÿ]+|[0-9²³¹¼-¾]|[^a-zªµºß-öø-ÿ0-9²³¹¼-¾]+")
PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def _byte_letters() -> dict[int, str]:
    """The visible characters that byte-level vocabularies write for each Latin character's bytes."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    letters = {byte: chr(byte) for byte in visible} | {byte: chr(256 + i) for i, byte in enumerate(hidden)}
    return {code: "".join([letters[byte] for byte in chr(code).encode()]) for code in range(256)}


def word_encoder(tokenizer: Tokenizer, cached_words: int = CACHED_WORDS) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their token ids as little-endian unsigned 32-bit integers.

    For vocabularies that lower-case, drop white space and never join words
    across it: words are encoded once and remembered.  Words in Latin letters go
    straight to the merge table, which is several times faster than the whole
    tokenizer; all others, and those that may hold a special token, go through it.
    """
    known: dict[str, bytes] = {}
    letters = _byte_letters()
    merge = tokenizer.model.tokenize

    @lru_cache(maxsize=CACHED_PARTS)
    def part_ids(part: str) -> bytes:
        ids = [token.id for token in merge(part if part.isascii() else part.translate(letters))]
        return pack_ids(f"<{len(ids)}I", *ids)

    def latin_ids(word: str) -> bytes:
        word = word.lower()
        return part_ids(word) if word.isalpha() else b"".join(map(part_ids, PART.findall(word)))

    def encode(texts: list[str]) -> list[bytes]:
        if len(known) > cached_words:
            known.clear()
        words = [WORD.findall(text) for text in texts]
        other = []
        for word in set().union(*words).difference(known):
            if (word.isascii() and word.isalpha()) or (LATIN.fullmatch(word) and "<|" not in word):
                known[word] = latin_ids(word)
            else:
                other.append(word)
        for word, encoding in zip(other, tokenizer.encode_batch(other, add_special_tokens=False)):
            known[word] = pack_ids(f"<{len(encoding.ids)}I", *encoding.ids)
        return [b"".join(map(known.__getitem__, text)) for text in words]

    return encode


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, keep_ids: bool = False, cached_words: int = CACHED_WORDS
) -> DataFrame:
    """Pieces of every document's ids, each followed by the end id, with a checksum of their ids."""
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = file.read()
    end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = word_encoder(Tokenizer.from_str(vocabulary), cached_words)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                rows = []
                for doc_id, ids in zip(part["doc_id"], encode([text or "" for text in part["text"]])):
                    ids += end
                    for start in range(0, len(ids), 4 * capacity):
                        piece = ids[start : start + 4 * capacity]
                        row = (doc_id, start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4)
                        rows.append((*row, np.frombuffer(piece, dtype="<u4").astype("int32")) if keep_ids else row)
                columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"][: 5 + keep_ids]
                yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, PIECE + (", ids array<int>" if keep_ids else ""))


def pack(
    docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, keep_ids: bool = False, cached_words: int = CACHED_WORDS
) -> DataFrame:
    """Place every piece in a sequence: token_pieces columns, sequence_id, offset.

    A NULL or empty text is one end id.  Repeated rows are packed each; an empty
    table gives an empty result.  ``offset`` runs without gaps from 0, and with
    ``keep_ids`` the token ids come along.  Fewer ``cached_words`` take less memory
    and more time.
    """
    cut = token_pieces(docs, tokenizer_file, capacity, keep_ids, cached_words)
    with session_settings(docs.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(BATCH_DOCUMENTS)}):
        pieces = stored(cut.withColumn("piece", F.monotonically_increasing_id()), "pieces")
    narrow = pieces.drop("ids").withColumn("size", F.ceil(F.col("length") / CLASS_WIDTH).cast("int"))
    histogram = {row.size: row.n for row in narrow.groupBy(F.col("size")).agg(F.count("*").alias("n")).collect()}
    sizes = np.array(sorted(histogram), dtype=np.int64)
    counts = np.array([histogram[size] for size in sizes.tolist()], dtype=np.int64)

    # Per size: rank from which a pattern takes pieces, pieces per sequence, first sequence.
    takes: dict[int, list[tuple[int, int, int]]] = {size: [] for size in sizes.tolist()}
    taken, first = np.zeros(len(sizes), dtype=np.int64), 0
    for pattern, times in cut_patterns(sizes, counts, capacity // CLASS_WIDTH):
        for item in np.flatnonzero(pattern).tolist():
            takes[int(sizes[item])].append((int(taken[item]), int(pattern[item]), first))
        taken += pattern * times
        first += times

    @F.pandas_udf("long")
    def sequence_of(size: pd.Series, rank: pd.Series) -> pd.Series:
        result = np.zeros(len(size), dtype=np.int64)
        for value, at in size.groupby(size).indices.items():
            start, share, base = np.array(takes[value], dtype=np.int64).T
            ranks = rank.to_numpy()[at]
            pick = np.searchsorted(start, ranks, side="right") - 1
            result[at] = base[pick] + (ranks - start[pick]) // share[pick]
        return pd.Series(result)

    ranked = numbered(narrow, "size", ["piece"], "rank")
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "piece").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranked.withColumn("sequence_id", sequence_of("size", "rank")).withColumn(
        "offset", F.coalesce(F.sum("length").over(before), F.lit(0))
    )
    if keep_ids:
        placed = placed.join(pieces.select("piece", "ids"), "piece")
    return placed.drop("piece", "size", "rank")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack(read_table(spark, sf_dir, "documents"), path)
