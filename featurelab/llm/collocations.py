"""Phrases whose words keep together more than their parts' counts suggest, for each language.

Phrases are counted level by level, from single words to the longest phrases.
A phrase can only be frequent if both phrases of one word less inside it are,
so each level first passes a fixed-size bitmap that holds the hashes of all
frequent phrases of the level before.  A wrong hit in the bitmap costs a row
and never changes a count; no frequent phrase is ever missed.

The frequent phrases then stand in two sorted streams.  In the order of their
first parts they are merge-joined with the counts to find the left counts, in
the order of their last parts to find the right counts and, one word shorter,
the counts of their extensions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.llm.tables import read_text_table
from featurelab.llm.word_tokens import joined_bytes, passages, string_array
from featurelab.llm.words import mix
from featurelab.session import stored

LONGEST, LEAST, BEST = 4, 30, 2000
SCALE, COVERED = 2_000_000, 80
BITMAP_BITS = 27
SALTS = 64
PASSAGE = 1 << 22
SEPARATOR = re.compile(r"[.,;:!?\n\x0b\x0c\r]")
# 0: part of a word, 1: between words, 2: between pieces of text that no phrase crosses.
KIND = np.zeros(256, np.uint8)
KIND[[9, 32]] = 1
KIND[[ord(c) for c in ".,;:!?\n\x0b\x0c\r"]] = 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def split_words(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts with A-Z lower-cased, and the number of the piece that each lies in."""
    data, _ = joined_bytes(texts)
    kind = KIND[data]
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = kind == 0
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[0::2], edges[1::2]
    words = string_array(LOWER[data[kind == 0]], np.concatenate([[0], np.cumsum(ends - starts)]))
    return words, np.cumsum(kind == 2, dtype=np.int32)[starts]


def _word_hashes(words: pa.Array) -> np.ndarray:
    from xxhash import xxh64_intdigest

    return np.fromiter(map(xxh64_intdigest, words.to_pylist()), np.uint64, len(words))


def _phrase_places(hashes: list[np.ndarray], lang: str) -> np.ndarray:
    """Place in the bitmap of phrases given by the hashes of their first, second, ... words."""
    total = _word_hashes(pa.array([lang]))
    for h in hashes:
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + h)
    return (total >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)


def _holds(bitmap: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bitmap[places >> 6] >> (places & 63).astype(np.uint64)) & np.uint64(1) > 0


COUNT_TYPE = "lang string, phrase string, n bigint"


def _count_phrases(size: int, shared=None):
    """A function that counts the phrases of ``size`` words whose shorter phrases are in the shared bitmap.

    For single words it also gives the number of all words of the language, as
    the count of the empty phrase.
    """

    def rows(lang: str, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(counts), pa.string()), phrases.cast(pa.string()), pa.array(counts, pa.int64())],
                                          names=["lang", "phrase", "n"])

    def count(lang: str, words: pa.Array, piece: np.ndarray) -> pa.RecordBatch:
        coded = words.dictionary_encode()
        code, names = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary
        if size == 1:
            return rows(lang, pa.concat_arrays([names, pa.array([""], names.type)]), np.append(np.bincount(code, minlength=len(names)), len(code)))
        at = np.flatnonzero(piece[size - 1:] == piece[:len(piece) - size + 1])
        hashes = _word_hashes(names)[code]
        for shift in (0, 1):
            at = at[_holds(shared.value, _phrase_places([hashes[at + shift + i] for i in range(size - 1)], lang))]
        group, first = code[at], at
        for i in range(1, size):
            _, first, group, counts = np.unique(group * len(names) + code[at + i], return_index=True, return_inverse=True, return_counts=True)
        spelt = [names.take(pa.array(code[at[first] + i])) for i in range(size)]
        return rows(lang, pc.binary_join_element_wise(*spelt, pa.scalar(" ", names.type)), counts if len(at) else np.zeros(0, np.int64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0)
            for lang in langs.unique().to_pylist():
                for _, held in passages(batch.column(1).filter(pc.equal(langs, lang)), SEPARATOR, "\n", PASSAGE):
                    words, piece = split_words(held)
                    if len(words) >= size:
                        yield count(lang, words, piece)

    return run


def _bitmap(frequent: DataFrame, size: int):
    """A broadcast bitmap with one bit set for each frequent phrase; its size doesn't depend on their number."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column(0).unique().to_pylist():
                phrases = pc.split_pattern(batch.column(1).filter(pc.equal(batch.column(0), lang)), " ")
                hashes = _word_hashes(phrases.flatten()).reshape(-1, size)
                yield pa.RecordBatch.from_arrays([pa.array(_phrase_places(list(hashes.T), lang))], names=["place"])

    spark = frequent.sparkSession
    bit = F.expr("shiftleft(1L, CAST(place % 64 AS INT))")
    cells = frequent.where("phrase <> ''").select("lang", "phrase").mapInArrow(places, "place bigint").groupBy(
        F.expr("place DIV 64").alias("cell")).agg(F.bit_or(bit).alias("bits")).toPandas()
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.uint64)
    bitmap[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64).view(np.uint64)
    return spark.sparkContext.broadcast(bitmap)


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> list[DataFrame]:
    """For each number of words from 1 to ``longest``: ``lang, phrase, n`` of all phrases found at least ``least`` times.

    The table of single words also holds the empty phrase, whose count is that
    of all words of the language.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    levels: list[DataFrame] = []
    for size in range(1, longest + 1):
        shared = _bitmap(levels[-1], size - 1) if levels else None
        counts = texts.mapInArrow(_count_phrases(size, shared), COUNT_TYPE).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
        levels.append(stored(counts.where((F.col("n") >= least) | (F.col("phrase") == "")), "phrase_counts"))
    return levels


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of two to ``longest`` words of each language, by how firmly their parts hold together.

    Cutting a phrase in two gives the counts ``l`` and ``r`` of its parts; its
    score is that of its weakest cut, ``SCALE * a / (l + r)`` rounded down.
    Phrases that mostly occur inside one longer frequent phrase are left out.
    A null text counts as empty, a null language as ``und``; repeated rows
    count each.  Columns other than ``lang`` and ``text`` are not read.
    """
    levels = frequent_phrases(docs, longest, least)
    counts = levels[0]
    for level in levels[1:]:
        counts = counts.unionByName(level)
    phrases = counts.where("instr(phrase, ' ') > 0").withColumnRenamed("n", "a")
    words = F.size(F.split("phrase", " "))
    cut = F.explode(F.sequence(F.lit(1), words - 1))
    cuts = phrases.select("lang", "phrase", "a", cut.alias("k")).withColumns({
        "first": F.expr("substring_index(phrase, ' ', k)"), "rest": F.expr("substring(phrase, length(substring_index(phrase, ' ', k)) + 2)")})
    left, right = (counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(n)).hint("merge") for part, n in (("first", "l"), ("rest", "r")))
    scored = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).withColumn(
        "score", F.expr(f"CAST(({SCALE} * CAST(a AS DECIMAL(20, 0))) DIV (l + r) AS BIGINT)"))
    weakest = scored.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # A phrase inside a longer one is also inside one that has a single word more and is at least as frequent.
    shorter = F.explode(F.array(F.expr("substring_index(phrase, ' ', size(split(phrase, ' ')) - 1)"), F.expr("substring(phrase, instr(phrase, ' ') + 1)")))
    longer = phrases.where(words > 2).select("lang", shorter.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = weakest.join(longer.hint("merge"), ["lang", "phrase"], "left").where(
        F.expr(f"longer IS NULL OR 100 * CAST(longer AS DECIMAL(20, 0)) < {COVERED} * CAST(a AS DECIMAL(20, 0))"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    flat = own.select("lang", "phrase", "a", "cut.*").withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)))
    leading = flat.withColumn("place", F.row_number().over(Window.partitionBy("lang", "salt").orderBy(*order))).where(F.col("place") <= best)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")).where(F.col("rank") <= best)
    totals = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The leading phrases of each language over all documents."""
    return collocations(read_text_table(spark, root, "documents", ["lang", "text"]))
