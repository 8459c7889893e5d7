"""Removal of lines that many documents share, with DataFrame functions only.

Lines are compared by a 128-bit hash of their key: the line without white
space at its ends, A-Z lower-cased.  Hashes are dealt out by range and sorted
by document and position inside each range, so the last document that holds a
line comes first and the rest of the run can go.  A very common line is split
over ``SALTS`` runs; each run passes on only its first rows, which meet in a
second, small round.  What comes back is a bitmap of the lines to keep, not
text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.llm.tables import WHITE_SPACE, ascii_lower, read_text_table

SALTS = 64
KEY = ["high", "low"]


def lines_of(text: Column) -> Column:
    """A text's lines; null and empty texts are one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``doc_id, positions`` of the lines to drop: keys of ``min_chars`` or more in ``min_docs`` or more documents.

    All of such a key's lines go, except in the largest ``doc_id`` that holds
    it.  Rows with a null ``doc_id`` are left alone; rows that repeat a
    ``doc_id`` count as one document.
    """
    key = ascii_lower(F.btrim(F.col("line"), F.lit(WHITE_SPACE)))
    lines = (
        docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.posexplode(lines_of(F.col("text"))).alias("position", "line"))
        .where(F.length("line") >= min_chars).select("doc_id", "position", key.alias("key")).where(F.length("key") >= min_chars)
        .select("doc_id", "position", F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low"))
    )
    # One row for each key and document; its positions stay together.
    held = lines.groupBy("doc_id", *KEY).agg(F.collect_list("position").alias("positions")).withColumn(
        "salt", F.pmod(F.hash("doc_id"), F.lit(SALTS)))
    run = Window.partitionBy("high", "salt", "low")
    first = held.repartitionByRange("high", "salt").select(
        "*", F.row_number().over(run.orderBy(F.desc("doc_id"))).alias("turn"), F.count("*").over(run).alias("docs"))
    # A third or later row of a run is certain to go; the first rows of all runs of a key decide the others.
    certain = first.where((F.col("turn") > 1) & (F.col("docs") >= min_docs)).select("doc_id", "positions")
    heads = first.where((F.col("turn") == 1) | (F.col("docs") < min_docs))
    meet = Window.partitionBy(*KEY)
    total = F.sum(F.when(F.col("turn") == 1, F.col("docs"))).over(meet)
    open_rows = heads.select("*", total.alias("total"), F.max("doc_id").over(meet).alias("last"))
    return certain.union(open_rows.where((F.col("total") >= min_docs) & (F.col("doc_id") < F.col("last"))).select("doc_id", "positions"))


def drop_bitmaps(repeated: DataFrame) -> DataFrame:
    """``doc_id, dropped``: one 64-bit word for each 64 lines up to the last dropped one, bits set where a line goes.

    Documents that keep every line have no row.
    """
    position = F.explode("positions").alias("position")
    words = repeated.select("doc_id", position).groupBy("doc_id", F.shiftright("position", 6).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("position") % 64)).alias("bits"))
    sparse = words.groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("bits"))
    last = F.array_max(F.map_keys("bits"))
    return sparse.select("doc_id", F.transform(F.sequence(F.lit(0), last), lambda w: F.coalesce(F.element_at("bits", w), F.lit(0))).alias("dropped"))


def is_dropped(dropped: Column, position: Column) -> Column:
    word = F.coalesce(F.get(dropped, F.shiftright(position, 6)), F.lit(0))
    return F.call_function("getbit", word, position % 64) == 1


def without_lines(text: Column, dropped: Column) -> Column:
    """The text's lines that the bitmap keeps, joined again; texts without a bitmap are unchanged."""
    kept = F.filter(lines_of(text), lambda line, i: ~is_dropped(dropped, i))
    return F.when(dropped.isNull(), text).otherwise(F.array_join(kept, "\n"))


def dedup_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, least_left: float = 0.0) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``, and the bitmap ``dropped`` in place of any column so named.

    A document of which less than the share ``least_left`` would stay keeps
    all its lines: it is a copy, to be judged as a whole, and no document with
    some lines of others.
    """
    bitmaps = drop_bitmaps(repeated_lines(docs.select("doc_id", "text"), min_chars, min_docs)).withColumnRenamed("doc_id", "_doc")
    joined = docs.drop("dropped").join(bitmaps, F.col("doc_id") == F.col("_doc"), "left").drop("_doc")
    if least_left > 0:
        left = F.length(without_lines(F.col("text"), F.col("dropped")))
        joined = joined.withColumn("dropped", F.when(left >= least_left * F.length("text"), F.col("dropped")))
    return joined.withColumn("text", without_lines(F.col("text"), F.col("dropped")))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of lines, how many go, and a digest of what stays."""
    docs = read_text_table(spark, root, "documents", ["doc_id", "text"])
    kept = dedup_lines(docs.withColumn("n_lines", F.size(lines_of(F.col("text"))).cast("bigint")))
    bits = F.aggregate(F.coalesce("dropped", F.array().cast("array<bigint>")), F.lit(0).cast("bigint"), lambda n, w: n + F.bit_count(w))
    return kept.select("doc_id", "n_lines", bits.alias("n_dropped"), F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
