"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected equally often in the mix: the
source's target size over its size.  Running totals of these expected copies
go up through the source's documents from the shortest to the longest, start
at one random offset and emit one copy at each whole number crossed.  As
neighbours have almost the same length, the taken size usually differs from its
target by less than the source's longest document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.llm.tables import WORD_PATTERN, read_text_table
from featurelab.session import stored

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3.0
SALTS = 64
MAX_SOURCES = 100_000


def share_targets(sizes: Sequence[tuple[str | None, int]], weights: Sequence[float] = WEIGHTS, limit: float = MAX_REPEATS) -> list[tuple]:
    """``(source, size, target)`` of each source; the targets add up to the total size.

    Sources take the weights in turn, by code point with null last.  No
    target passes ``limit`` times its source's size; what is above is shared
    among the others by weight.
    """
    ordered = sorted(sizes, key=lambda r: (r[0] is None, r[0] or ""))
    weight = {i: weights[i % len(weights)] for i in range(len(ordered))}
    left, open_, target = float(sum(n for _, n in ordered)), set(weight), dict.fromkeys(weight, 0.0)
    while open_:
        unit = left / sum(weight[i] for i in open_)
        full = {i for i in open_ if unit * weight[i] > limit * ordered[i][1]}
        for i in full or open_:
            target[i] = limit * ordered[i][1] if full else unit * weight[i]
            left -= target[i]
        open_ = open_ - full if full else set()
    return [(*ordered[i], target[i]) for i in range(len(ordered))]


def _ranked(docs: DataFrame, size: str, seed: int) -> DataFrame:
    """``docs`` with ``rank``, the row's place among its source's rows from the shortest to the longest.

    Ranks come from the row counts of small cells (length class and a hash of
    ``doc_id``) and the place inside a cell, so no task holds a whole source.
    """
    cell = ["source", "length_class", "salt"]
    placed = docs.withColumns({
        "length_class": F.floor(F.log2(F.col(size) + 1) * 32).cast("int"), "salt": F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(SALTS)).cast("int")})
    before = Window.partitionBy("source").orderBy("length_class", "salt")
    cells = placed.groupBy(*cell).count().select(
        *[F.col(c).alias(f"_{c}") for c in cell], (F.sum("count").over(before) - F.col("count")).alias("before"))
    inside = F.row_number().over(Window.partitionBy(*cell).orderBy(size, "doc_id"))
    return placed.withColumn("place", inside).join(cells, F.expr(" AND ".join(f"{c} <=> _{c}" for c in cell))).select(
        *docs.columns, (F.col("before") + F.col("place")).alias("rank"))


def _copies(rate: Column, offset: Column) -> Column:
    """Whole numbers that the running total crosses at this row."""
    return (F.floor(F.col("rank") * rate + offset) - F.floor((F.col("rank") - 1) * rate + offset)).cast("bigint")


def mix_counts(docs: DataFrame, sizes: DataFrame, size: str, weights: Sequence[float] = WEIGHTS, limit: float = MAX_REPEATS, seed: int = 11) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``, how often the mix takes each row.

    ``sizes`` holds ``source`` and ``size`` of the same rows, from which the
    targets come.  Only one row per source comes to the driver.  A
    source of empty documents gives none; an empty table gives an empty mix.
    """
    spark = docs.sparkSession
    totals = sizes.groupBy("source").agg(F.sum(size).alias("size")).limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    shares = [(source, n, target, target / n if n else 0.0) for source, n, target in share_targets([(r["source"], r["size"] or 0) for r in totals], weights, limit)]
    targets = spark.createDataFrame(shares, "source string, source_size bigint, target double, rate double")
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    shared = F.broadcast(targets.withColumnRenamed("source", "of"))
    return _ranked(docs, size, seed).join(shared, F.col("source").eqNullSafe(F.col("of"))).select(
        *docs.columns, "source_size", "target", _copies(F.col("rate"), offset).alias("copies"))


def word_count(text: str = "text"):
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of every document."""
    docs = read_text_table(spark, root, "documents", ["doc_id", "source", "text"])
    sizes = stored(docs.select("doc_id", "source", word_count().alias("size")), "mix_sizes")
    return mix_counts(sizes, sizes, "size").select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, with ``copy`` counting from 1."""
    rows = docs.drop("copy").select("doc_id", "source", word_count().alias("size"), F.struct(*[c for c in docs.columns if c != "copy"]).alias("row"))
    counted = mix_counts(rows, stored(rows.select("doc_id", "source", "size"), "mix_sizes"), "size").where("copies > 0")
    return counted.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).select("row.*", "copy")
