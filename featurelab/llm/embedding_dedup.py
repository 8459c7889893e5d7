"""Near-duplicate vectors by cosine, from products of int8 tiles.

Equal vectors are folded into one first.  The others are dealt out by hash
into blocks, and every pair of blocks meets in one task.  There the unit
vectors are rounded to multiples of 1/127, whose products are exact in single
precision.  Each vector's own rounding error bounds how far a product can be
from the cosine; only pairs that may reach the threshold are computed again
in double precision.  A task returns a count for each vector and enough links
to connect what it found, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm.components import connected_components, spanning_links
from featurelab.llm.tables import read_text_table
from featurelab.session import stored

BLOCK = 4096
STRIP = 512
STEPS = 127


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors, their int8 steps (held as float32) and the length of each rounding error."""
    # The largest component is scaled to 1 first, so that squares neither overflow nor vanish.
    unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    steps = np.rint(unit * STEPS)
    return unit, steps.astype(np.float32), np.linalg.norm(unit - steps / STEPS, axis=1)


def linked_pairs(left: tuple, right: tuple, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of two quantised blocks with a cosine of at least ``threshold``."""
    (a, qa, ea), (b, qb, eb) = left, right
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    # |u.v - p.q| <= |u-p| + |v-q| + 3 |u-p| |v-q| for unit u, v and their rounded p, q.
    least = ((threshold - 1e-9 - (ea + eb.max() + 3 * ea * eb.max())) * STEPS**2).astype(np.float32)
    for at in range(0, len(a), STRIP):
        i, j = np.nonzero(qa[at:at + STRIP] @ qb.T >= least[at:at + STRIP, None])
        i += at
        exact = np.concatenate([np.einsum("ij,ij->i", a[i[k:k + 65536]], b[j[k:k + 65536]]) for k in range(0, len(i), 65536)] or [np.zeros(0)])
        found.append((i[exact >= threshold], j[exact >= threshold]))
    return tuple(np.concatenate(x) for x in zip(*found))


def compare_blocks(tile: pa.Table, threshold: float) -> pa.Table:
    """Links and link counts of one tile: rows of its first block against those of its second, or one block with itself."""
    size = tile["dimension"][0].as_py()
    node, copies, second = tile["node"].to_numpy(), tile["copies"].to_numpy(), tile["second"].to_numpy()
    vectors = tile["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(-1, size)
    own = tile["i"][0].as_py() == tile["j"][0].as_py()
    rows = np.flatnonzero(~second)
    columns = rows if own else np.flatnonzero(second)
    count = np.zeros(len(node), np.int64)
    a = b = node[:0]
    if len(rows) and len(columns):
        left = quantise(vectors[rows])
        i, j = linked_pairs(left, left if own else quantise(vectors[columns]), threshold)
        i, j = rows[i], columns[j]
        if own:
            i, j = i[i != j], j[i != j]
        np.add.at(count, i, copies[j])
        if not own:
            np.add.at(count, j, copies[i])
        a, b = spanning_links(node[i], node[j])
    held = count > 0
    return pa.table({"a": np.r_[a, node[held]], "b": np.r_[b, node[held]], "links": np.r_[np.zeros(len(a), np.int64), count[held]]})


def near_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding``.

    Vectors that are null, empty or zero, or hold null or non-finite
    components, link with nothing, and neither do vectors of different
    lengths.  Rows that repeat a ``vec_id`` count as copies of each other.
    """
    value = F.col("embedding")
    fit = value.isNotNull() & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    key = [F.xxhash64("embedding").alias("high"), F.xxhash64(F.lit(1), "embedding").alias("low")]
    usable = vectors.where(F.coalesce(fit, F.lit(False)))
    groups = stored(usable.groupBy(*key).agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")), "vector_groups")
    blocks = max(1, -(-groups.count() // BLOCK))
    one = groups.select("node", "copies", "embedding", F.size("embedding").alias("dimension"), F.pmod(F.xxhash64("node"), F.lit(blocks)).cast("int").alias("block"))
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    tiles = one.select("*", other).select(
        "node", "copies", "embedding", "dimension", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), (F.col("block") > F.col("other")).alias("second"))
    found = stored(tiles.groupBy("dimension", "i", "j").applyInArrow(lambda tile: compare_blocks(tile, threshold), "a bigint, b bigint, links bigint"), "vector_links")
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    labels = connected_components(found.select("a", "b"), "vector_components").withColumnRenamed("node", "of")
    classes = groups.select("node", "copies", F.col("high").alias("_high"), F.col("low").alias("_low")).join(counts, "node", "left").join(
        labels, F.col("node") == F.col("of"), "left")
    keyed = vectors.select("vec_id", *[F.when(F.coalesce(fit, F.lit(False)), k).alias(n) for k, n in zip(key, ("high", "low"))])
    joined = keyed.join(classes, (F.col("high") == F.col("_high")) & (F.col("low") == F.col("_low")), "left")
    component = F.coalesce("component", "node", "vec_id")
    return joined.select("vec_id", F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).cast("bigint").alias("n_links"),
                         component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and classes of all vectors of the embeddings table."""
    return near_vectors(read_text_table(spark, root, "embeddings", ["vec_id", "embedding"]))
