"""Distributed prefix scan of affine recurrences ``s_i = a_i s_(i-1) + b_i``.

Items are ordered by a global index within each key.  The up-sweep folds
groups of at most ``block`` consecutive items into one composed map per
group, level by level, until every key has at most ``block`` items; the
down-sweep folds each group again from its incoming state.  Every group
holds at most ``block`` items, so a key with a large share of the rows is
spread over many tasks, and each level is a small stored table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.session import stored


def _fold_maps(items: Column) -> Column:
    """Compose a sorted array of (a, b) maps into one (a, b)."""
    init = F.struct(F.lit(1.0).alias("a"), F.lit(0.0).alias("b"))
    return F.aggregate(F.array_sort(items), init,
                       lambda acc, x: F.struct((acc["a"] * x["_a"]).alias("a"), (x["_a"] * acc["b"] + x["_b"]).alias("b")))


def _fold_states(items: Column, start: Column, payload: Sequence[tuple[str, str]]) -> Column:
    """States before and after each item of a sorted array, from ``start``."""
    fields = ", ".join(["_i bigint", "s_in double", "s_out double"] + [f"{n} {t}" for n, t in payload])
    init = F.struct(start.cast("double").alias("s"), F.array().cast(f"array<struct<{fields}>>").alias("out"))

    def step(acc, x):
        s_out = x["_a"] * acc["s"] + x["_b"]
        rec = F.struct(x["_i"].cast("bigint").alias("_i"), acc["s"].alias("s_in"), s_out.alias("s_out"),
                       *[x[n].cast(t).alias(n) for n, t in payload])
        return F.struct(s_out.alias("s"), F.concat(acc["out"], F.array(rec)).alias("out"))

    return F.aggregate(F.array_sort(items), init, step)["out"]


def _same_key(left: DataFrame, right: DataFrame, key: str, rkey: str) -> Column:
    return left[key].eqNullSafe(right[rkey])


def affine_scan(items: DataFrame, key: str, index: str, a: str, b: str,
                payload: Sequence[tuple[str, str]] = (), block: int = 128) -> DataFrame:
    """State after every item of each key's recurrence, starting from 0.

    ``payload`` lists (column, type) pairs carried through to the output.
    Output: key, index, state, payload columns.
    """
    names = [n for n, _ in payload]
    level0 = items.select(F.col(key).alias("_k"), F.col(index).cast("bigint").alias("_i"),
                          F.col(a).cast("double").alias("_a"), F.col(b).cast("double").alias("_b"), *names)
    levels = [level0]
    cur = level0
    while True:
        widest = cur.groupBy("_k").count().agg(F.max("count")).first()[0] or 0
        if widest <= block:
            break
        grouped = cur.groupBy("_k", F.floor(F.col("_i") / block).alias("_j")).agg(
            _fold_maps(F.collect_list(F.struct("_i", "_a", "_b"))).alias("_m"))
        cur = stored(grouped.select("_k", F.col("_j").cast("bigint").alias("_i"),
                                    F.col("_m.a").alias("_a"), F.col("_m.b").alias("_b")), "affine_scan_level")
        levels.append(cur)
    top = levels[-1]
    incoming = top.groupBy("_k").agg(
        _fold_states(F.collect_list(F.struct("_i", "_a", "_b")), F.lit(0.0), ()).alias("_o")
    ).select("_k", F.explode("_o").alias("_r")).select("_k", "_r._i", F.col("_r.s_in").alias("_p"))
    for depth in range(len(levels) - 2, -1, -1):
        lv = levels[depth]
        last = depth == 0
        carried = payload if last else ()
        parents = stored(incoming, "affine_scan_incoming").select(
            F.col("_k").alias("_pk"), F.col("_i").alias("_pj"), "_p")
        lv = lv.withColumn("_j", F.floor(F.col("_i") / block).cast("bigint"))
        joined = lv.join(parents, _same_key(lv, parents, "_k", "_pk") & (lv["_j"] == parents["_pj"]), "left")
        folded = joined.groupBy("_k", "_j").agg(
            F.first(F.coalesce("_p", F.lit(0.0))).alias("_p"),
            F.collect_list(F.struct("_i", "_a", "_b", *[F.col(n) for n in (names if last else [])])).alias("_items"))
        rows = folded.select("_k", F.explode(_fold_states(F.col("_items"), F.col("_p"), carried)).alias("_r"))
        if last:
            return rows.select(F.col("_k").alias(key), F.col("_r._i").alias(index), F.col("_r.s_out").alias("state"),
                               *[F.col(f"_r.{n}").alias(n) for n in names])
        incoming = rows.select("_k", "_r._i", F.col("_r.s_in").alias("_p"))
    # A single level: every key already fits one group.
    rows = level0.groupBy("_k").agg(F.collect_list(F.struct("_i", "_a", "_b", *[F.col(n) for n in names])).alias("_items"))
    rows = rows.select("_k", F.explode(_fold_states(F.col("_items"), F.lit(0.0), payload)).alias("_r"))
    return rows.select(F.col("_k").alias(key), F.col("_r._i").alias(index), F.col("_r.s_out").alias("state"),
                       *[F.col(f"_r.{n}").alias(n) for n in names])
