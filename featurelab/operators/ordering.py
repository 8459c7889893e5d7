"""Row order, positions and first/last rows without a global single task.

* ``stored_index``: 0-based position of each row in the table's stored order
  (file by file, rows in file order).  Only a per-file row count is
  aggregated; no row is shuffled.
* ``global_position``: 0-based rank by arbitrary sort columns, using a range
  shuffle, a per-partition sort and a small table of partition offsets.
* ``hash_position``: 0-based rank by a seeded hash, using hash buckets
  (uniform by construction) and a small table of bucket offsets.
* ``first_by_order`` / ``last_by_order``: one whole row per key chosen by an
  order column, as a partial (map-side combined) aggregate, so a hot key
  never gathers its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelab.functions.hashing import hash_bucket, seeded_hash

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def stored_index(df: DataFrame, file_col: str = "_file", row_col: str = "_row", out: str = "row_index") -> DataFrame:
    """Add the stored-order position of every row.

    ``df`` must carry the source file and in-file row position (see
    ``read_table(with_order=True)``).  Files are ordered by path.
    """
    per_file = df.groupBy(file_col).agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_file.select(
        file_col,
        (F.sum("_n").over(Window.orderBy(file_col).rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).select(file_col, F.coalesce("_off", F.lit(0)).cast("bigint").alias("_off"))
    # One row per input file: its size is bounded by the number of files.
    return (df.join(F.broadcast(offsets), file_col, "left")
              .withColumn(out, (F.col("_off") + F.col(row_col)).cast("bigint"))
              .drop("_off"))


def global_position(df: DataFrame, order: Sequence[Column | str], out: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Add the 0-based global rank of each row under ``order``.

    ``order`` must be unique per row for the result to be deterministic.
    Rows are range-partitioned on ``order`` and sorted inside each partition;
    the rank is the partition's offset plus the row's index in it.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = (df.repartitionByRange(n_parts, *cols)
                .sortWithinPartitions(*cols)
                .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    # Reused by the offset count and the final join; spills to disk when large
    # and is recomputed from lineage if an executor is lost.
    ranged = ranged.persist(StorageLevel.MEMORY_AND_DISK)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"))
    # One row per range partition: bounded by ``n_parts``.
    return (ranged.join(F.broadcast(offsets), "_pid")
                  .withColumn(out, (F.col("_off") + F.col("_local")).cast("bigint"))
                  .drop("_mid", "_pid", "_local", "_off"))


def hash_position(df: DataFrame, key: Sequence[str], seed: str | int, out: str = "position",
                  groups: Sequence[str] = (), bits: int = 16, seed_col: Column | None = None) -> DataFrame:
    """Add a reproducible random permutation position 0..n-1 (per group).

    The position is the rank of ``(seeded_hash(seed, key), key)``.  Rows are
    bucketed by the top ``bits`` of the hash, so buckets are uniform even when
    a group is large, and ranked inside their bucket; bucket offsets come
    from a table of at most ``groups x 2**bits`` counts.
    """
    groups = list(groups)
    h = seeded_hash(seed_col if seed_col is not None else seed, *key)
    with_h = df.withColumn("_h", h).withColumn("_b", hash_bucket(F.col("_h"), bits))
    counts = with_h.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "_b", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    inner = Window.partitionBy(*groups, "_b").orderBy("_h", *key)
    ranked = with_h.withColumn("_rn", F.row_number().over(inner))
    return (ranked.join(offsets, [*groups, "_b"])
                  .withColumn(out, (F.col("_off") + F.col("_rn") - 1).cast("bigint"))
                  .drop("_h", "_b", "_rn", "_off"))


def smallest_by_hash(df: DataFrame, key: Sequence[str], seed: str | int, n: int, bits: int = 16) -> DataFrame:
    """Exactly ``min(n, rows)`` rows with the smallest ``(seeded_hash, key)``.

    A uniform sample without replacement.  Bucket counts (at most ``2**bits``
    numbers) locate the boundary bucket; rows below it are kept outright and
    only the boundary bucket is ranked.
    """
    with_h = df.withColumn("_h", seeded_hash(seed, *key)).withColumn("_b", hash_bucket(F.col("_h"), bits))
    counts = with_h.groupBy("_b").agg(F.count(F.lit(1)).alias("_n")).orderBy("_b").collect()
    taken, boundary, need = 0, None, 0
    for row in counts:
        if taken + row["_n"] >= n:
            boundary, need = row["_b"], n - taken
            break
        taken += row["_n"]
    if boundary is None:
        return with_h.drop("_h", "_b")
    below = with_h.where(F.col("_b") < boundary)
    edge = (with_h.where(F.col("_b") == boundary)
                  .withColumn("_rn", F.row_number().over(Window.partitionBy("_b").orderBy("_h", *key)))
                  .where(F.col("_rn") <= need).drop("_rn"))
    return below.unionByName(edge).drop("_h", "_b")


def contiguous_fold(position: Column, n: Column | int, k: int) -> Column:
    """Fold 1..k of a 0-based position: the first ``n mod k`` folds take one extra row."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    q = F.floor(n_col / k)
    r = n_col - q * k
    big = r * (q + 1)
    return F.when(position < big, F.floor(position / (q + 1)) + 1).otherwise(
        r + F.floor((position - big) / F.greatest(q, F.lit(1))) + 1).cast("int")


def first_by_order(df: DataFrame, key: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """The whole row with the smallest ``order`` for each ``key``."""
    return _pick(df, key, order, cols, F.min_by)


def last_by_order(df: DataFrame, key: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """The whole row with the largest ``order`` for each ``key``, nulls kept."""
    return _pick(df, key, order, cols, F.max_by)


def _pick(df, key, order, cols, how):
    payload = F.struct(*[F.col(c) for c in cols])
    ordering = F.struct(*[F.col(c) for c in order])
    picked = df.groupBy(*key).agg(how(payload, ordering).alias("_p"))
    return picked.select(*key, *[F.col("_p")[c].alias(c) for c in cols])
