"""Ordinal encodings of categorical values, ranked by one distributed sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.operators.ordering import global_position


def unpivot_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Long form ``(column_name, value)`` of the given columns, values as text."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("_kv")).select("_kv.*")


def ordinal_codes(values: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column, the 0-based rank of each distinct non-null value in binary order.

    Values of all columns are unpivoted, deduplicated and ranked by one
    distributed global sort; each column's first position is subtracted.
    """
    distinct = unpivot_values(values, columns).where(F.col("value").isNotNull()).distinct()
    ranked = global_position(distinct, ["column_name", "value"], out="_pos")
    starts = ranked.groupBy("column_name").agg(F.min("_pos").alias("_start"))
    # One row per encoded column: bounded by len(columns).
    return ranked.join(F.broadcast(starts), "column_name").select(
        "column_name", "value", (F.col("_pos") - F.col("_start")).cast("int").alias("code"))


def exact_quantiles(long: DataFrame, group: str, value: str, levels: Sequence[float],
                    partitions: int | None = None) -> DataFrame:
    """Linearly interpolated exact quantiles of ``value`` per ``group``.

    With sorted values v0..v(n-1) and pos = q (n - 1), the quantile is
    v(floor(pos)) + frac (v(floor(pos)+1) - v(floor(pos))).  Values are first
    counted per distinct value (a partial aggregate), then only the distinct
    values are range-sorted; each one's rank interval [lo, hi) comes from a
    running count inside its range partition plus the partition's offset.
    No group's values are gathered in one task.
    """
    from pyspark import StorageLevel
    from pyspark.sql import Window

    spark = long.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    weights = long.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_w"))
    ranged = weights.repartitionByRange(n_parts, group, value).withColumn("_pid", F.spark_partition_id())
    inside = Window.partitionBy("_pid").orderBy(group, value).rowsBetween(Window.unboundedPreceding, 0)
    ranged = ranged.withColumn("_cum", F.sum("_w").over(inside)).persist(StorageLevel.MEMORY_AND_DISK)
    totals = ranged.groupBy("_pid").agg(F.sum("_w").alias("_t"))
    offsets = totals.select("_pid", F.coalesce(F.sum("_t").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    # One row per range partition: bounded by ``n_parts``.
    ranks = (ranged.join(F.broadcast(offsets), "_pid")
             .withColumn("_hi", F.col("_off") + F.col("_cum")).withColumn("_lo", F.col("_hi") - F.col("_w")))
    spans = ranks.groupBy(group).agg(F.min("_lo").alias("_start"), F.sum("_w").alias("_n"))
    local = ranks.join(spans, group).select(
        group, value, "_n", (F.col("_lo") - F.col("_start")).alias("_a"), (F.col("_hi") - F.col("_start")).alias("_b"))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_a") <= rank) & (rank < F.col("_b")), F.col(value)))

    aggs = []
    for i, q in enumerate(levels):
        lo = F.floor(F.lit(q) * (F.col("_n") - 1))
        aggs += [at(lo).alias(f"_lo{i}"), at(lo + 1).alias(f"_hi{i}"),
                 F.first(F.lit(q) * (F.col("_n") - 1) - lo).alias(f"_f{i}")]
    picked = local.groupBy(group).agg(*aggs)
    out = [F.col(group)]
    for i in range(len(levels)):
        lo_v, hi_v, frac = F.col(f"_lo{i}"), F.col(f"_hi{i}"), F.col(f"_f{i}")
        out.append(F.when(frac == 0, lo_v).otherwise(lo_v + frac * (hi_v - lo_v)).cast("double").alias(f"q{i}"))
    return picked.select(*out)
