"""What customers added and dropped from month to month, and how well recommendations foresee it."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.operators.ordering import global_position
from featurelab.plans.panel import TOP_K, fit_and_recommend, last_rows, owned_array, train_and_test_rows
from featurelab.session import scratch_path, stored
from featurelab.sources.tables import PANEL_ATTRIBUTES, PRODUCT_COLUMNS, read_table

log = logging.getLogger(__name__)


def _holdings() -> Column:
    """The product flags as the bits of one number (null counts as 0)."""
    bits = [F.when(F.col(c) == 1, F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(PRODUCT_COLUMNS)]
    return sum(bits[1:], bits[0])


def product_monthly_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per month and product: customers who hold it, newly added it and dropped it.

    Each customer's month is compared with their latest earlier month; copies
    of a row count once.  A customer has one small row per month after the
    first aggregate, so the window never gathers more than that.
    """
    months = (read_table(spark, root, "bank_panel").groupBy("ncodpers", "fecha_dato")
              .agg(F.max(_holdings()).alias("now")))
    before = F.lag("now").over(Window.partitionBy("ncodpers").orderBy("fecha_dato"))
    # A first month equals itself as predecessor: it adds and drops nothing.
    steps = months.select("fecha_dato", "now", F.coalesce(before, F.col("now")).alias("before"))
    sets = {"holders": F.col("now"),
            "added": F.col("now").bitwiseAND(F.bitwise_not("before")),
            "dropped": F.col("before").bitwiseAND(F.bitwise_not("now"))}
    steps = steps.select("fecha_dato", *[c.alias(name) for name, c in sets.items()])
    counts = steps.groupBy("fecha_dato").agg(*[
        F.count_if(F.col(name).bitwiseAND(F.lit(1 << i)) != 0).alias(f"{name}_{i}")
        for name in sets for i in range(len(PRODUCT_COLUMNS))])
    rows = F.array(*[F.struct(F.lit(p).alias("product"), *[F.col(f"{name}_{i}").alias(name) for name in sets])
                     for i, p in enumerate(PRODUCT_COLUMNS)])
    return counts.select("fecha_dato", F.inline(rows))


def average_precision(recommended: Column, added: Column, k: int = TOP_K) -> Column:
    """Mean precision at the positions of hits, over min(k, number of added items); null if nothing was added."""
    precision = F.transform(recommended, lambda name, i: F.when(
        F.array_contains(added, name),
        F.size(F.array_intersect(F.slice(recommended, F.lit(1), i + 1), added)) / (i + 1)).otherwise(F.lit(0.0)))
    total = F.aggregate(precision, F.lit(0.0), lambda a, x: a + x)
    return F.when(F.size(added) > 0, total / F.least(F.lit(k), F.size(added)))


def recommendation_backtest(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Recommend for the panel's last month from earlier months only, and compare with what customers added.

    The mean average precision is logged.
    """
    panel = read_table(spark, root, "bank_panel", with_order=True)
    last = F.lit(panel.agg(F.max("fecha_dato")).first()[0]).cast("date")
    earlier = global_position(panel.where(F.col("fecha_dato") < last), ["_file", "_row"], out="row_index")
    at_last = read_table(spark, root, "bank_panel").where(F.col("fecha_dato") == last).dropDuplicates(["ncodpers"])
    if earlier.isEmpty():
        return spark.createDataFrame([], "ncodpers bigint, added array<string>, recommended array<string>, "
                                         "average_precision double")
    train, test_rows, codes = train_and_test_rows(earlier, at_last.select(*[n for n, _ in PANEL_ATTRIBUTES]))
    held = last_rows(earlier).select("ncodpers", owned_array().alias("owned"))
    recs = fit_and_recommend(train, test_rows, codes, held, model_path or scratch_path(spark, "backtest_models"))
    recommended = F.filter(F.split("added_products", " "), lambda name: name != "")
    before = earlier.groupBy("ncodpers").agg(F.max_by(owned_array(), "fecha_dato").alias("before"))
    added = F.array_except("now", F.coalesce("before", F.array().cast("array<string>")))
    result = (at_last.select("ncodpers", owned_array().alias("now")).join(before, "ncodpers", "left")
              .join(recs, "ncodpers").select("ncodpers", added.alias("added"), recommended.alias("recommended")))
    result = stored(result.withColumn("average_precision", average_precision(F.col("recommended"), F.col("added"))),
                    "recommendation_backtest")
    log.info("mean average precision %s", result.agg(F.avg("average_precision")).first()[0])
    return result
