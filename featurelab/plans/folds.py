"""Saved fold probabilities of photo classifiers: checks, blends and scores.

``fold_scores`` holds, per training run, ten class probabilities for each
image: one out-of-fold row per training image and one row per fold for each
test image.  Identical rows are copies and count once.  The true class of a
training image is the ``cK`` folder of its file in the photo listing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.sources.tables import read_table

CLASSES = [f"c{i}" for i in range(10)]
KEY = ["run_name", "fold", "img"]
EPS = 1e-15
TRAIN_CLASS = r"/train/c([0-9])/"


def photo_names(spark: SparkSession, root: str) -> DataFrame:
    """Distinct file names of the photo listing, with the folder class of training files."""
    photos = read_table(spark, root, "photos").select("path")
    cls = F.regexp_extract("path", TRAIN_CLASS, 1)
    return photos.select(F.substring_index("path", "/", -1).alias("img"),
                         F.when(cls != "", cls.cast("int")).alias("true_class")).distinct()


def distinct_scores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fold_scores").distinct()


def fold_score_checks(spark: SparkSession, root: str) -> DataFrame:
    """Rows that cannot be used, each with the first failing check.

    Checks in order: a null probability, a value outside [0, 1], a row sum
    outside [0.999, 1.001], an image absent from the photo listing, and a
    repeat of an identical earlier row (of k copies, k - 1 fail).  A copy is
    found by joining every row to its group's first stored occurrence, so a
    large group of copies is never gathered in one task.
    """
    scores = read_table(spark, root, "fold_scores", with_order=True)
    names = photo_names(spark, root).select("img").distinct().withColumn("_known", F.lit(True))
    cols = KEY + CLASSES
    probs = [F.col(c) for c in CLASSES]
    any_null = F.exists(F.array(*probs), lambda x: x.isNull())
    out_of_range = F.exists(F.array(*probs), lambda x: (x < 0) | (x > 1))
    total = F.aggregate(F.array(*probs), F.lit(0.0), lambda a, x: a + x)
    firsts = (scores.groupBy(*cols).agg(F.min(F.struct("_file", "_row")).alias("_first"))
              .select(*[F.col(c).alias(f"_g_{c}") for c in cols], "_first"))
    cond = [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in cols]
    joined = scores.join(firsts, cond).select(*cols, "_file", "_row", "_first")
    joined = joined.join(names, "img", "left")
    reason = (F.when(any_null, "null_probability").when(out_of_range, "negative")
              .when((total < 0.999) | (total > 1.001), "sum_off")
              .when(F.col("_known").isNull(), "unknown_img")
              .when(F.struct("_file", "_row") != F.col("_first"), "repeated"))
    return joined.select(*KEY, reason.alias("reason")).where(F.col("reason").isNotNull())


def fold_blend_mean(spark: SparkSession, root: str) -> DataFrame:
    """Element-wise mean of the fold probabilities per (run, image)."""
    return (distinct_scores(spark, root).groupBy("run_name", "img")
            .agg(F.count_distinct("fold").alias("n_folds"), *[F.avg(c).alias(c) for c in CLASSES]))


def geometric_mean(c: Column) -> Column:
    """Aggregate: geometric mean of non-null values; 0 if any is 0, null if none."""
    return (F.when(F.count(c) == 0, F.lit(None).cast("double"))
            .when(F.max((c == 0).cast("int")) == 1, F.lit(0.0))
            .otherwise(F.exp(F.avg(F.when(c > 0, F.ln(c))))))


def fold_blend_geometric(spark: SparkSession, root: str) -> DataFrame:
    """Element-wise geometric mean of the fold probabilities per (run, image), not renormalised."""
    return (distinct_scores(spark, root).groupBy("run_name", "img")
            .agg(F.count_distinct("fold").alias("n_folds"), *[geometric_mean(F.col(c)).alias(c) for c in CLASSES]))


def _scored_train_rows(spark: SparkSession, root: str) -> DataFrame:
    names = photo_names(spark, root).where(F.col("true_class").isNotNull())
    return distinct_scores(spark, root).join(names, "img")


def fold_log_loss(spark: SparkSession, root: str) -> DataFrame:
    """Mean of -ln(max(p_true, 1e-15)) per (run, fold) over training images."""
    rows = _scored_train_rows(spark, root)
    p_true = F.element_at(F.array(*[F.col(c) for c in CLASSES]), F.col("true_class") + 1)
    return (rows.where(p_true.isNotNull()).groupBy("run_name", "fold")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.avg(-F.ln(F.greatest(p_true, F.lit(EPS)))).alias("log_loss")))


def argmax_class(probs: Column) -> Column:
    """0-based index of the first maximum of an array."""
    return (F.array_position(probs, F.array_max(probs)) - 1).cast("int")


def fold_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Share of training images whose most probable class is their folder class, per (run, fold)."""
    rows = _scored_train_rows(spark, root)
    probs = F.array(*[F.col(c) for c in CLASSES])
    complete = ~F.exists(probs, lambda x: x.isNull())
    return (rows.where(complete).groupBy("run_name", "fold")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.avg((argmax_class(probs) == F.col("true_class")).cast("double")).alias("accuracy")))
