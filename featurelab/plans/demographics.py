"""Demographic class probabilities of devices from their behaviour profile.

A softmax booster is fitted on the labelled devices of the model-input table:
up to 1,000 rounds of small steps, stopped when 30% of the devices, held out by
a seeded hash, gain nothing for 50 rounds.  Fitted models are tables and can be
stored (see ``featurelab.operators.boosting``).
"""

from __future__ import annotations

import logging
import math
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.operators.boosting import boosted_probabilities, fit_boosted_trees
from featurelab.operators.ordering import smallest_by_hash
from featurelab.plans.eventlog import AGE_GROUPS, training_table_build
from featurelab.session import scratch_path, stored
from featurelab.sources.io import single_file_export

log = logging.getLogger(__name__)

SEED = 42
VALID_SHARE = 0.3
GROUPS = sorted(AGE_GROUPS)


def feature_columns(table: DataFrame) -> list[str]:
    return [c for c in table.columns if c not in ("device_id", "split", "label", "label_index")]


def fit_demographic_model(spark: SparkSession, root: str, seed: int = SEED, **boosting) -> tuple[DataFrame, list[str], DataFrame]:
    """The model-input table with ``features`` and ``held_out``, the names of the features, and the fitted models."""
    table = training_table_build(spark, root)
    names = feature_columns(table)
    table = stored(table.select("device_id", "split", "label", "label_index", F.array(*[F.col(c).cast("double") for c in names]).alias("features")),
                   "demographic_training_table")
    labelled = table.where("split = 'train'")
    held_out = smallest_by_hash(labelled.select("device_id"), ["device_id"], seed, math.ceil(VALID_SHARE * labelled.count()))
    table = stored(table.join(held_out.withColumn("held_out", F.lit(True)), "device_id", "left").withColumn("held_out", F.col("held_out").isNotNull()),
                   "demographic_training_table")
    models = fit_boosted_trees(table.where("split = 'train'"), "device_id", "features", "label_index", "held_out", len(GROUPS), seed, **boosting)
    return table, names, stored(models, "demographic_models")


def class_probabilities(table: DataFrame, models: DataFrame) -> DataFrame:
    """``table`` with ``probs``, one probability for each age group in sorted order."""
    return table.withColumn("probs", boosted_probabilities(F.col("features"), models, len(GROUPS)))


def _losses(scored: DataFrame) -> DataFrame:
    """``label, loss, hit`` of the held-out devices."""
    p_true = F.element_at("probs", F.col("label_index") + 1)
    hit = F.array_position("probs", F.array_max("probs")) == F.col("label_index") + 1
    return scored.where("held_out").select("label", (-F.ln(F.greatest(p_true, F.lit(1e-15)))).alias("loss"), hit.cast("double").alias("hit"))


def demographic_model_validation(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Log loss and accuracy on the held-out devices, for each age group and for all."""
    table, _, models = fit_demographic_model(spark, root, seed)
    figures = F.count(F.lit(1)).alias("n_devices"), F.avg("loss").alias("log_loss"), F.avg("hit").alias("accuracy")
    # Stored, since the scores feed two aggregates.
    losses = stored(_losses(class_probabilities(table, models)), "demographic_losses")
    overall = losses.agg(*figures).where("n_devices > 0").select(F.lit("all").alias("age_group"), "n_devices", "log_loss", "accuracy")
    return losses.groupBy(F.col("label").alias("age_group")).agg(*figures).unionByName(overall)


def demographic_class_scores(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Probabilities of the 12 demographic groups for every device to score.

    Reports the validation log loss and writes a CSV (device_id first, one
    column per group) named by that loss and the time of the run.
    """
    out_dir = out_dir or scratch_path(spark, "demographic_class_scores")
    table, _, models = fit_demographic_model(spark, root)
    scored = class_probabilities(table, models)
    loss = _losses(scored).agg(F.avg("loss")).first()[0]
    log.info("validation log loss %s", loss)
    result = scored.where(F.col("split") == "test").select(
        "device_id", *[F.element_at("probs", GROUPS.index(g) + 1).alias(g) for g in AGE_GROUPS])
    loss_text = f"{loss:.6f}" if loss is not None else "nan"
    single_file_export(result, f"{out_dir}/submission_{loss_text}_{time.strftime('%Y-%m-%d-%H-%M')}.csv", "csv",
                       header="true")
    return result


def demographic_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Model-input features ranked by their importance in the fitted models: the gain of their splits, summing to 1."""
    _, features, models = fit_demographic_model(spark, root)
    gains = [sum(g) for g in zip(*[r["gain"] for r in models.select("gain").collect()])] or [0.0] * len(features)
    s = sum(gains)
    rows = [(f, (v / s) if s > 0 else 1.0 / len(features)) for f, v in zip(features, gains)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    return df.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("importance"), "feature")).cast("int"))
