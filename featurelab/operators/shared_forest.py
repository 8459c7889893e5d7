"""One random forest for many yes/no targets at once.

A tree of the forest splits on a random signed sum of all targets.  The
variance of such a sum is, on average over the signs, the sum of the targets'
own variances, so splits serve all targets together.  MLlib grows the trees,
in groups that share their signs.  What a tree predicts is kept apart from its
splits: a table holds, for each leaf, the share of every target among the
training rows that end there.  A row's probability is the mean share over its
leaves, so over the training rows each target's mean probability equals its
share, and a constant target keeps its constant.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.operators.models import canonical_layout
from featurelab.session import stored
from featurelab.sources.io import read_text_file, write_text_file


@dataclass(frozen=True)
class SharedForest:
    """Tree groups and ``shares``, one row for each ``tree`` and ``leaf``; without training rows there are no trees."""

    groups: list[RandomForestRegressionModel]
    shares: DataFrame
    targets: int


def _with_leaves(rows: DataFrame, groups: list[RandomForestRegressionModel]) -> DataFrame:
    """Add ``_leaves``, the leaf that the row reaches in each tree."""
    kept = rows.columns
    rows = rows.withColumn("_x", array_to_vector("features"))
    for model in groups:
        rows = model.transform(rows).drop(model.getPredictionCol())
    return rows.select(*kept, F.concat(*[vector_to_array(F.col(m.getLeafCol())) for m in groups]).cast("array<int>").alias("_leaves"))


def fit_shared_forest(train: DataFrame, key: str, targets: int, trees: int = 500, groups: int = 10, depth: int = 4, min_rows: int = 10,
                      seed: int = 42) -> SharedForest:
    """Fit on ``features`` (array) and ``targets`` (array of 0 and 1); ``key`` fixes the row order that sampling sees."""
    groups = min(groups, trees)
    signs = np.random.default_rng(seed).choice((-1.0, 1.0), (groups, targets))
    sums = [sum((F.col("targets")[i] * F.lit(float(s)) for i, s in enumerate(row)), F.lit(0.0)).alias(f"_sum{k}") for k, row in enumerate(signs)]
    data = canonical_layout(train.select(key, "features", "targets"), [key]).select(array_to_vector("features").alias("_x"), *sums).persist()

    def grow(k: int) -> RandomForestRegressionModel:
        size = trees // groups + (k < trees % groups)
        return RandomForestRegressor(featuresCol="_x", labelCol=f"_sum{k}", predictionCol=f"_mean{k}", leafCol=f"_leaf{k}", numTrees=size, maxDepth=depth,
                                     minInstancesPerNode=min_rows, featureSubsetStrategy="sqrt", seed=seed + k).fit(data)

    with ThreadPoolExecutor(max_workers=4) as pool:
        models = [] if data.isEmpty() else list(pool.map(grow, range(groups)))
    data.unpersist()
    if models:
        parts = _with_leaves(train.select("features", "targets"), models).select("_leaves", "targets").mapInArrow(
            _leaf_sums(2**depth, targets), "tree int, leaf int, n bigint, sums array<bigint>")
        share = F.array(*[F.sum(F.col("sums")[i]) / F.sum("n") for i in range(targets)])
        shares = parts.groupBy("tree", "leaf").agg(share.alias("shares"))
    else:
        shares = train.sparkSession.createDataFrame([], "tree int, leaf int, shares array<double>")
    return SharedForest(models, stored(shares, "forest_shares"), targets)


def _leaf_sums(leaves: int, targets: int):
    """Rows and target sums of every tree's leaves in one partition, so that few rows are shuffled."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            at = batch.column(0).flatten().to_numpy().reshape(len(batch), -1)
            # A row of ones counts the rows; float sums of up to a batch of ones are exact.
            ones = np.c_[batch.column(1).flatten().to_numpy().reshape(len(batch), targets), np.ones(len(batch))].astype(np.float32)
            total = np.zeros((at.shape[1], leaves, targets + 1), np.int64) if total is None else total
            for tree in range(at.shape[1]):
                total[tree] += ((np.arange(leaves)[:, None] == at[:, tree]).astype(np.float32) @ ones).astype(np.int64)
        if total is not None:
            tree, leaf = np.nonzero(total[:, :, -1])
            found = total[tree, leaf]
            sums = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * targets, found[:, :-1].ravel())
            yield pa.RecordBatch.from_arrays([pa.array(tree.astype(np.int32)), pa.array(leaf.astype(np.int32)), pa.array(found[:, -1]), sums],
                                             ["tree", "leaf", "n", "sums"])

    return add


def target_probabilities(rows: DataFrame, forest: SharedForest, out: str = "probs") -> DataFrame:
    """Add ``out``, the probability of every target; zeros from a forest without trees."""
    if not forest.groups:
        return rows.withColumn(out, F.array(*[F.lit(0.0)] * forest.targets))
    # At most trees x 2**depth rows, whatever the size of the training table.
    found = forest.shares.collect()
    table = np.zeros((1 + max(r["tree"] for r in found), 1 + max(r["leaf"] for r in found), forest.targets))
    for r in found:
        table[r["tree"], r["leaf"]] = r["shares"]
    return _with_leaves(rows, forest.groups).withColumn(out, _mean_shares(table)(F.col("_leaves"))).drop("_leaves")


def _mean_shares(table: np.ndarray):
    @F.arrow_udf("array<double>")
    def mean(leaves: pa.Array) -> pa.Array:
        trees, _, targets = table.shape
        at, total = leaves.flatten().to_numpy().reshape(-1, trees), np.zeros((len(leaves), targets))
        for tree in range(trees):
            total += table[tree, at[:, tree]]
        return pa.ListArray.from_arrays(np.arange(len(leaves) + 1, dtype=np.int32) * targets, (total / trees).ravel())

    return mean


def save_forest(forest: SharedForest, path: str, **tables: DataFrame) -> None:
    """Store the forest, and ``tables`` that its users need, in a new folder under ``path``.

    The file ``CURRENT``, replaced last, names that folder, so readers never
    meet a partly written forest.
    """
    spark, name = forest.shares.sparkSession, f"forest-{uuid.uuid4().hex}"
    for k, model in enumerate(forest.groups):
        model.save(f"{path}/{name}/group={k}")
    for table, rows in ({"shares": forest.shares} | tables).items():
        rows.write.parquet(f"{path}/{name}/{table}")
    write_text_file(spark, f"{path}/CURRENT", f"{name} {len(forest.groups)} {forest.targets}")


def load_forest(spark: SparkSession, path: str, *tables: str) -> tuple | None:
    """The forest last stored under ``path`` and the named tables beside it, or None if there is none."""
    current = read_text_file(spark, f"{path}/CURRENT")
    if not current:
        return None
    name, groups, targets = current.split()
    models = [RandomForestRegressionModel.load(f"{path}/{name}/group={k}") for k in range(int(groups))]
    forest = SharedForest(models, spark.read.parquet(f"{path}/{name}/shares"), int(targets))
    return forest, *[spark.read.parquet(f"{path}/{name}/{t}") for t in tables]
