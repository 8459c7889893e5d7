"""Connected components of a link table, and spanning links of what one task has found."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelab.session import stored


def connected_components(links: DataFrame, job: str = "components") -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; component is the smallest node reachable.

    Each round hooks every node to the smallest label among its neighbours
    and then jumps to that label's own label, so long chains shrink
    geometrically.  Labels are only ever replaced by smaller ones; the loop
    ends when none changes.  Rounds are cut with stored tables, neighbours
    are pre-aggregated, and no links come to the driver.  Links with a null
    end or to the node itself are ignored; an empty table gives no rows.
    """
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    links = stored(links.where("a <> b").select(both.alias("link")).select("link.*").distinct(), job)
    labels = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select(
        "node", F.least("node", "low").alias("component"))
    labels = stored(labels, job)
    while True:
        near = links.join(labels.select(F.col("node").alias("b"), "component"), "b").groupBy(
            F.col("a").alias("node")).agg(F.min("component").alias("near"))
        # The root of a tree also takes the smallest label that any of its nodes has seen.
        seen = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("low"))
        roots = seen.groupBy(F.col("component").alias("root")).agg(F.min("low").alias("root_low"))
        step = seen.join(roots, F.col("component") == F.col("root")).select(
            "node", "component", F.least("low", "root_low").alias("low"))
        jump = step.select(F.col("node").alias("at"), F.col("low").alias("further"))
        after = stored(step.join(jump, step["low"] == jump["at"], "left").select(
            "node", F.col("component").alias("before"), F.least("low", F.coalesce("further", "low")).alias("component")), job)
        labels = after.select("node", "component")
        if after.where("component <> before").isEmpty():
            return labels


def fewer_links(links: DataFrame) -> DataFrame:
    """Links ``a, b`` with ``a > b`` that connect the same nodes as ``links``, without repeats.

    A node keeps only the link to the smallest of its smaller neighbours; the
    others are linked to that one instead.  Where many nodes share neighbours,
    most of these links are equal.  Each node's smaller neighbours meet in one
    task, so they should be few.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    first = links.select("a", "b", F.min("b").over(Window.partitionBy("a")).alias("first"))
    return first.select(F.explode(F.array("a", "b")).alias("a"), F.col("first").alias("b")).where("a <> b").distinct()


def spanning_links(a: np.ndarray, b: np.ndarray, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """A few of the links ``a - b`` that connect whatever all of them connect.

    The result has at most one link for each node and round, instead of one
    for each pair.  Links marked in ``known`` are reported elsewhere: they
    count as connections, but none of them is returned.
    """
    nodes, where = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j, label = where[:len(a)], where[len(a):], np.arange(len(nodes))
    if known is not None:
        _, label = _spanning(i[known], j[known], label)
        i, j = i[~known], j[~known]
    (i, j), _ = _spanning(i, j, label)
    return nodes[i], nodes[j]


def _spanning(i: np.ndarray, j: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what has different labels so far, and the labels after that."""
    kept = [np.zeros((2, 0), np.int64)]
    while True:
        apart = label[i] != label[j]
        i, j = i[apart], j[apart]
        if not len(i):
            break
        # Every label hooks to the smallest label that it touches, through one of the links.
        high, low = np.maximum(label[i], label[j]), np.minimum(label[i], label[j])
        parent = np.arange(len(label))
        np.minimum.at(parent, high, low)
        chosen = np.flatnonzero(parent[high] == low)
        _, first = np.unique(high[chosen], return_index=True)
        kept.append(np.stack([i[chosen[first]], j[chosen[first]]]))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        label = parent[label]
    return np.concatenate(kept, axis=1), label
