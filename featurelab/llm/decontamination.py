"""Passages of benchmark items inside documents.

A document is compared with each item in windows of the item's own length.
Both are sets of five-word shingles with weights, the number of times each
occurs, and have a SimHash of ``BITS`` bits.  Each repeat of a shingle votes
as an element of its own, so a long run of equal words cannot outvote the rest
and fingerprints follow the weighted similarity.  Item fingerprints are indexed
by their bytes: of two fingerprints within ``RADIUS`` bits, at least one byte
differs by no more than ``RADIUS // BLOCKS`` bits, so looking up the bytes
and their near neighbours misses none.  Windows found that way are verified
by exact weighted Jaccard similarity.  Windows with too few shingles of any
item to reach the similarity need no fingerprint.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm.tables import read_text_table, small_text_batches
from featurelab.llm.words import mix, shingle_hashes, word_hashes

BITS, BLOCKS = 128, 16
RADIUS = 47  # at a similarity of 0.8, 19 bits differ on average, with a deviation of 4
MAX_BENCHMARK_BYTES = 64 << 20
FILTER_BITS = 22
WINDOWS_AT_ONCE = 4096
_NEAR = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)) <= RADIUS // BLOCKS


@dataclass(frozen=True)
class Benchmark:
    """Items by number of shingles, and a filter of all their shingles.

    ``items`` maps ``(shingle width, number of shingles)`` to ids, sorted
    shingles, fingerprints and ``near[block, byte, item]``.
    """

    items: dict[tuple[int, int], tuple]
    shingles: np.ndarray
    present: np.ndarray


def _signs(shingles: np.ndarray) -> np.ndarray:
    """``BITS`` votes of +1 or -1 for each shingle."""
    words = np.stack([shingles, mix(shingles + np.uint64(1))], axis=1)
    return np.unpackbits(words.view(np.uint8), axis=1).astype(np.int8) * np.int8(2) - np.int8(1)


def _numbered(shingles: np.ndarray) -> np.ndarray:
    """The shingles in sorted order, with every repeat of one turned into a hash of its own."""
    ordered = np.sort(shingles)
    turn = np.arange(len(ordered)) - np.searchsorted(ordered, ordered)
    return np.where(turn > 0, mix(ordered + mix(turn.astype(np.uint64))), ordered)


def _repeat_ends(shingles: np.ndarray) -> np.ndarray:
    """For each start, the first position by which some shingle has come twice."""
    order = np.argsort(shingles, kind="stable")
    again = np.full(len(shingles), len(shingles))
    same = shingles[order[1:]] == shingles[order[:-1]]
    again[order[:-1][same]] = order[1:][same]
    return np.minimum.accumulate(again[::-1])[::-1]


def fingerprints(shingles: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash bytes of the windows of ``size`` shingles at ``starts``; each shingle votes as often as it occurs, anew each time."""
    first = int(starts.min())
    total = np.zeros((int(starts.max()) - first + size + 1, BITS), np.int32)
    np.cumsum(_signs(shingles[first:first + len(total) - 1]), axis=0, out=total[1:])
    votes = total[starts - first + size] - total[starts - first]
    for k in np.flatnonzero(_repeat_ends(shingles[first:first + len(total) - 1])[starts - first] < starts - first + size):
        votes[k] = _signs(_numbered(shingles[starts[k]:starts[k] + size])).sum(axis=0, dtype=np.int32)
    return np.packbits(votes > 0, axis=1)


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Sum of the smaller over sum of the larger weights of two shingle lists."""
    (x, n), (y, m) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    common = int(np.minimum(n[i], m[j]).sum())
    return common / (len(a) + len(b) - common)


def index_benchmark(items: list[tuple[int, str]]) -> Benchmark:
    """Index ``(item_id, text)`` rows; items without words are left out."""
    hashes, first = word_hashes(pa.array([t for _, t in items], pa.string()))
    groups: dict[tuple[int, int], list] = {}
    for (item, _), start, end in zip(items, first, first[1:]):
        if end > start:
            shingles = shingle_hashes(hashes[start:end])
            groups.setdefault((min(5, end - start), len(shingles)), []).append((item, shingles))
    index = {}
    for key, rows in groups.items():
        prints = np.concatenate([fingerprints(s, np.zeros(1, np.int64), len(s)) for _, s in rows])
        index[key] = ([i for i, _ in rows], [s for _, s in rows], prints, _NEAR[:, prints].transpose(2, 0, 1))
    every = np.unique(np.concatenate([s for rows in groups.values() for _, s in rows] or [np.zeros(0, np.uint64)]))
    present = np.zeros(1 << FILTER_BITS, bool)
    present[every >> np.uint64(64 - FILTER_BITS)] = True
    return Benchmark(index, every, present)


def find_items(words: np.ndarray, benchmark: Benchmark, threshold: float) -> list[dict]:
    """The benchmark items that one text holds, each with its best window."""
    best: dict[int, dict] = {}
    for width in {w for w, _ in benchmark.items}:
        if len(words) < width:
            continue
        shingles = shingle_hashes(words, width)
        hit = benchmark.present[shingles >> np.uint64(64 - FILTER_BITS)]
        if not hit.any():
            continue
        hit[hit] = np.isin(shingles[hit], benchmark.shingles)
        hits = np.r_[0, np.cumsum(hit)]
        for (w, size), (items, sets, prints, near) in benchmark.items.items():
            if w != width or hits[-1] == 0:
                continue
            span = min(size, len(shingles))
            # Similarity s needs s / (1 + s) of both lists' shingles in common.
            starts = np.flatnonzero(hits[span:] - hits[:len(hits) - span] >= threshold / (1 + threshold) * (size + span) - 1e-9)
            for some in np.split(starts, range(WINDOWS_AT_ONCE, len(starts), WINDOWS_AT_ONCE)) if len(starts) else []:
                seen = fingerprints(shingles, some, span)
                close = np.zeros((len(some), len(items)), bool)
                for block in range(BLOCKS):
                    close |= near[block, seen[:, block]] if near.shape[0] == BLOCKS else False
                for at in np.flatnonzero(close.any(axis=1)):
                    there = np.flatnonzero(close[at])
                    for k in there[np.bitwise_count(seen[at] ^ prints[there]).sum(axis=1) <= RADIUS]:
                        found = weighted_similarity(shingles[some[at]:some[at] + span], sets[k])
                        if found >= threshold and found > best.get(items[k], {"similarity": 0})["similarity"]:
                            best[items[k]] = {"item_id": items[k], "similarity": found, "start_word": int(some[at])}
    return [best[i] for i in sorted(best)]


def benchmark_items_in(text: Column, benchmark: Benchmark, threshold: float = 0.8) -> Column:
    """Array of ``item_id, similarity, start_word`` of the items that a text holds; empty for null and clean texts."""

    @F.arrow_udf("array<struct<item_id:bigint,similarity:double,start_word:bigint>>")
    def find(texts: pa.Array) -> pa.Array:
        hashes, first = word_hashes(texts)
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("start_word", pa.int64())]))
        return pa.array([find_items(hashes[a:b], benchmark, threshold) for a, b in zip(first, first[1:])], kind)

    return find(text)


def read_benchmark(spark: SparkSession, root: str) -> Benchmark:
    """Index the benchmark table, which is checked to be small enough for every task to hold."""
    items = read_text_table(spark, root, "benchmark", ["item_id", "text"]).where("text IS NOT NULL AND item_id IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes; index it in parts of at most {MAX_BENCHMARK_BYTES}")
    return index_benchmark(sorted({(r["item_id"], r["text"]) for r in items.collect()}))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """One row for each document and benchmark item that it holds."""
    docs = read_text_table(spark, root, "documents", ["doc_id", "text"])
    return docs.select("doc_id", F.explode(benchmark_items_in(F.col("text"), read_benchmark(spark, root))).alias("leak")).select("doc_id", "leak.*")


def without_leaks(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """The documents that hold no benchmark item."""
    small_text_batches(docs.sparkSession)
    return docs.where(F.size(benchmark_items_in(F.col("text"), benchmark)) == 0)
