"""Ordering operators on skewed, multi-file input: one key holds a third of the rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from featurelab.operators.ordering import (contiguous_fold, first_by_order, global_position, hash_position,
                                           last_by_order, smallest_by_hash, stored_index)


def _skewed(spark, n=3000):
    rows = [(i, 1 if i % 3 == 0 else i % 97, float(i % 13)) for i in range(n)]
    return spark.createDataFrame(rows, "id bigint, k bigint, v double")


def test_global_position_is_exact_rank(spark):
    df = _skewed(spark).repartition(7)
    got = {(r.k, r.id): r.position for r in global_position(df, ["k", "id"], partitions=5).collect()}
    assert sorted(got, key=lambda t: got[t]) == sorted(got)
    assert sorted(got.values()) == list(range(3000))


def test_hash_position_per_group_is_a_permutation(spark):
    df = _skewed(spark)
    a = hash_position(df, ["id"], 9, groups=["k"], bits=6).collect()
    b = hash_position(df.repartition(3).orderBy(F.rand(1)), ["id"], 9, groups=["k"], bits=6).collect()
    by_group = {}
    for r in a:
        by_group.setdefault(r.k, []).append(r.position)
    assert all(sorted(v) == list(range(len(v))) for v in by_group.values())
    assert {r.id: r.position for r in a} == {r.id: r.position for r in b}


def test_stored_index_follows_files_and_rows(spark, tmp_path):
    df = _skewed(spark, 900)
    for part in range(3):
        df.where(F.col("id") % 3 == part).orderBy("id").coalesce(1).write.parquet(str(tmp_path / f"f{part}"))
    read = spark.read.parquet(str(tmp_path / "f*")).select("*", F.col("_metadata.file_path").alias("_file"),
                                                          F.col("_metadata.row_index").alias("_row"))
    got = sorted((r.row_index, r.id) for r in stored_index(read).collect())
    want = [r for part in range(3) for r in sorted(i for i in range(900) if i % 3 == part)]
    assert [i for _, i in got] == want and [p for p, _ in got] == list(range(900))


def test_first_and_last_by_order_keep_whole_rows(spark):
    df = _skewed(spark)
    first = {r.k: (r.id, r.v) for r in first_by_order(df, ["k"], ["id"], ["id", "v"]).collect()}
    last = {r.k: (r.id, r.v) for r in last_by_order(df, ["k"], ["id"], ["id", "v"]).collect()}
    rows = [(i, 1 if i % 3 == 0 else i % 97, float(i % 13)) for i in range(3000)]
    for k in {r[1] for r in rows}:
        ids = sorted(r[0] for r in rows if r[1] == k)
        assert first[k] == (ids[0], float(ids[0] % 13)) and last[k] == (ids[-1], float(ids[-1] % 13))


def test_smallest_by_hash_exact_size(spark):
    df = _skewed(spark)
    for n in (0, 1, 777, 3000, 5000):
        assert smallest_by_hash(df, ["id"], 5, n, bits=8).count() == min(n, 3000)


def test_contiguous_fold_sizes(spark):
    df = spark.range(26).withColumn("fold", contiguous_fold(F.col("id"), 26, 3))
    sizes = sorted((r["fold"], r["count"]) for r in df.groupBy("fold").count().collect())
    assert sizes == [(1, 9), (2, 9), (3, 8)]
