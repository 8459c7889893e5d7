"""Event-log jobs whose results are bounded or random: approximate counts
and quartiles, uniform samples, the feature cache, ingest and export."""

from __future__ import annotations

import math
import os
import re

import pytest
from pyspark.sql import functions as F

from featurelab.plans import eventlog as ev
from featurelab.plans import panel
from featurelab.sources.tables import read_table


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_profile_approx_within_bounds(spark, request, which):
    root = request.getfixturevalue(which)
    exact = {r.device_id: r for r in ev.device_profile(spark, root).collect()}
    approx = {r.device_id: r for r in ev.device_profile_approx(spark, root).collect()}
    assert set(exact) == set(approx)
    cols = ["app_num", "event_num", "cate_num", "model_num"]
    for c in cols:
        within5 = 0
        for d, e in exact.items():
            x, a = e[c], approx[d][c]
            if x <= 1:
                assert a == x
            assert abs(a - x) <= math.ceil(0.10 * x)
            within5 += abs(a - x) <= math.ceil(0.05 * x)
        assert within5 >= 0.95 * len(exact)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_hour_quartiles_approx_rank_bound(spark, request, which):
    root = request.getfixturevalue(which)
    obs = {}
    for r in read_table(spark, root, "device_events").select("device_id", "ts").distinct().collect():
        obs.setdefault(r.device_id, []).append(r.ts.hour)
    exact = {r.device_id: r for r in ev.device_hour_quartiles(spark, root).collect()}
    for r in ev.device_hour_quartiles_approx(spark, root).collect():
        hours = obs[r.device_id]
        n = len(hours)
        for q, col in ((0.25, "all_active_25_time"), (0.5, "all_active_50_time"), (0.75, "all_active_75_time")):
            h = r[col]
            assert h in hours
            assert sum(x < h for x in hours) <= q * n + 0.01 * n
            assert sum(x <= h for x in hours) >= q * n - 0.01 * n
            if n <= 100:
                assert h == exact[r.device_id][col]


def test_quartile_example(spark):
    df = spark.createDataFrame([(1, f"2026-03-01 {h:02d}:00:00") for h in (2, 9, 14, 23)], "device_id bigint, ts string")
    df = df.withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    r = ev.hour_quartiles_block(df).first()
    assert (r.all_active_25_time, r.all_active_50_time, r.all_active_75_time) == (2, 9, 14)


def test_event_sample_is_exact_and_layout_free(spark, sf001, odd):
    for root, n in ((sf001, 1000), (odd, 10 ** 6)):
        rows = read_table(spark, root, "device_events").count()
        got = ev.event_map_sample(spark, root, n=n).collect()
        assert len(got) == min(n, rows)
    a = sorted(tuple(r) for r in ev.event_map_sample(spark, sf001, n=500, seed=3).collect())
    b = sorted(tuple(r) for r in ev.event_map_sample(spark, sf001, n=500, seed=3).collect())
    c = sorted(tuple(r) for r in ev.event_map_sample(spark, sf001, n=500, seed=4).collect())
    assert a == b and a != c


def test_customer_sample(spark, sf001):
    got = panel.panel_customer_sample(spark, sf001, n=50, seed=1)
    ids = {r.ncodpers for r in got.select("ncodpers").collect()}
    assert len(ids) == 50
    full = read_table(spark, sf001, "bank_panel")
    assert got.count() == full.where(F.col("ncodpers").isin(list(ids))).count()


def test_feature_cache_reuse_and_refresh(spark, sf0001, tmp_path):
    store = str(tmp_path / "cache")
    first = ev.feature_cache_restart(spark, sf0001, store_root=store)
    rows = sorted(tuple(r) for r in first.collect())
    keys = os.listdir(store)
    assert len(keys) == 1
    again = ev.feature_cache_restart(spark, sf0001, store_root=store)
    assert sorted(tuple(r) for r in again.collect()) == rows
    assert len([d for d in os.listdir(os.path.join(store, keys[0])) if d.startswith("attempt-")]) == 1
    ev.feature_cache_restart(spark, sf0001, store_root=store, refresh=True)
    assert len([d for d in os.listdir(os.path.join(store, keys[0])) if d.startswith("attempt-")]) == 2
    os.remove(os.path.join(store, keys[0], "COMPLETE"))
    rebuilt = ev.feature_cache_restart(spark, sf0001, store_root=store)
    assert sorted(tuple(r) for r in rebuilt.collect()) == rows
    ev.feature_cache_restart(spark, sf0001, store_root=store, levels=(0.5,))
    assert len(os.listdir(store)) == 2


def test_ingest_stores_tables_and_views(spark, odd, tmp_path):
    out = str(tmp_path / "base")
    profile = {r.table_name: r for r in ev.event_log_ingest(spark, odd, out=out).collect()}
    for name in ev.EVENT_LOG_TABLES:
        stored = spark.read.parquet(os.path.join(out, name))
        assert stored.count() == profile[name].rows_in == read_table(spark, odd, name).count()
        assert spark.table(name).count() == profile[name].rows_in
    cats = spark.read.parquet(os.path.join(out, "label_categories"))
    assert cats.where(F.trim("category") == "").count() == 0
    assert cats.where(F.col("category").isNull()).count() >= profile["label_categories"].blank_labels


def test_export_is_one_json_file_without_nulls(spark, sf0001, tmp_path):
    out = str(tmp_path / "features.json")
    ev.export_device_features(spark, sf0001, out)
    assert os.path.isfile(out)
    assert not [p for p in os.listdir(tmp_path) if p != "features.json" and not p.endswith(".crc")]
    with open(out) as f:
        lines = f.read().splitlines()
    assert lines and all("null" not in line for line in lines)


def test_profile_sketches_are_exact_for_few_values(spark):
    wide = spark.range(20 * 300).selectExpr("id % 20 AS device_id", "id AS app_id", "id AS event_id", "string(id) AS category", "string(NULL) AS device_model")
    assert {tuple(r)[1:] for r in ev.profile_block(wide, approx=True).collect()} == {(300, 300, 300, 0)}


@pytest.fixture
def popular_app(spark, tmp_path):
    """Tables in which one app is reported in every event; joins keep their shuffles however small the tables are."""
    spark.range(4000).selectExpr("id AS event_id", "7L AS app_id", "1 AS is_installed", "1 AS is_active").write.parquet(f"{tmp_path}/app_events.parquet")
    spark.range(4000).selectExpr("id AS event_id", "id % 9 AS device_id", "TIMESTAMP_NTZ'2026-03-01 10:00:00' AS ts", "0D AS longitude", "0D AS latitude") \
        .write.parquet(f"{tmp_path}/device_events.parquet")
    spark.createDataFrame([(7, 2), (7, 3)], "app_id long, label_id int").write.parquet(f"{tmp_path}/app_labels.parquet")
    spark.createDataFrame([(2, "Games"), (3, "Video")], "label_id int, category string").write.parquet(f"{tmp_path}/label_categories.parquet")
    given = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "64"}
    former = {k: spark.conf.get(k) for k in given}
    for k, v in given.items():
        spark.conf.set(k, v)
    yield str(tmp_path)
    for k, v in former.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("query", [ev.event_app_labels, ev.active_label_range_flag])
def test_rows_of_a_popular_app_are_dealt_over_tasks(spark, popular_app, query):
    rows = query(spark, popular_app)
    by_task = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(by_task) == 8000
    assert max(by_task) < 4000


@pytest.mark.parametrize("query", [ev.event_app_labels, ev.event_category_totals, ev.first_event_features])
def test_app_events_are_joined_to_apps_without_sorting(spark, popular_app, query):
    plan = query(spark, popular_app)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ShuffledHashJoin \[app_id#\d+L, _share#\d+\]", plan)


def test_first_events_are_found_without_sorting(spark, popular_app):
    first = ev.first_event_features(spark, popular_app)
    assert "SortAggregate" not in first._jdf.queryExecution().executedPlan().toString()
    assert {(r.device_id, r.counts, r.game_count) for r in first.collect()} == {(d, 445 if d < 4 else 444, 1) for d in range(9)}


def test_phones_are_joined_before_an_event_is_repeated_for_its_apps(spark, popular_app):
    spark.createDataFrame([(1, "b", "m")], "device_id long, phone_brand string, device_model string").write.parquet(f"{popular_app}/phone_models.parquet")
    plan = ev.build_wide_events(spark, popular_app)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Join [event_id#") < plan.index("Join [device_id#")  # the last join comes first


def test_apps_are_collapsed_where_their_event_is(spark, popular_app):
    plan = ev.event_app_collapse(spark, popular_app)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(event_id#\d+L, \d+\)", plan) and not re.search(r"hashpartitioning\(event_id#\d+L, app_id", plan)


def test_ingest_profile_compares_rows_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(ev, "PROFILE_ROWS", 100)
    rows = spark.range(1000).selectExpr("id DIV 2 AS event_id", "1L AS app_id", "1 AS is_installed", "1 AS is_active")
    profile = ev._profile_table("app_events", rows)
    assert profile.first()[1:] == (1000, 0, 500, 0)
    assert re.search(r"hashpartitioning\(event_id#\d+L, 11\)", profile._jdf.queryExecution().executedPlan().toString())
