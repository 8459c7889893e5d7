"""Stored results that later jobs reuse, and features kept current while events arrive."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from featurelab.plans import device_refresh, eventlog, panel_loads
from featurelab.plans.panel import panel_ingest
from featurelab.session import shared_store
from featurelab.sources.io import all_completed, source_fingerprint
from featurelab.sources.tables import read_table


def _rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def test_wide_events_are_stored_once_and_again_when_the_source_changes(spark, sf0001, tmp_path):
    root, store = str(tmp_path / "tables"), str(tmp_path / "store")
    for name in eventlog.EVENT_LOG_TABLES:
        read_table(spark, sf0001, name).write.parquet(f"{root}/{name}.parquet")
    first = eventlog.store_wide_events(spark, root, store)
    assert eventlog.store_wide_events(spark, root, store).inputFiles() == first.inputFiles()
    assert len(all_completed(spark, store)) == 1
    before = source_fingerprint(spark, [root])
    time.sleep(0.01)
    read_table(spark, sf0001, "phone_models").limit(0).write.mode("overwrite").parquet(f"{root}/phone_models.parquet")
    assert source_fingerprint(spark, [root]) != before
    again = eventlog.store_wide_events(spark, root, store)
    assert len(all_completed(spark, store)) == 2 and again.where("device_model IS NOT NULL").isEmpty()


def test_shared_stores_outlast_a_session_folder(spark):
    assert spark.sparkContext.getCheckpointDir() is None or not shared_store(spark, "x").startswith(spark.sparkContext.getCheckpointDir().removeprefix("file:"))


def test_deliveries_in_any_order_give_the_features_of_all_events(spark, sf0001, tmp_path):
    events, apps = read_table(spark, sf0001, "device_events"), read_table(spark, sf0001, "app_events")
    categories, phones = eventlog.app_categories(spark, sf0001), read_table(spark, sf0001, "phone_models")

    def load(store: str, k: int):
        part = F.pmod("event_id", F.lit(3)) == k
        return device_refresh.load_delivery(f"part {k}", events.where(part), apps.where(part), categories, phones, store)

    assert device_refresh.read_features(spark, str(tmp_path / "a")).isEmpty()
    load(str(tmp_path / "a"), 0)
    half = load(str(tmp_path / "a"), 1)
    known = events.where("event_id % 3 < 2")
    wide = eventlog.join_wide_events(known, eventlog.collapse_apps(apps, categories), phones)
    assert _rows(half) == _rows(eventlog.device_features(wide, known))
    assert _rows(load(str(tmp_path / "a"), 1)) == _rows(half)
    final = _rows(load(str(tmp_path / "a"), 2))
    for k in (2, 0, 1):
        load(str(tmp_path / "b"), k)
    assert final == _rows(device_refresh.read_features(spark, str(tmp_path / "b"))) == _rows(eventlog.build_device_features(spark, sf0001))


def test_panel_text_fields_are_found_by_header(spark, odd, tmp_path):
    panel = read_table(spark, odd, "bank_panel").limit(500).withColumn("nomprov", F.when(F.col("ncodpers") % 2 == 0, F.lit('a, "b"\\ ñ')).otherwise(F.col("nomprov")))
    panel.write.parquet(str(tmp_path / "t" / "bank_panel.parquet"))
    panel = read_table(spark, str(tmp_path / "t"), "bank_panel")
    for name, part, columns in (("x", 0, panel.columns), ("y", 1, panel.columns[::-1]), ("z", None, panel.columns[:24])):
        rows = panel if part is None else panel.where(F.pmod("ncodpers", F.lit(2)) == part)
        rows.select(*columns).write.options(header="true", escape='"', emptyValue='""', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").csv(str(tmp_path / name))
    files = {k: [str(p) for p in sorted((tmp_path / k).glob("part-*"))] for k in "xyz"}
    got = panel_loads.load_panel_text(spark, files["y"] + files["x"], files["z"], str(tmp_path / "out"))
    want = panel_ingest(spark, str(tmp_path / "t"), str(tmp_path / "typed"))
    assert _rows(got.where("source = 'train'").drop("source")) == _rows(want)
    flags = panel.columns[24:]
    assert _rows(got.where("source = 'test'").drop("source", *flags)) == _rows(want.drop(*flags))
    assert got.where("source = 'test'").select(F.max(F.greatest(*flags))).first()[0] is None


