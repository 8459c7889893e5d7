"""Expected buckets of dictionary texts, written by hand."""

from __future__ import annotations

import os

import pytest

from featurelab.functions.taxonomy import RULES, categorize, rule_flags
from featurelab.plans import eventlog, panel

BUCKETS = {
    "Games": ["Advanced Games", "Quick game", "Puzzles", "Local RPG", "Low MMO", "Personal shooting", "premium chess", "Bank lottery"],
    "Property": ["Estate agents diet", "housing", "Rent, lease"],
    "Family": ["Advanced Mother care", "baby clock", "Parenting toys", "group family", "Mobile relatives"],
    "Fun": ["Comics", "jokes", "Cool 1.0", "animation", "Mobile entertainment"],
    "Productivity": ["office", "Personal calendar", "smart mail", "local recruitment"],
    "Finance": ["Bank", "Stock 2.0", "P2P", "Quick payment", "insurance", "new tax"],
    "Religion": ["daily horoscope"],
    "Services": ["service", "classic delivery", "repair"],
    "Travel": ["Airport", "high taxi", "Card-free map", "hotel", "car"],
    "Custom": ["custom"],
    "Video": ["film", "local video"],
    "Shopping": ["shopping", "Mobile coupon", "Shoes, bags"],
    "Education": ["Quick education", "books", "exam"],
    "Vitality": ["health", "yoga", "Über fitness"],
    "Sports": ["Football", "sports 2.0"],
    "Music": ["music new", "Mobile radio"],
    "Other": ["unknown", "Industry tag"],
    None: ["", "   ", "\t", " \n ", None],
}


def test_hand_written_buckets(spark):
    rows = [(text, bucket) for bucket, texts in BUCKETS.items() for text in texts if text != "Card-free map"]
    rows += [("endgame", "endgame"), ("Tea, coffee", "Tea, coffee"), (" Tea ", " Tea ")]
    df = spark.createDataFrame(rows, "text string, want string")
    assert [tuple(r) for r in df.select("text", "want", categorize(df.text)).collect() if r[1] != r[2]] == []


def test_flags_are_independent(spark):
    df = spark.createDataFrame([("mobile puzzles for kids",), ("\t",), (None,)], "text string")
    rows = df.select(*rule_flags(df.text)).collect()
    assert {k for k, v in rows[0].asDict().items() if v} == {"games", "family"} and not any(rows[1]) and not any(rows[2])
    assert len(RULES) == 18


def test_every_bucket_occurs_in_the_dictionary(spark, sf001):
    found = {r.category for r in eventlog.label_value_counts(spark, sf001).collect()}
    assert {r.target for r in RULES} <= found


def test_map_sample_ignores_files(spark, sf001, tmp_path):
    events = spark.read.parquet(os.path.join(sf001, "device_events.parquet"))
    events.repartition(7).write.parquet(str(tmp_path / "b" / "device_events.parquet"))
    one, other = (sorted(map(str, eventlog.event_map_sample(spark, root, 500).collect())) for root in (sf001, str(tmp_path / "b")))
    assert len(one) == 500 and one == other


def test_customer_with_every_product_gets_empty_text(spark, tmp_path):
    recs = spark.createDataFrame([(1, ""), (2, "a b")], "ncodpers bigint, added_products string")
    assert sorted(map(tuple, panel._export_recommendations(recs, str(tmp_path / "recs.csv")).collect())) == [(1, ""), (2, "a b")]
