"""Keep stored device features current while deliveries of new events arrive.

The store holds the wide events of every delivery under ``events`` and the
feature table under ``features``.  A delivery is joined once, when it arrives.
Only devices that it touches are computed again, from all their stored events;
the rows of the others are taken over.  The new feature table is written
beside the former one and a marker then names it, so readers always see a
whole table, and a stopped update can simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurelab.plans.eventlog import collapse_apps, device_features, feature_schema, join_wide_events
from featurelab.sources.io import all_completed, completed, materialize

_TABLE = {"table": "features"}


def read_features(spark: SparkSession, store: str) -> DataFrame:
    """The current feature table; without any delivery it is empty."""
    path = completed(spark, f"{store}/features", _TABLE)
    return spark.read.parquet(path) if path else spark.createDataFrame([], feature_schema())


def load_delivery(name: str, events: DataFrame, app_events: DataFrame, categories: DataFrame, phones: DataFrame, store: str) -> DataFrame:
    """Bring the feature table up to date with one delivery and return it.

    A delivery holds all rows of its events.  ``categories`` maps apps to their
    category, ``phones`` devices to their model.  A delivery that comes again
    under its name replaces nothing: its events are in the store already.
    """
    spark = events.sparkSession
    wide = materialize(spark, lambda: join_wide_events(events, collapse_apps(app_events, categories), phones), f"{store}/events", {"delivery": name})
    touched = wide.select("device_id").distinct()
    known = spark.read.schema(wide.schema).parquet(*all_completed(spark, f"{store}/events")).join(touched, "device_id", "left_semi")
    former = read_features(spark, store)
    fresh = device_features(known, known)
    return materialize(spark, lambda: former.join(touched, "device_id", "left_anti").unionByName(fresh), f"{store}/features", _TABLE, refresh=True)
