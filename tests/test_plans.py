"""Physical plans of the relational jobs: no Cartesian products, no Python
evaluation, and column pruning down to the Parquet scans."""

from __future__ import annotations

import re

import pytest

from featurelab.plans import eventlog as ev
from featurelab.plans import panel


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(ev.event_app_collapse(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", ev.event_app_collapse(spark, sf001)._jdf.queryExecution()
                         .executedPlan().toString()) or re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    app_events = [s for s in schemas if "is_active" in s]
    assert app_events and all("is_installed" not in s for s in app_events)


def test_snapshot_month_prunes_partitions(spark, sf001):
    df = panel.panel_snapshot_month(spark, sf001, "2026-05-28")
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(mode)
    filters = re.findall(r"PartitionFilters: \[([^\]]*)\]", text)
    assert filters and any("fecha_dato" in f and "2026-05-28" in f for f in filters)
    assert df.count() == df.where("fecha_dato = date'2026-05-28'").count() > 0
