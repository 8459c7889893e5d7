"""Event-log jobs against their reference SQL at sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from featurelab.plans import eventlog as ev
from featurelab.plans import eventlog_sql as sql
from tests.oracle import assert_same_rows, duck

CASES = [
    "categorize_labels", "label_rule_flags", "label_value_counts", "used_labels", "app_label_categories",
    "event_app_labels", "event_app_collapse", "active_label_range_flag", "app_event_row_counts",
    "distinct_events_by_activity", "wide_event_table", "device_profile", "device_category_app_counts",
    "device_category_spread", "device_category_pivot", "device_hour_quartiles", "device_category_hour_quartiles",
    "device_category_hour_quartiles_long", "device_feature_export", "feature_cache_restart",
    "device_event_count_per_row", "event_category_totals", "first_event_features", "phone_first_row",
    "phone_ordinal_codes", "training_table_build", "event_log_ingest", "event_log_integrity", "event_mercator",
    "event_map_density", "age_group_category_usage",
]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    df = getattr(ev, name)(spark, root)
    assert_same_rows(df, duck(root), getattr(sql, name.upper() + "_SQL"))
