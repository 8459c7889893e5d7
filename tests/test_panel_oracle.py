"""Panel jobs against their reference SQL at sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from featurelab.plans import panel
from featurelab.plans import panel_sql as sql
from tests.oracle import assert_same_rows, duck

CASES = [
    "panel_ingest", "panel_snapshot_month", "panel_non_null_counts", "panel_distinct_values", "panel_describe",
    "panel_bad_token_rows", "panel_feature_clean", "panel_shared_encode", "panel_feature_matrix",
    "panel_training_tail", "panel_last_snapshot", "owned_products", "popular_product_recommendations",
]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    df = getattr(panel, name)(spark, root)
    assert_same_rows(df, duck(root), getattr(sql, name.upper() + "_SQL"))
