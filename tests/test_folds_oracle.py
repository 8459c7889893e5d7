"""Fold-score jobs against their reference SQL at sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from featurelab.plans import folds
from featurelab.plans import folds_sql as sql
from tests.oracle import assert_same_rows, duck

CASES = ["fold_score_checks", "fold_blend_mean", "fold_blend_geometric", "fold_log_loss", "fold_accuracy"]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    df = getattr(folds, name)(spark, root)
    assert_same_rows(df, duck(root), getattr(sql, name.upper() + "_SQL"))
