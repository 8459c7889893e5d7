"""Model jobs: probability laws, calibration, constant targets and ranking."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from featurelab.operators import shared_forest
from featurelab.operators.shared_forest import target_probabilities
from featurelab.plans import demographics, panel
from featurelab.sources.tables import PRODUCT_COLUMNS, read_table


def test_holding_probabilities_laws(spark, sf001):
    train = panel.training_tail(spark, sf001)
    scored = target_probabilities(train, panel.holding_forest()(train)).select("probs", "targets").collect()
    n = len(scored)
    for i in range(len(PRODUCT_COLUMNS)):
        share = sum(r.targets[i] for r in scored) / n
        assert all(0.0 <= r.probs[i] <= 1.0 for r in scored)
        assert abs(sum(r.probs[i] for r in scored) / n - share) < 1e-9
        if share in (0.0, 1.0):
            assert all(r.probs[i] == share for r in scored)


def test_holding_probabilities_ignore_input_order(spark, sf001):
    train = panel.training_tail(spark, sf001)
    found = []
    for given in (train, train.repartition(5).orderBy(F.rand(3))):
        scored = target_probabilities(train, panel.holding_forest(trees=12)(given))
        found.append({r.row_index: r.probs for r in scored.select("row_index", "probs").collect()})
    assert found[0] == found[1]


def test_shared_forest_serves_every_target(spark, tmp_path):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(2000, 4))
    y = np.stack([x[:, 0] > 0, x[:, 1] > 0.5, x[:, 2] < 0, np.zeros(2000, bool)], axis=1).astype(int)
    df = spark.createDataFrame([(i, x[i].tolist(), y[i].tolist()) for i in range(2000)], "id int, features array<double>, targets array<int>")
    forest = shared_forest.fit_shared_forest(df, "id", 4, trees=60)
    got = {r.id: r.probs for r in target_probabilities(df, forest).collect()}
    for i in range(3):  # holders score clearly above the others for each of the targets
        p = np.array([got[k][i] for k in range(2000)])
        order = np.argsort(p)
        assert y[order[-400:], i].mean() > 0.9 and y[order[:400], i].mean() < 0.1
    shared_forest.save_forest(forest, str(tmp_path / "m"), codes=df.select("id"))
    again, codes = shared_forest.load_forest(spark, str(tmp_path / "m"), "codes")
    assert {r.id: r.probs for r in target_probabilities(df, again).collect()} == got and codes.count() == 2000
    assert shared_forest.load_forest(spark, str(tmp_path / "none")) is None
    none = shared_forest.fit_shared_forest(df.limit(0), "id", 4, trees=60)
    assert target_probabilities(df.limit(1), none).first().probs == [0.0] * 4


def test_recommend_top_k_golden(spark):
    scores = spark.createDataFrame([(1, [0.9, 0.5, 0.5, 0.1]), (2, [0.9, 0.5, 0.5, 0.1]), (3, [0.9, 0.5, 0.5, 0.1])],
                                   "ncodpers bigint, scores array<double>")
    owned = spark.createDataFrame([(1, ["a"]), (3, ["a", "b", "c", "d"])], "ncodpers bigint, owned array<string>")
    got = {r.ncodpers: r.added_products for r in panel.recommend_top_k(scores, owned, 2, ["a", "b", "c", "d"]).collect()}
    assert got == {1: "b c", 2: "a b", 3: ""}


def test_cross_validation_shape(spark, sf001):
    train = panel.training_tail(spark, sf001)
    rows = {r.fold: r for r in panel.cross_validate_holdings(train, 3, panel.holding_forest(trees=3)).collect()}
    n = train.count()
    assert [rows[f].n_rows for f in (1, 2, 3)] == [n // 3 + (1 if f < n % 3 else 0) for f in range(3)]
    assert rows[0].n_rows == n
    assert abs(rows[0].accuracy - sum(rows[f].accuracy for f in (1, 2, 3)) / 3) < 1e-12


def test_demographic_scores_and_importance(spark, sf001):
    table, features, models = demographics.fit_demographic_model(spark, sf001, rounds=5, depth=3)
    scored = demographics.class_probabilities(table, models).where("split = 'test'").collect()
    assert scored and all(abs(sum(r.probs) - 1) < 1e-9 and len(r.probs) == 12 for r in scored)
    (model,) = models.collect()
    assert len(features) == len(model.gain) == 43 and sum(model.gain) > 0


def test_demographic_queries(spark, sf0001):
    rows = {r.age_group: r for r in demographics.demographic_model_validation(spark, sf0001).collect()}
    labelled = read_table(spark, sf0001, "device_demographics").count()
    whole = rows.pop("all")
    assert whole.n_devices == sum(r.n_devices for r in rows.values()) == math.ceil(0.3 * labelled)
    for name in ("log_loss", "accuracy"):
        assert abs(sum(r[name] * r.n_devices for r in rows.values()) / whole.n_devices - whole[name]) < 1e-9
    assert 0 < whole.log_loss <= math.log(12) + 1e-9  # no worse than knowing nothing
    ranked = demographics.demographic_feature_importance(spark, sf0001).collect()
    assert sorted(r.rank for r in ranked) == list(range(1, 44)) and abs(sum(r.importance for r in ranked) - 1) < 1e-9
