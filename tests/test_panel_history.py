"""Monthly panel loads, month-to-month changes and the recommendation back-test."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from featurelab.plans import panel, panel_history, panel_history_sql, panel_loads
from featurelab.sources.tables import PRODUCT_COLUMNS, SCHEMAS, read_table
from tests.oracle import assert_same_rows, duck


def _panel(spark, rows):
    """Panel rows from (month, customer, names of held products), other columns null."""
    schema = SCHEMAS["bank_panel"]
    made = [tuple(dt.date.fromisoformat(m) if n == "fecha_dato" else c if n == "ncodpers"
                  else int(n in held) if n in PRODUCT_COLUMNS else None for n in schema.fieldNames())
            for m, c, held in rows]
    return spark.createDataFrame(made, schema)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_monthly_changes_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same_rows(panel_history.product_monthly_changes(spark, root), duck(root),
                     panel_history_sql.PRODUCT_MONTHLY_CHANGES_SQL)


def test_monthly_changes_skip_missing_months(spark, tmp_path):
    a = PRODUCT_COLUMNS[0]
    rows = [("2026-01-28", 1, []), ("2026-02-28", 1, [a]), ("2026-02-28", 1, [a]), ("2026-04-28", 1, [a]),
            ("2026-05-28", 1, []), ("2026-04-28", 2, [a])]
    _panel(spark, rows).write.parquet(str(tmp_path / "bank_panel.parquet"))
    got = panel_history.product_monthly_changes(spark, str(tmp_path)).where(F.col("product") == a).collect()
    assert {str(r.fecha_dato): (r.holders, r.added, r.dropped) for r in got} == {
        "2026-01-28": (0, 0, 0), "2026-02-28": (1, 1, 0), "2026-04-28": (2, 0, 0), "2026-05-28": (0, 0, 1)}


def test_delivery_replaces_only_its_month(spark, tmp_path):
    a, b = PRODUCT_COLUMNS[:2]
    store = str(tmp_path / "store")

    def held():
        rows = panel_loads.read_store(spark, store).select("fecha_dato", "ncodpers", panel.owned_array().alias("o"))
        return sorted((str(r.fecha_dato), r.ncodpers, r.o) for r in rows.collect())

    assert held() == []
    january = _panel(spark, [("2026-01-28", 1, [a]), ("2026-01-28", 1, [a])])
    february = _panel(spark, [("2026-02-28", 1, [a]), ("2026-02-28", 2, [])])
    panel_loads.load_deliveries(spark, [("2026-02-28", february), ("2026-01-28", january)], store)
    first = panel_loads.load_month(_panel(spark, [("2026-02-28", 1, [b])]), "2026-02-28", store)
    want = [("2026-01-28", 1, [a]), ("2026-01-28", 1, [a]), ("2026-02-28", 1, [b])]
    assert held() == want
    panel_loads.load_month(_panel(spark, [("2026-02-28", 1, [b])]), "2026-02-28", store)
    assert held() == want
    # A load that stops midway has no success mark: the rows before it stay readable, and a new run completes it.
    stopped = panel_loads.load_month(_panel(spark, [("2026-02-28", 9, [])]), "2026-02-28", store)
    os.remove(os.path.join(stopped, "_SUCCESS"))
    assert stopped != first and held() == want
    panel_loads.load_month(_panel(spark, [("2026-02-28", 9, [])]), "2026-02-28", store)
    assert held() == want[:2] + [("2026-02-28", 9, [])]


def test_delivery_with_another_month_fails(spark, tmp_path):
    store = str(tmp_path / "store")
    with pytest.raises(Exception, match="another month"):
        panel_loads.load_month(_panel(spark, [("2026-01-28", 1, []), ("2026-02-28", 1, [])]), "2026-01-28", store)
    assert panel_loads.read_store(spark, store).count() == 0


def test_average_precision_golden(spark):
    rows = spark.createDataFrame([(1, ["a", "c", "b"], ["a", "b"]), (2, ["a"], []), (3, [], ["a"])],
                                 "id int, recommended array<string>, added array<string>")
    got = {r.id: r.ap for r in rows.select("id", panel_history.average_precision(
        F.col("recommended"), F.col("added")).alias("ap")).collect()}
    assert abs(got[1] - (1 + 2 / 3) / 2) < 1e-12 and got[2] is None and got[3] == 0.0


def test_backtest_uses_only_earlier_months(spark, sf001, tmp_path, monkeypatch):
    quick = panel.holding_forest(trees=2)
    monkeypatch.setattr(panel, "holding_forest", lambda: quick)
    rows = read_table(spark, sf001, "bank_panel").coalesce(1)
    last = rows.agg(F.max("fecha_dato")).first()[0]
    flipped = rows.withColumns({c: F.when(F.col("fecha_dato") == last, 1 - F.coalesce(F.col(c), F.lit(0)))
                               .otherwise(F.col(c)).cast("int") for c in PRODUCT_COLUMNS})
    results = []
    for name, table in (("given", rows), ("flipped", flipped)):
        table.write.parquet(str(tmp_path / name / "bank_panel.parquet"))
        got = panel_history.recommendation_backtest(spark, str(tmp_path / name)).collect()
        results.append({r.ncodpers: r for r in got})
    given, changed = results
    assert len(given) == rows.where(F.col("fecha_dato") == last).select("ncodpers").distinct().count()
    assert {k: r.recommended for k, r in given.items()} == {k: r.recommended for k, r in changed.items()}
    assert {k: r.added for k, r in given.items()} != {k: r.added for k, r in changed.items()}
    assert all((r.average_precision is None) == (r.added == []) for r in given.values())


def test_recommendations_from_given_locations(spark, sf001, tmp_path, monkeypatch):
    quick = panel.holding_forest(trees=2)
    monkeypatch.setattr(panel, "holding_forest", lambda: quick)
    rows = read_table(spark, sf001, "bank_panel").coalesce(1)
    customers = read_table(spark, sf001, "panel_test")
    full = customers.join(rows.select("ncodpers"), "ncodpers", "left_semi").agg(F.min("ncodpers")).first()[0]
    # One customer is made to hold every product, so nothing is left to recommend.
    rows = rows.withColumns({c: F.when(F.col("ncodpers") == full, 1).otherwise(F.col(c)) for c in PRODUCT_COLUMNS})
    places = {"panel_path": str(tmp_path / "panel"), "test_path": str(tmp_path / "customers")}
    rows.write.parquet(places["panel_path"])
    customers.write.parquet(places["test_path"])
    got = panel.product_recommendations(spark, "", str(tmp_path / "out"), folds=2, **places).collect()
    names = {r.ncodpers: r.added_products for r in got}
    assert len(names) == len(got) == customers.select("ncodpers").distinct().count()
    assert names.pop(full) == "" and all(len(n.split()) == 7 or n == "" for n in names.values())
    assert any(f.startswith("recommendations_") for f in os.listdir(tmp_path / "out"))


def test_stored_model_recommends_to_new_customers(spark, sf001, tmp_path, monkeypatch):
    quick = panel.holding_forest(trees=10)
    monkeypatch.setattr(panel, "holding_forest", lambda: quick)
    model = str(tmp_path / "run")
    want = {r.ncodpers: r.added_products for r in panel.product_recommendations(spark, sf001, model, folds=2).collect()}
    monkeypatch.setattr(panel, "holding_forest", None)  # training again would fail
    first = panel.product_stored_model_recommendations(spark, sf001, model)
    assert {r.ncodpers: r.added_products for r in first.collect()} == want
    # A snapshot of fewer customers, one of whom has a value that the stored codes lack and one of whom bought the first choice.
    rows, customers = read_table(spark, sf001, "bank_panel").coalesce(1), read_table(spark, sf001, "panel_test")
    buyer = customers.join(rows, "ncodpers", "left_semi").agg(F.min("ncodpers")).first()[0]
    bought = want[buyer].split()[0]
    rows.withColumn(bought, F.when(F.col("ncodpers") == buyer, 1).otherwise(F.col(bought)).cast("int")).write.parquet(str(tmp_path / "bank_panel.parquet"))
    some = customers.where(F.col("ncodpers") % 2 == buyer % 2)
    other = some.where(F.col("ncodpers") != buyer).agg(F.min("ncodpers")).first()[0]
    some.withColumn("nomprov", F.when(F.col("ncodpers") == other, "A NEW PLACE").otherwise(F.col("nomprov"))).write.parquet(str(tmp_path / "panel_test.parquet"))
    got = {r.ncodpers: r.added_products for r in panel.product_stored_model_recommendations(spark, str(tmp_path), model).collect()}
    assert len(got) == some.select("ncodpers").distinct().count()
    assert got[buyer].split()[:6] == want[buyer].split()[1:] and bought not in got[buyer]
    assert all(names == want[k] for k, names in got.items() if k not in (buyer, other))
