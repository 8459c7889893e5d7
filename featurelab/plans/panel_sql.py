"""Reference SQL (DuckDB dialect) stating what the panel jobs return."""

from __future__ import annotations

from featurelab.plans.panel import (DOUBLE_COLUMNS, FEATURES, INT_COLUMNS, NUMERIC_FEATURES, TEXT_ATTRIBUTES,
                                    TEXT_FEATURES)
from featurelab.sources.tables import PANEL_ATTRIBUTES, PRODUCT_COLUMNS

_ATTRS = [n for n, _ in PANEL_ATTRIBUTES]
_INT = r"'^-?[0-9]+$'"
_DEC = r"'^-?[0-9]+(\.[0-9]+)?$'"


def _typed(c: str) -> str:
    if c not in TEXT_ATTRIBUTES:
        return c
    t = f"(CASE WHEN trim({c}) = '' OR upper(trim({c})) = 'NA' THEN NULL ELSE trim({c}) END)"
    if c in INT_COLUMNS:
        return f"(CASE WHEN regexp_matches({t}, {_INT}) THEN TRY_CAST({t} AS INTEGER) END) AS {c}"
    if c in DOUBLE_COLUMNS:
        return f"(CASE WHEN regexp_matches({t}, {_DEC}) THEN TRY_CAST({t} AS DOUBLE) END) AS {c}"
    return f"{t} AS {c}"


def _typed_select(table: str, with_flags: bool) -> str:
    cols = [_typed(c) for c in _ATTRS] + (PRODUCT_COLUMNS if with_flags else [])
    return f"SELECT {', '.join(cols)} FROM {table}"


_TYPED = _typed_select("bank_panel", True)
PANEL_INGEST_SQL = _TYPED
PANEL_SNAPSHOT_MONTH_SQL = f"SELECT * FROM ({_TYPED}) t WHERE fecha_dato = DATE '2026-05-28'"

PANEL_NON_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{c}' AS column_name, count({c}) AS non_null, count(*) AS rows "
    f"FROM ({_typed_select(table, table == 'bank_panel')}) t"
    for table in ("bank_panel", "panel_test")
    for c in _ATTRS + (PRODUCT_COLUMNS if table == "bank_panel" else []))

PANEL_DISTINCT_VALUES_SQL = "SELECT column_name, CAST(rank AS INTEGER) AS rank, value, n_distinct FROM (" + \
    "SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY value) AS rank, " \
    "count(*) OVER (PARTITION BY column_name) AS n_distinct FROM (" + " UNION ALL ".join(
        f"SELECT DISTINCT '{c}' AS column_name, {c} AS value FROM bank_panel WHERE {c} IS NOT NULL"
        for c in TEXT_ATTRIBUTES) + ") d) r WHERE rank <= 500"

_NUMERIC = list(INT_COLUMNS) + list(DOUBLE_COLUMNS) + PRODUCT_COLUMNS
PANEL_DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean, "
    f"CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min, "
    f"quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max "
    f"FROM (SELECT CAST({c} AS DOUBLE) AS v FROM ({_TYPED}) t) x" for c in _NUMERIC)

PANEL_BAD_TOKEN_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, fecha_dato, ncodpers, renta FROM {t} "
    f"WHERE renta IS NOT NULL AND NOT regexp_matches(trim(renta), {_DEC})" for t in ("bank_panel", "panel_test"))


def _clean(c: str) -> str:
    t = f"trim({c})"
    missing = f"({c} IS NULL OR {t} = '' OR {t} = 'NA')"
    if c in NUMERIC_FEATURES:
        return f"(CASE WHEN NOT {missing} AND regexp_matches({t}, {_DEC}) THEN CAST({t} AS DOUBLE) ELSE -99.0 END) AS {c}"
    return f"(CASE WHEN {missing} THEN '-99' ELSE {t} END) AS {c}"


_CLEAN = (f"SELECT 'train' AS source, fecha_dato, ncodpers, row_number() OVER () - 1 AS row_index, "
          f"{', '.join(_clean(c) for c in FEATURES)} FROM bank_panel "
          f"UNION ALL SELECT 'test', fecha_dato, ncodpers, NULL, {', '.join(_clean(c) for c in FEATURES)} FROM panel_test")
PANEL_FEATURE_CLEAN_SQL = f"SELECT source, fecha_dato, ncodpers, {', '.join(FEATURES)} FROM ({_CLEAN}) c"

_CODES = ("SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code "
          "FROM (" + " UNION ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM ({_CLEAN}) c" for c in TEXT_FEATURES)
          + ") d")
PANEL_SHARED_ENCODE_SQL = _CODES


def _feature_value(c: str) -> str:
    if c in TEXT_FEATURES:
        return f"(SELECT CAST(code AS DOUBLE) FROM codes k WHERE k.column_name = '{c}' AND k.value = c.{c})"
    return f"c.{c}"


_MATRIX = (f"WITH codes AS ({_CODES}) SELECT source, fecha_dato, ncodpers, row_index, "
           f"[{', '.join(_feature_value(c) for c in FEATURES)}] AS features FROM ({_CLEAN}) c")
PANEL_FEATURE_MATRIX_SQL = f"SELECT source, fecha_dato, ncodpers, features FROM ({_MATRIX}) m"

PANEL_TRAINING_TAIL_SQL = f"""
WITH m AS ({_MATRIX}),
t AS (SELECT row_number() OVER () - 1 AS row_index,
             [{', '.join(f'CAST(coalesce({c}, 0) AS INTEGER)' for c in PRODUCT_COLUMNS)}] AS targets FROM bank_panel)
SELECT m.row_index, m.ncodpers, m.features, t.targets FROM m JOIN t ON m.row_index = t.row_index
WHERE m.source = 'train' AND m.row_index >= (SELECT count(*) FROM bank_panel) - 600000
"""

_LAST = ("SELECT ncodpers, " + ", ".join(f"arg_max_null({c}, rn) AS {c}" for c in ["fecha_dato", "segmento"] + PRODUCT_COLUMNS)
         + " FROM (SELECT *, row_number() OVER () AS rn FROM bank_panel) p GROUP BY ncodpers")
PANEL_LAST_SNAPSHOT_SQL = _LAST

_OWNED = ("SELECT ncodpers, list_filter([" + ", ".join(f"CASE WHEN {c} = 1 THEN '{c}' END" for c in PRODUCT_COLUMNS)
          + f"], lambda x: x IS NOT NULL) AS owned FROM ({_LAST}) l")
OWNED_PRODUCTS_SQL = _OWNED

_PRODUCTS = "(SELECT * FROM (VALUES " + ", ".join(f"({i}, '{c}')" for i, c in enumerate(PRODUCT_COLUMNS)) + ") v(idx, name))"

POPULAR_PRODUCT_RECOMMENDATIONS_SQL = f"""
WITH last AS ({_LAST}),
owned AS ({_OWNED}),
cust AS (SELECT ncodpers, trim(segmento) AS seg FROM last),
long AS (SELECT c.seg, p.idx, p.name, CASE WHEN list_contains(o.owned, p.name) THEN 1.0 ELSE 0.0 END AS has
         FROM cust c JOIN owned o ON c.ncodpers = o.ncodpers CROSS JOIN {_PRODUCTS} p),
share AS (SELECT seg, idx, name, avg(has) AS s FROM long GROUP BY seg, idx, name),
test AS (SELECT DISTINCT ncodpers, trim(segmento) AS seg FROM panel_test),
cand AS (SELECT t.ncodpers, p.idx, p.name, coalesce(sh.s, 0.0) AS s
         FROM test t CROSS JOIN {_PRODUCTS} p
         LEFT JOIN share sh ON sh.seg IS NOT DISTINCT FROM t.seg AND sh.idx = p.idx
         LEFT JOIN owned o ON o.ncodpers = t.ncodpers
         WHERE o.owned IS NULL OR NOT list_contains(o.owned, p.name)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ncodpers ORDER BY s DESC, idx) AS r FROM cand)
SELECT t.ncodpers, coalesce(string_agg(r.name, ' ' ORDER BY r.r), '') AS added_products
FROM (SELECT DISTINCT ncodpers FROM panel_test) t LEFT JOIN ranked r ON r.ncodpers = t.ncodpers AND r.r <= 7
GROUP BY t.ncodpers
"""
