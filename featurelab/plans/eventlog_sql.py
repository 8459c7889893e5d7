"""Reference SQL (DuckDB dialect) stating what the event-log jobs return.

Each constant is a query over views named like the tables; tests run them
with DuckDB and compare with the Spark jobs.  The category expression is
spelt out from the same rule data the jobs use.
"""

from __future__ import annotations

from featurelab.functions.taxonomy import COUNT_BUCKETS, HOUR_BUCKETS, RULES, VISIBLE


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _rule_condition(rule, text: str) -> str:
    return f"regexp_matches({text}, {_quote(rule.regex())})"


def _visible(text: str) -> str:
    return f"(CASE WHEN regexp_matches({text}, {_quote(VISIBLE)}) THEN {text} END)"


def _categorize(text: str) -> str:
    shown = _visible(text)
    whens = "\n".join(f"    WHEN {_rule_condition(r, shown)} THEN {_quote(r.target)}" for r in RULES)
    return f"(CASE WHEN {shown} IS NULL THEN NULL\n{whens}\n    ELSE {shown} END)"


CATEGORIZE_LABELS_SQL = f"""
SELECT label_id, category AS label, {_categorize('category')} AS category FROM label_categories
"""

LABEL_RULE_FLAGS_SQL = "SELECT label_id, category, " + ", ".join(
    f"CASE WHEN coalesce({_rule_condition(r, 'category')}, false)"
    f" THEN 1 ELSE 0 END AS {r.name}" for r in RULES) + " FROM label_categories"

_CATS = f"(SELECT label_id, {_categorize('category')} AS category FROM label_categories)"

LABEL_VALUE_COUNTS_SQL = f"""
SELECT category, count(*) AS n FROM {_CATS} c WHERE category IS NOT NULL GROUP BY category
"""

USED_LABELS_SQL = """
SELECT label_id, category FROM label_categories
WHERE label_id IN (SELECT label_id FROM app_labels)
"""

_APP_LABEL_CATEGORIES = f"""
SELECT al.app_id, al.label_id, c.category FROM app_labels al LEFT JOIN {_CATS} c ON al.label_id = c.label_id
"""

APP_LABEL_CATEGORIES_SQL = _APP_LABEL_CATEGORIES

_EVENT_APP_LABELS = f"""
SELECT ae.event_id, ae.app_id, ae.is_installed, ae.is_active, alc.label_id, alc.category
FROM app_events ae LEFT JOIN ({_APP_LABEL_CATEGORIES}) alc ON ae.app_id = alc.app_id
"""

EVENT_APP_LABELS_SQL = _EVENT_APP_LABELS

_EVENT_APP_COLLAPSE = f"""
SELECT event_id, app_id, max(is_active) AS is_active, max(category) AS category
FROM ({_EVENT_APP_LABELS}) eal GROUP BY event_id, app_id
"""

EVENT_APP_COLLAPSE_SQL = _EVENT_APP_COLLAPSE

ACTIVE_LABEL_RANGE_FLAG_SQL = f"""
SELECT event_id, app_id, label_id,
       CAST(coalesce(CASE WHEN label_id > 1 AND label_id < 94 THEN is_active ELSE 0 END, 0) AS INTEGER) AS game
FROM ({_EVENT_APP_LABELS}) eal
"""

APP_EVENT_ROW_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM app_events) AS app_event_rows,
       (SELECT count(*) FROM app_events WHERE is_active = 1) AS active_app_event_rows,
       (SELECT count(*) FROM ({_EVENT_APP_LABELS}) x) AS labelled_rows,
       (SELECT count(*) FROM ({_EVENT_APP_LABELS}) x WHERE is_active = 1) AS active_labelled_rows
"""

DISTINCT_EVENTS_BY_ACTIVITY_SQL = f"""
SELECT is_active, count(DISTINCT event_id) AS distinct_event_num FROM ({_EVENT_APP_LABELS}) x GROUP BY is_active
"""

_WIDE = f"""
SELECT de.event_id, de.device_id, de.ts, de.longitude, de.latitude, c.app_id, c.is_active, c.category,
       pm.phone_brand, pm.device_model
FROM device_events de
LEFT JOIN ({_EVENT_APP_COLLAPSE}) c ON de.event_id = c.event_id
LEFT JOIN phone_models pm ON de.device_id = pm.device_id
"""

WIDE_EVENT_TABLE_SQL = _WIDE

_PROFILE = f"""
SELECT device_id, count(DISTINCT app_id) AS app_num, count(DISTINCT event_id) AS event_num,
       count(DISTINCT category) AS cate_num, count(DISTINCT device_model) AS model_num
FROM ({_WIDE}) w GROUP BY device_id
"""

DEVICE_PROFILE_SQL = _PROFILE

_COUNTS = f"""
SELECT device_id, category, count(DISTINCT app_id) AS num FROM ({_WIDE}) w GROUP BY device_id, category
"""

DEVICE_CATEGORY_APP_COUNTS_SQL = _COUNTS

DEVICE_CATEGORY_SPREAD_SQL = "SELECT device_id, " + ", ".join(
    f"CASE WHEN category = {_quote(b)} THEN num ELSE 0 END AS {b.lower()}" for b in COUNT_BUCKETS
) + f" FROM ({_COUNTS}) c ORDER BY games DESC"

_PIVOT = "SELECT d.device_id, " + ", ".join(
    f"coalesce(max(CASE WHEN c.category = {_quote(b)} THEN c.num END), 0) AS {b.lower()}" for b in COUNT_BUCKETS
) + f" FROM (SELECT DISTINCT device_id FROM device_events) d LEFT JOIN ({_COUNTS}) c ON d.device_id = c.device_id GROUP BY d.device_id"

DEVICE_CATEGORY_PIVOT_SQL = _PIVOT


def _quartiles(obs: str, keys: str, prefix: str) -> str:
    """Smallest hour reaching q x n observations, per group of ``keys``."""
    return f"""
SELECT {keys},
  CAST(min(CASE WHEN cum >= 0.25 * n THEN hr END) AS INTEGER) AS {prefix}active_25_time,
  CAST(min(CASE WHEN cum >= 0.5 * n THEN hr END) AS INTEGER) AS {prefix}active_50_time,
  CAST(min(CASE WHEN cum >= 0.75 * n THEN hr END) AS INTEGER) AS {prefix}active_75_time
FROM (
  SELECT {keys}, hr, sum(cnt) OVER (PARTITION BY {keys} ORDER BY hr) AS cum,
         sum(cnt) OVER (PARTITION BY {keys}) AS n
  FROM (SELECT {keys}, hour(ts) AS hr, count(*) AS cnt FROM ({obs}) o GROUP BY {keys}, hour(ts)) h
) q GROUP BY {keys}
"""


_ALL_Q = _quartiles("SELECT DISTINCT device_id, ts FROM device_events", "device_id", "all_")
DEVICE_HOUR_QUARTILES_SQL = _ALL_Q

_LONG_Q = _quartiles(f"SELECT DISTINCT device_id, event_id, ts, category FROM ({_WIDE}) w WHERE category IS NOT NULL",
                     "device_id, category", "")
DEVICE_CATEGORY_HOUR_QUARTILES_LONG_SQL = _LONG_Q

_CAT_Q = "SELECT d.device_id, " + ", ".join(
    f"max(CASE WHEN l.category = {_quote(b)} THEN l.active_{q}_time END) AS {b.lower()}_active_{q}_time"
    for b in HOUR_BUCKETS for q in (25, 50, 75)
) + f" FROM (SELECT DISTINCT device_id FROM device_events) d LEFT JOIN ({_LONG_Q}) l ON d.device_id = l.device_id GROUP BY d.device_id"

DEVICE_CATEGORY_HOUR_QUARTILES_SQL = _CAT_Q

_FEATURE_COLS = (["app_num", "event_num", "cate_num", "model_num"]
                 + [f"{b.lower()}_active_{q}_time" for b in HOUR_BUCKETS for q in (25, 50, 75)]
                 + [b.lower() for b in COUNT_BUCKETS]
                 + [f"all_active_{q}_time" for q in (25, 50, 75)])

_FEATURES = "SELECT p.device_id, " + ", ".join(_FEATURE_COLS) + f"""
FROM ({_PROFILE}) p
LEFT JOIN ({_CAT_Q}) cq ON p.device_id = cq.device_id
LEFT JOIN ({_PIVOT}) pv ON p.device_id = pv.device_id
LEFT JOIN ({_ALL_Q}) aq ON p.device_id = aq.device_id
"""

DEVICE_FEATURE_EXPORT_SQL = _FEATURES
FEATURE_CACHE_RESTART_SQL = _FEATURES

AGE_GROUP_CATEGORY_USAGE_SQL = f"""
WITH devices AS (SELECT d.age_group, f.* FROM device_demographics d JOIN ({_FEATURES}) f ON d.device_id = f.device_id),
     uses AS (""" + " UNION ALL ".join(f"SELECT age_group, '{b.lower()}' AS category, coalesce({b.lower()}, 0) > 0 AS used FROM devices" for b in COUNT_BUCKETS) + """),
     overall AS (SELECT category, avg(CAST(used AS INTEGER)) AS share FROM uses GROUP BY category)
SELECT u.age_group, u.category, count(*) AS n_devices, count(*) FILTER (WHERE used) AS n_users, avg(CAST(used AS INTEGER)) AS share,
       CASE WHEN any_value(o.share) > 0 THEN avg(CAST(used AS INTEGER)) / any_value(o.share) END AS lift
FROM uses u JOIN overall o ON u.category = o.category GROUP BY u.age_group, u.category
"""

DEVICE_EVENT_COUNT_PER_ROW_SQL = """
SELECT event_id, device_id, ts, count(*) OVER (PARTITION BY device_id) AS device_event_count FROM device_events
"""

_FLAGS = f"(SELECT * FROM ({LABEL_RULE_FLAGS_SQL}) f)"

_EVENT_TOTALS = f"""
SELECT ae.event_id,
       CAST(sum(coalesce(f.games, 0)) AS BIGINT) AS game_count, CAST(sum(coalesce(f.video, 0)) AS BIGINT) AS video_count,
       CAST(sum(coalesce(f.education, 0)) AS BIGINT) AS edu_count, CAST(sum(coalesce(f.sports, 0)) AS BIGINT) AS sport_count,
       CAST(sum(coalesce(f.music, 0)) AS BIGINT) AS music_count
FROM app_events ae LEFT JOIN app_labels al ON ae.app_id = al.app_id LEFT JOIN {_FLAGS} f ON al.label_id = f.label_id
GROUP BY ae.event_id
"""

EVENT_CATEGORY_TOTALS_SQL = _EVENT_TOTALS

FIRST_EVENT_FEATURES_SQL = f"""
WITH numbered AS (SELECT *, row_number() OVER () AS rn FROM device_events),
     per_device AS (SELECT device_id, count(*) AS counts, arg_min(event_id, rn) AS first_event
                    FROM numbered GROUP BY device_id)
SELECT p.device_id, p.counts, t.game_count, t.video_count, t.edu_count, t.sport_count, t.music_count
FROM per_device p LEFT JOIN ({_EVENT_TOTALS}) t ON p.first_event = t.event_id
"""

_PHONE_FIRST = """
SELECT device_id, arg_min_null(phone_brand, rn) AS phone_brand, arg_min_null(device_model, rn) AS device_model
FROM (SELECT *, row_number() OVER () AS rn FROM phone_models) p GROUP BY device_id
"""

PHONE_FIRST_ROW_SQL = _PHONE_FIRST

_CODES = f"""
SELECT 'phone_brand' AS column_name, v AS value, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT phone_brand AS v FROM ({_PHONE_FIRST}) a WHERE phone_brand IS NOT NULL) b
UNION ALL
SELECT 'device_model', v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER)
FROM (SELECT DISTINCT device_model AS v FROM ({_PHONE_FIRST}) a WHERE device_model IS NOT NULL) b
"""

PHONE_ORDINAL_CODES_SQL = _CODES

TRAINING_TABLE_BUILD_SQL = f"""
WITH spine AS (
  SELECT device_id, 'train' AS split, age_group AS label FROM device_demographics
  UNION ALL SELECT device_id, 'test', NULL FROM scoring_devices),
groups AS (SELECT g, CAST(row_number() OVER (ORDER BY g) - 1 AS INTEGER) AS idx
           FROM (SELECT unnest(['F23-','F24-26','F27-28','F29-32','F33-42','F43+',
                                'M22-','M23-26','M27-28','M29-31','M32-38','M39+']) AS g) x),
codes AS ({_CODES}),
phone AS (
  SELECT f.device_id, b.code AS phone_brand_code, m.code AS device_model_code
  FROM ({_PHONE_FIRST}) f
  LEFT JOIN codes b ON b.column_name = 'phone_brand' AND b.value = f.phone_brand
  LEFT JOIN codes m ON m.column_name = 'device_model' AND m.value = f.device_model),
feat AS ({_FEATURES})
SELECT s.device_id, s.split, s.label, g.idx AS label_index,
       CAST(coalesce(ph.phone_brand_code, -1) AS INTEGER) AS phone_brand_code,
       CAST(coalesce(ph.device_model_code, -1) AS INTEGER) AS device_model_code,
       """ + ", ".join(f"coalesce(CAST(feat.{c} AS DOUBLE), -1.0) AS {c}" for c in _FEATURE_COLS) + """
FROM spine s LEFT JOIN groups g ON s.label = g.g
LEFT JOIN phone ph ON s.device_id = ph.device_id
LEFT JOIN feat ON s.device_id = feat.device_id
"""

EVENT_LOG_INGEST_SQL = f"""
SELECT 'device_events' AS table_name, count(*) AS rows_in, count(*) FILTER (WHERE event_id IS NULL) AS null_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM device_events) d) AS repeated_rows, 0 AS blank_labels
FROM device_events
UNION ALL
SELECT 'app_events', count(*), count(*) FILTER (WHERE event_id IS NULL),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM app_events) d), 0 FROM app_events
UNION ALL
SELECT 'app_labels', count(*), count(*) FILTER (WHERE app_id IS NULL),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM app_labels) d), 0 FROM app_labels
UNION ALL
SELECT 'label_categories', count(*), count(*) FILTER (WHERE label_id IS NULL),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM label_categories) d),
       count(*) FILTER (WHERE category IS NOT NULL AND {_visible('category')} IS NULL) FROM label_categories
UNION ALL
SELECT 'phone_models', count(*), count(*) FILTER (WHERE device_id IS NULL),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM phone_models) d), 0 FROM phone_models
"""

EVENT_LOG_INTEGRITY_SQL = """
SELECT
  (SELECT count(*) FROM app_events WHERE event_id NOT IN (SELECT event_id FROM device_events)) AS orphan_app_event_rows,
  (SELECT count(*) FROM app_events WHERE app_id NOT IN (SELECT app_id FROM app_labels)) AS unlabelled_app_event_rows,
  (SELECT count(*) FROM app_labels WHERE label_id NOT IN (SELECT label_id FROM label_categories)) AS unknown_label_rows,
  (SELECT count(DISTINCT device_id) FROM device_events
    WHERE device_id NOT IN (SELECT device_id FROM phone_models)) AS devices_without_phone,
  (SELECT count(*) FROM (SELECT device_id FROM (SELECT DISTINCT device_id, phone_brand, device_model FROM phone_models) p
    GROUP BY device_id HAVING count(*) > 1) x) AS devices_with_several_phones,
  (SELECT count(*) FROM (SELECT event_id FROM device_events GROUP BY event_id HAVING count(*) > 1) y) AS repeated_event_ids
"""

_MERC = """
SELECT event_id, device_id, 6370997.0 * (radians(longitude) - radians(-180.0)) AS x,
       6370997.0 * (ln(tan(pi() / 4 + radians(latitude) / 2)) - ln(tan(pi() / 4 + radians(-60.0) / 2))) AS y
FROM device_events
WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -60 AND 65
"""

EVENT_MERCATOR_SQL = _MERC

EVENT_MAP_DENSITY_SQL = f"""
SELECT CAST(floor(x / 100000) AS BIGINT) AS cell_x, CAST(floor(y / 100000) AS BIGINT) AS cell_y, count(*) AS n
FROM ({_MERC}) m GROUP BY 1, 2
"""
