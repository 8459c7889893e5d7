"""Reference SQL (DuckDB dialect) stating what the series jobs return."""

_ORDERED = """
SELECT event_id, user_id, ts, value,
       count(*) OVER w AS following, avg(value) OVER w AS next_mean
FROM events
WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id, value NULLS LAST ROWS BETWEEN 1 FOLLOWING AND 1 FOLLOWING)
"""

FORWARD_VALUE_MEAN_SQL = f"""
SELECT event_id, user_id, ts, value, CASE WHEN following < 1 THEN 0.0 ELSE next_mean END AS target FROM ({_ORDERED}) o
"""

FORECAST_PERSISTENCE_ERROR_SQL = f"""
WITH r AS (SELECT user_id, value, next_mean AS target FROM ({_ORDERED}) o
           WHERE following >= 1 AND value IS NOT NULL AND next_mean IS NOT NULL)
SELECT user_id, count(*) AS n_rows, avg((value - target) * (value - target)) AS mse FROM r WHERE user_id IS NOT NULL GROUP BY user_id
UNION ALL
SELECT NULL, count(*), avg((value - target) * (value - target)) FROM r HAVING count(*) > 0
"""
