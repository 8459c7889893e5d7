"""Reference SQL (DuckDB dialect) of the month-to-month panel jobs."""

from __future__ import annotations

from featurelab.sources.tables import PRODUCT_COLUMNS

PRODUCT_MONTHLY_CHANGES_SQL = f"""
WITH held AS (
  SELECT DISTINCT fecha_dato, ncodpers, unnest([{', '.join(f"'{c}'" for c in PRODUCT_COLUMNS)}]) AS product,
         unnest([{', '.join(f'coalesce({c} = 1, false)' for c in PRODUCT_COLUMNS)}]) AS now
  FROM bank_panel),
steps AS (
  SELECT *, lag(now) OVER (PARTITION BY ncodpers, product ORDER BY fecha_dato) AS before FROM held)
SELECT fecha_dato, product, count(*) FILTER (now) AS holders, count(*) FILTER (now AND NOT before) AS added,
       count(*) FILTER (before AND NOT now) AS dropped
FROM steps GROUP BY fecha_dato, product
"""
