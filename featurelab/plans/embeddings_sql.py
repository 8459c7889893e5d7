"""Reference SQL (DuckDB dialect) stating what the embedding statistics return."""

EMBEDDING_ELEMENT_STATS_SQL = """
SELECT label, count(x) AS n_elements, avg(x) AS mean, stddev_pop(x) AS std
FROM (SELECT label, unnest(CASE WHEN embedding IS NULL THEN [NULL] ELSE embedding END) AS x FROM embeddings) e
GROUP BY label
"""

EMBEDDING_HISTOGRAM_SQL = """
WITH e AS (SELECT label, CAST(unnest(embedding) AS DOUBLE) AS x FROM embeddings WHERE embedding IS NOT NULL),
c AS (SELECT label, CAST(least(floor((x + 1.0) / (2.0 / 30)), 29) AS INTEGER) AS bin, count(*) AS n
      FROM e WHERE x BETWEEN -1.0 AND 1.0 GROUP BY 1, 2),
g AS (SELECT DISTINCT label FROM embeddings WHERE embedding IS NOT NULL),
b AS (SELECT label, CAST(unnest(range(30)) AS INTEGER) AS bin FROM g)
SELECT b.label, b.bin, -1.0 + b.bin * (2.0 / 30) AS lo, coalesce(c.n, 0) AS n
FROM b LEFT JOIN c ON b.label IS NOT DISTINCT FROM c.label AND b.bin = c.bin
"""
