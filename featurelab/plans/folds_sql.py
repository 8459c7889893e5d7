"""Reference SQL (DuckDB dialect) stating what the fold-score jobs return."""

_C = [f"c{i}" for i in range(10)]
_NAMES = ("(SELECT DISTINCT regexp_extract(path, '[^/]*$') AS img, "
          "CASE WHEN regexp_matches(path, '/train/c[0-9]/') THEN CAST(regexp_extract(path, '/train/c([0-9])/', 1) AS INTEGER) END "
          "AS true_class FROM photos)")
_D = "(SELECT DISTINCT * FROM fold_scores)"

FOLD_BLEND_MEAN_SQL = (f"SELECT run_name, img, count(DISTINCT fold) AS n_folds, "
                       + ", ".join(f"avg({c}) AS {c}" for c in _C) + f" FROM {_D} d GROUP BY run_name, img")

FOLD_BLEND_GEOMETRIC_SQL = (f"SELECT run_name, img, count(DISTINCT fold) AS n_folds, " + ", ".join(
    f"CASE WHEN count({c}) = 0 THEN NULL WHEN max(CASE WHEN {c} = 0 THEN 1 ELSE 0 END) = 1 THEN 0.0 "
    f"ELSE exp(avg(CASE WHEN {c} > 0 THEN ln({c}) END)) END AS {c}" for c in _C)
    + f" FROM {_D} d GROUP BY run_name, img")

_ARR = "[" + ", ".join(_C) + "]"

FOLD_LOG_LOSS_SQL = f"""
SELECT run_name, fold, count(*) AS n_rows, avg(-ln(greatest(p, 1e-15))) AS log_loss
FROM (SELECT d.run_name, d.fold, {_ARR}[n.true_class + 1] AS p
      FROM {_D} d JOIN {_NAMES} n ON d.img = n.img WHERE n.true_class IS NOT NULL) x
WHERE p IS NOT NULL GROUP BY run_name, fold
"""

FOLD_ACCURACY_SQL = f"""
SELECT run_name, fold, count(*) AS n_rows,
       avg(CASE WHEN list_position(arr, list_max(arr)) - 1 = true_class THEN 1.0 ELSE 0.0 END) AS accuracy
FROM (SELECT d.run_name, d.fold, {_ARR} AS arr, n.true_class
      FROM {_D} d JOIN {_NAMES} n ON d.img = n.img WHERE n.true_class IS NOT NULL) x
WHERE NOT list_bool_or(list_transform(arr, lambda v: v IS NULL)) GROUP BY run_name, fold
"""

FOLD_SCORE_CHECKS_SQL = f"""
WITH s AS (SELECT *, row_number() OVER (PARTITION BY {', '.join(['run_name', 'fold', 'img'] + _C)}) AS k FROM fold_scores),
known AS (SELECT DISTINCT regexp_extract(path, '[^/]*$') AS img FROM photos)
SELECT run_name, fold, img, reason FROM (
  SELECT run_name, fold, img,
    CASE WHEN {' OR '.join(f'{c} IS NULL' for c in _C)} THEN 'null_probability'
         WHEN {' OR '.join(f'{c} < 0 OR {c} > 1' for c in _C)} THEN 'negative'
         WHEN {' + '.join(_C)} < 0.999 OR {' + '.join(_C)} > 1.001 THEN 'sum_off'
         WHEN img NOT IN (SELECT img FROM known) THEN 'unknown_img'
         WHEN k > 1 THEN 'repeated' END AS reason
  FROM s) x WHERE reason IS NOT NULL
"""
