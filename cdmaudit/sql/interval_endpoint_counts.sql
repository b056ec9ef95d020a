WITH v AS (
  SELECT cdm_release AS db, CAST(date_trunc('month', visit_start_date) AS DATE) AS s,
         CAST(date_trunc('month', visit_end_date) AS DATE) AS e FROM visit_occurrence
),
ep AS (
  SELECT db, s AS m, true AS is_start FROM v
  UNION ALL SELECT db, e, false FROM v
),
ec AS (
  SELECT db, m, count(*) FILTER (WHERE is_start) AS n_start,
         count(*) FILTER (WHERE NOT is_start AND m IS NOT NULL) AS n_end
  FROM ep GROUP BY db, m
),
months AS (
  SELECT db, m AS date, n_start AS n_start, CASE WHEN n_end > 0 THEN n_end END AS n_end
  FROM ec WHERE n_start > 0
)
SELECT db, date AS month, n_start, n_end FROM months
