WITH labels AS (
  SELECT (SELECT max(cdm_release) FROM person
          WHERE cdm_release < (SELECT max(cdm_release) FROM person)) AS old_db,
         (SELECT max(cdm_release) FROM person) AS new_db
),
pp AS (
  SELECT p.cdm_release AS db, p.person_id, p.year_of_birth, CASE WHEN p.gender_concept_id = 8507 THEN 'Male' WHEN p.gender_concept_id = 8532 THEN 'Female' ELSE 'None' END AS sex,
         CAST(date_trunc('month', op.observation_period_start_date) AS DATE) AS s,
         CAST(date_trunc('month', op.observation_period_end_date) AS DATE) AS e
  FROM person p LEFT JOIN observation_period op
    ON op.cdm_release = p.cdm_release AND op.person_id = p.person_id
),
ep AS (
  SELECT db, s AS m, true AS is_start FROM pp
  UNION ALL SELECT db, e, false FROM pp
),
ec AS (
  SELECT db, m, count(*) FILTER (WHERE is_start) AS n_start,
         count(*) FILTER (WHERE NOT is_start AND m IS NOT NULL) AS n_end
  FROM ep GROUP BY db, m
),
months AS (
  SELECT db, m AS date, n_start AS n_start, CASE WHEN n_end > 0 THEN n_end END AS n_end
  FROM ec WHERE n_start > 0
),
om AS (SELECT db, date, CASE WHEN n_start >= 5 THEN n_start END AS n_start, CASE WHEN n_end >= 5 THEN n_end END AS n_end FROM months WHERE db IN ((SELECT old_db FROM labels), (SELECT new_db FROM labels)))
SELECT date, db, 'n_start' AS obs_date, n_start AS n FROM om
UNION ALL
SELECT date, db, 'n_end', n_end FROM om
