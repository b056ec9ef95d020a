-- Records and subjects per event table in both releases.
WITH events AS (
  SELECT cdm_release AS db, 'condition_occurrence' AS "table", person_id, condition_start_date AS date FROM condition_occurrence
  UNION ALL
  SELECT cdm_release AS db, 'drug_exposure' AS "table", person_id, drug_exposure_start_date AS date FROM drug_exposure
  UNION ALL
  SELECT cdm_release AS db, 'visit_occurrence' AS "table", person_id, visit_start_date AS date FROM visit_occurrence
  UNION ALL
  SELECT cdm_release AS db, 'observation' AS "table", person_id, observation_date AS date FROM observation
  UNION ALL
  SELECT cdm_release AS db, 'measurement' AS "table", person_id, measurement_date AS date FROM measurement
  UNION ALL
  SELECT cdm_release AS db, 'procedure_occurrence' AS "table", person_id, procedure_date AS date FROM procedure_occurrence
),
counts AS (
  SELECT t."table",
    count(*) FILTER (db = '2024.2') AS n_rec_old, count(*) FILTER (db = '2025.1') AS n_rec_new,
    count(DISTINCT person_id) FILTER (db = '2024.2') AS n_sub_old, count(DISTINCT person_id) FILTER (db = '2025.1') AS n_sub_new
  FROM (SELECT DISTINCT "table" FROM events UNION SELECT 'device_exposure') t LEFT JOIN events e ON e."table" = t."table"
  GROUP BY ALL
)
SELECT "table", n_rec_old, n_rec_new, (n_rec_new - n_rec_old) / nullif(n_rec_old, 0) AS rec_change,
  n_sub_old, n_sub_new, (n_sub_new - n_sub_old) / nullif(n_sub_old, 0) AS sub_change,
  n_rec_new < n_rec_old OR n_sub_new < n_sub_old AS shrank
FROM counts
