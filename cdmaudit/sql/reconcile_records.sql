-- Records of each event table kept, changed, dropped or added between the releases.
SELECT 'condition_occurrence' AS "table", count(o.id) AS n_old, count(n.id) AS n_new,
  count(*) FILTER (o.id = n.id AND o.r = n.r) AS n_unchanged, count(*) FILTER (o.id = n.id AND o.r <> n.r) AS n_changed,
  count(*) FILTER (n.id IS NULL) AS n_dropped,
  count(*) FILTER (n.id IS NULL AND o.person_id NOT IN (SELECT person_id FROM person WHERE cdm_release = '2025.1' AND person_id IS NOT NULL)) AS n_dropped_person,
  count(*) FILTER (o.id IS NULL) AS n_added,
  count(*) FILTER (o.id IS NULL AND n.date <= (SELECT max(condition_start_date) FROM condition_occurrence WHERE cdm_release = '2024.2')) AS n_late
FROM (SELECT DISTINCT id, person_id, date, r FROM (SELECT condition_occurrence_id AS id, person_id, condition_start_date AS date, to_json(x) AS r FROM (SELECT * EXCLUDE cdm_release FROM condition_occurrence WHERE cdm_release = '2024.2') x)) o
FULL JOIN (SELECT DISTINCT id, person_id, date, r FROM (SELECT condition_occurrence_id AS id, person_id, condition_start_date AS date, to_json(x) AS r FROM (SELECT * EXCLUDE cdm_release FROM condition_occurrence WHERE cdm_release = '2025.1') x)) n ON o.id = n.id
UNION ALL
SELECT 'drug_exposure' AS "table", count(o.id) AS n_old, count(n.id) AS n_new,
  count(*) FILTER (o.id = n.id AND o.r = n.r) AS n_unchanged, count(*) FILTER (o.id = n.id AND o.r <> n.r) AS n_changed,
  count(*) FILTER (n.id IS NULL) AS n_dropped,
  count(*) FILTER (n.id IS NULL AND o.person_id NOT IN (SELECT person_id FROM person WHERE cdm_release = '2025.1' AND person_id IS NOT NULL)) AS n_dropped_person,
  count(*) FILTER (o.id IS NULL) AS n_added,
  count(*) FILTER (o.id IS NULL AND n.date <= (SELECT max(drug_exposure_start_date) FROM drug_exposure WHERE cdm_release = '2024.2')) AS n_late
FROM (SELECT DISTINCT id, person_id, date, r FROM (SELECT drug_exposure_id AS id, person_id, drug_exposure_start_date AS date, to_json(x) AS r FROM (SELECT * EXCLUDE cdm_release FROM drug_exposure WHERE cdm_release = '2024.2') x)) o
FULL JOIN (SELECT DISTINCT id, person_id, date, r FROM (SELECT drug_exposure_id AS id, person_id, drug_exposure_start_date AS date, to_json(x) AS r FROM (SELECT * EXCLUDE cdm_release FROM drug_exposure WHERE cdm_release = '2025.1') x)) n ON o.id = n.id
UNION ALL
SELECT 'visit_occurrence' AS "table", count(o.id) AS n_old, count(n.id) AS n_new,
  count(*) FILTER (o.id = n.id AND o.r = n.r) AS n_unchanged, count(*) FILTER (o.id = n.id AND o.r <> n.r) AS n_changed,
  count(*) FILTER (n.id IS NULL) AS n_dropped,
  count(*) FILTER (n.id IS NULL AND o.person_id NOT IN (SELECT person_id FROM person WHERE cdm_release = '2025.1' AND person_id IS NOT NULL)) AS n_dropped_person,
  count(*) FILTER (o.id IS NULL) AS n_added,
  count(*) FILTER (o.id IS NULL AND n.date <= (SELECT max(visit_start_date) FROM visit_occurrence WHERE cdm_release = '2024.2')) AS n_late
FROM (SELECT DISTINCT id, person_id, date, r FROM (SELECT visit_occurrence_id AS id, person_id, visit_start_date AS date, to_json(x) AS r FROM (SELECT * EXCLUDE cdm_release FROM visit_occurrence WHERE cdm_release = '2024.2') x)) o
FULL JOIN (SELECT DISTINCT id, person_id, date, r FROM (SELECT visit_occurrence_id AS id, person_id, visit_start_date AS date, to_json(x) AS r FROM (SELECT * EXCLUDE cdm_release FROM visit_occurrence WHERE cdm_release = '2025.1') x)) n ON o.id = n.id
UNION ALL
SELECT 'observation' AS "table", count(o.id) AS n_old, count(n.id) AS n_new,
  count(*) FILTER (o.id = n.id AND o.r = n.r) AS n_unchanged, count(*) FILTER (o.id = n.id AND o.r <> n.r) AS n_changed,
  count(*) FILTER (n.id IS NULL) AS n_dropped,
  count(*) FILTER (n.id IS NULL AND o.person_id NOT IN (SELECT person_id FROM person WHERE cdm_release = '2025.1' AND person_id IS NOT NULL)) AS n_dropped_person,
  count(*) FILTER (o.id IS NULL) AS n_added,
  count(*) FILTER (o.id IS NULL AND n.date <= (SELECT max(observation_date) FROM observation WHERE cdm_release = '2024.2')) AS n_late
FROM (SELECT DISTINCT id, person_id, date, r FROM (SELECT observation_id AS id, person_id, observation_date AS date, to_json(x) AS r FROM (SELECT * EXCLUDE cdm_release FROM observation WHERE cdm_release = '2024.2') x)) o
FULL JOIN (SELECT DISTINCT id, person_id, date, r FROM (SELECT observation_id AS id, person_id, observation_date AS date, to_json(x) AS r FROM (SELECT * EXCLUDE cdm_release FROM observation WHERE cdm_release = '2025.1') x)) n ON o.id = n.id
UNION ALL
SELECT 'measurement' AS "table", count(o.id) AS n_old, count(n.id) AS n_new,
  count(*) FILTER (o.id = n.id AND o.r = n.r) AS n_unchanged, count(*) FILTER (o.id = n.id AND o.r <> n.r) AS n_changed,
  count(*) FILTER (n.id IS NULL) AS n_dropped,
  count(*) FILTER (n.id IS NULL AND o.person_id NOT IN (SELECT person_id FROM person WHERE cdm_release = '2025.1' AND person_id IS NOT NULL)) AS n_dropped_person,
  count(*) FILTER (o.id IS NULL) AS n_added,
  count(*) FILTER (o.id IS NULL AND n.date <= (SELECT max(measurement_date) FROM measurement WHERE cdm_release = '2024.2')) AS n_late
FROM (SELECT DISTINCT id, person_id, date, r FROM (SELECT measurement_id AS id, person_id, measurement_date AS date, to_json(x) AS r FROM (SELECT * EXCLUDE cdm_release FROM measurement WHERE cdm_release = '2024.2') x)) o
FULL JOIN (SELECT DISTINCT id, person_id, date, r FROM (SELECT measurement_id AS id, person_id, measurement_date AS date, to_json(x) AS r FROM (SELECT * EXCLUDE cdm_release FROM measurement WHERE cdm_release = '2025.1') x)) n ON o.id = n.id
UNION ALL
SELECT 'procedure_occurrence' AS "table", count(o.id) AS n_old, count(n.id) AS n_new,
  count(*) FILTER (o.id = n.id AND o.r = n.r) AS n_unchanged, count(*) FILTER (o.id = n.id AND o.r <> n.r) AS n_changed,
  count(*) FILTER (n.id IS NULL) AS n_dropped,
  count(*) FILTER (n.id IS NULL AND o.person_id NOT IN (SELECT person_id FROM person WHERE cdm_release = '2025.1' AND person_id IS NOT NULL)) AS n_dropped_person,
  count(*) FILTER (o.id IS NULL) AS n_added,
  count(*) FILTER (o.id IS NULL AND n.date <= (SELECT max(procedure_date) FROM procedure_occurrence WHERE cdm_release = '2024.2')) AS n_late
FROM (SELECT DISTINCT id, person_id, date, r FROM (SELECT procedure_occurrence_id AS id, person_id, procedure_date AS date, to_json(x) AS r FROM (SELECT * EXCLUDE cdm_release FROM procedure_occurrence WHERE cdm_release = '2024.2') x)) o
FULL JOIN (SELECT DISTINCT id, person_id, date, r FROM (SELECT procedure_occurrence_id AS id, person_id, procedure_date AS date, to_json(x) AS r FROM (SELECT * EXCLUDE cdm_release FROM procedure_occurrence WHERE cdm_release = '2025.1') x)) n ON o.id = n.id
