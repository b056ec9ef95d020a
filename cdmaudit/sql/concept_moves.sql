WITH labels AS (
  SELECT max(cdm_release) AS new_db, (SELECT max(cdm_release) FROM person WHERE cdm_release < (SELECT max(cdm_release) FROM person)) AS old_db
  FROM person
),
rec AS (
  SELECT DISTINCT 'condition_occurrence' AS t, cdm_release AS db, condition_occurrence_id AS id, condition_concept_id AS c, person_id FROM condition_occurrence
  UNION ALL SELECT DISTINCT 'drug_exposure', cdm_release, drug_exposure_id, drug_concept_id, person_id FROM drug_exposure
  UNION ALL SELECT DISTINCT 'visit_occurrence', cdm_release, visit_occurrence_id, visit_concept_id, person_id FROM visit_occurrence
  UNION ALL SELECT DISTINCT 'observation', cdm_release, observation_id, observation_concept_id, person_id FROM observation
  UNION ALL SELECT DISTINCT 'measurement', cdm_release, measurement_id, measurement_concept_id, person_id FROM measurement
  UNION ALL SELECT DISTINCT 'procedure_occurrence', cdm_release, procedure_occurrence_id, procedure_concept_id, person_id FROM procedure_occurrence
),
moved AS (
  SELECT o.t, o.c AS c_old, n.c AS c_new, count(*) AS n_rec, count(DISTINCT n.person_id) AS n_sub
  FROM rec o JOIN rec n ON o.t = n.t AND o.id = n.id
  WHERE o.db = (SELECT old_db FROM labels) AND n.db = (SELECT new_db FROM labels) AND o.c IS DISTINCT FROM n.c
  GROUP BY ALL
)
SELECT t AS "table", c_old AS concept_id_old, a.concept_name AS concept_name_old, c_new AS concept_id_new, b.concept_name AS concept_name_new,
       CASE WHEN n_rec >= 5 THEN n_rec END AS n_rec, CASE WHEN n_sub >= 5 THEN n_sub END AS n_sub
FROM moved
LEFT JOIN concept a ON a.concept_id = c_old AND a.cdm_release = (SELECT old_db FROM labels)
LEFT JOIN concept b ON b.concept_id = c_new AND b.cdm_release = (SELECT new_db FROM labels)
