WITH rec AS (
  SELECT 'condition_occurrence' AS t, 'Condition' AS own, cdm_release AS db, condition_concept_id AS c FROM condition_occurrence
  UNION ALL SELECT 'drug_exposure', 'Drug', cdm_release, drug_concept_id FROM drug_exposure
  UNION ALL SELECT 'visit_occurrence', 'Visit', cdm_release, visit_concept_id FROM visit_occurrence
  UNION ALL SELECT 'observation', 'Observation', cdm_release, observation_concept_id FROM observation
  UNION ALL SELECT 'measurement', 'Measurement', cdm_release, measurement_concept_id FROM measurement
  UNION ALL SELECT 'procedure_occurrence', 'Procedure', cdm_release, procedure_concept_id FROM procedure_occurrence
),
j AS (
  SELECT rec.*, k.concept_id, k.standard_concept, k.domain_id, coalesce(c, 0) <> 0 AS mapped
  FROM rec LEFT JOIN concept k ON k.cdm_release = rec.db AND k.concept_id = rec.c
)
SELECT db, t AS "table", count(*) AS n_rec, count(*) FILTER (NOT mapped) AS n_unmapped,
       count(*) FILTER (mapped AND concept_id IS NULL) AS n_unknown,
       count(*) FILTER (mapped AND concept_id IS NOT NULL AND standard_concept IS DISTINCT FROM 'S') AS n_not_standard,
       count(*) FILTER (mapped AND concept_id IS NOT NULL AND domain_id IS DISTINCT FROM own) AS n_other_domain
FROM j GROUP BY db, t
