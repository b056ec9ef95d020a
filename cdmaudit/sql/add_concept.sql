WITH c AS (
  SELECT cdm_release AS db, procedure_concept_id, count(*) AS n FROM procedure_occurrence
  GROUP BY cdm_release, procedure_concept_id
)
SELECT c.db, c.procedure_concept_id, c.n, k.concept_name, k.vocabulary_id
FROM c LEFT JOIN concept k ON k.cdm_release = c.db AND k.concept_id = c.procedure_concept_id
