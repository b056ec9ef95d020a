WITH id0 AS (
  SELECT cdm_release AS db, drug_source_value, drug_type_concept_id, CASE WHEN count(*) >= 5 THEN count(*) END AS n
  FROM drug_exposure WHERE drug_concept_id = 0 GROUP BY cdm_release, drug_source_value, drug_type_concept_id
)
SELECT * FROM id0
