WITH by_concept AS (
  SELECT DISTINCT cdm_release AS db, concept_id_1 AS src, concept_id_2 AS target
  FROM concept_relationship WHERE relationship_id = 'Maps to' AND concept_id_2 <> 0
),
by_code AS (
  SELECT cdm_release AS db, source_code AS src, target_concept_id AS target FROM source_to_concept_map WHERE target_concept_id <> 0
  UNION
  SELECT c.cdm_release, c.concept_code, m.target FROM concept c JOIN by_concept m ON m.db = c.cdm_release AND m.src = c.concept_id
),
rec AS (
  SELECT 'condition_occurrence' AS t, cdm_release AS db, condition_concept_id AS c,
         EXISTS (SELECT 1 FROM by_concept m WHERE m.db = r.cdm_release AND m.src = r.condition_source_concept_id) AS traced,
         EXISTS (SELECT 1 FROM by_concept m WHERE m.db = r.cdm_release AND m.src = r.condition_source_concept_id AND m.target = r.condition_concept_id) AS agrees
  FROM condition_occurrence r
  UNION ALL
  SELECT 'drug_exposure', cdm_release, drug_concept_id,
         EXISTS (SELECT 1 FROM by_code m WHERE m.db = r.cdm_release AND m.src = r.drug_source_value),
         EXISTS (SELECT 1 FROM by_code m WHERE m.db = r.cdm_release AND m.src = r.drug_source_value AND m.target = r.drug_concept_id)
  FROM drug_exposure r
  UNION ALL
  SELECT 'observation', cdm_release, observation_concept_id,
         EXISTS (SELECT 1 FROM by_code m WHERE m.db = r.cdm_release AND m.src = r.observation_source_value),
         EXISTS (SELECT 1 FROM by_code m WHERE m.db = r.cdm_release AND m.src = r.observation_source_value AND m.target = r.observation_concept_id)
  FROM observation r
)
SELECT db, t AS "table", count(*) AS n_rec, count(*) FILTER (agrees) AS n_agree,
       count(*) FILTER (traced AND coalesce(c, 0) = 0) AS n_missed,
       count(*) FILTER (traced AND NOT agrees AND coalesce(c, 0) <> 0) AS n_other,
       count(*) FILTER (NOT traced AND coalesce(c, 0) = 0) AS n_unmapped,
       count(*) FILTER (NOT traced AND coalesce(c, 0) <> 0) AS n_untraced
FROM rec GROUP BY db, t
