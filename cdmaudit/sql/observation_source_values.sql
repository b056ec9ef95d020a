WITH oc AS (
  SELECT cdm_release AS db, observation_source_value, observation_concept_id AS obs_concept_id, count(*) AS n
  FROM observation GROUP BY cdm_release, observation_source_value, observation_concept_id
),
osv AS (
  SELECT oc.db, oc.observation_source_value, oc.obs_concept_id, CASE WHEN oc.n >= 5 THEN oc.n END AS n,
         k.concept_id AS source_concept_id, k.concept_name AS source_concept_name,
         r.concept_id_2 AS concept_relationship_target_concept_id,
         m.target_concept_id AS source_to_concept_map_target_concept_id
  FROM oc
  LEFT JOIN concept k ON k.cdm_release = oc.db AND k.concept_code = oc.observation_source_value
  LEFT JOIN concept_relationship r ON r.cdm_release = oc.db AND r.concept_id_1 = k.concept_id AND r.relationship_id = 'Maps to'
  LEFT JOIN (SELECT * FROM source_to_concept_map ) m
    ON m.cdm_release = oc.db AND m.source_code = oc.observation_source_value
)
SELECT * FROM osv
