WITH labels AS (
  SELECT (SELECT max(cdm_release) FROM person
          WHERE cdm_release < (SELECT max(cdm_release) FROM person)) AS old_db,
         (SELECT max(cdm_release) FROM person) AS new_db
),
oc AS (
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
),
o AS (SELECT * FROM osv WHERE db = (SELECT old_db FROM labels)),
nw AS (SELECT * FROM osv WHERE db = (SELECT new_db FROM labels)),
u AS (
  SELECT nw.observation_source_value, nw.source_concept_name, nw.obs_concept_id, nw.n AS n_new, CAST(NULL AS BIGINT) AS n_old, 'added' AS issue
  FROM nw WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.observation_source_value IS NOT DISTINCT FROM nw.observation_source_value)
  UNION ALL
  SELECT o.observation_source_value, o.source_concept_name, o.obs_concept_id, NULL, o.n, 'removed'
  FROM o WHERE NOT EXISTS (SELECT 1 FROM nw WHERE o.observation_source_value IS NOT DISTINCT FROM nw.observation_source_value)
  UNION ALL
  SELECT o.observation_source_value, o.source_concept_name, o.obs_concept_id, nw.n, o.n, 'decreased n'
  FROM o JOIN nw ON o.observation_source_value IS NOT DISTINCT FROM nw.observation_source_value WHERE nw.n < o.n
)
SELECT * FROM u WHERE n_new >= 10 OR n_old >= 10
ORDER BY CASE issue WHEN 'added' THEN 0 WHEN 'removed' THEN 1 ELSE 2 END,
         CASE WHEN issue = 'added' THEN n_new ELSE n_old END DESC NULLS LAST
