SELECT c.db, k.vocabulary_id, CAST(sum(c.n) AS BIGINT) AS n_total_source_voc
FROM (SELECT cdm_release AS db, condition_source_concept_id AS id, count(*) AS n FROM condition_occurrence GROUP BY cdm_release, condition_source_concept_id) c
LEFT JOIN concept k ON k.cdm_release = c.db AND k.concept_id = c.id
GROUP BY c.db, k.vocabulary_id
