SELECT c.db, k.vocabulary_id, CAST(CASE WHEN sum(c.n) >= 5 THEN sum(c.n) END AS BIGINT) AS n_total_voc
FROM (SELECT cdm_release AS db, procedure_concept_id AS id, count(*) AS n FROM procedure_occurrence GROUP BY cdm_release, procedure_concept_id) c
LEFT JOIN concept k ON k.cdm_release = c.db AND k.concept_id = c.id
GROUP BY c.db, k.vocabulary_id
