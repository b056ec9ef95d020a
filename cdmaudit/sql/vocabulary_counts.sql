SELECT c.db, k.vocabulary_id, CAST(sum(c.n) AS BIGINT) AS n_total_voc
FROM (SELECT cdm_release AS db, drug_concept_id AS id, count(*) AS n FROM drug_exposure GROUP BY cdm_release, drug_concept_id) c
LEFT JOIN concept k ON k.cdm_release = c.db AND k.concept_id = c.id
GROUP BY c.db, k.vocabulary_id
