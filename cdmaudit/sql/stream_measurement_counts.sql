SELECT cdm_release AS db, measurement_concept_id, count(*) AS n_rec, count(DISTINCT person_id) AS n_sub
FROM measurement GROUP BY cdm_release, measurement_concept_id
