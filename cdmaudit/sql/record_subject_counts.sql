SELECT cdm_release AS db, drug_type_concept_id, count(*) AS n_rec, count(DISTINCT person_id) AS n_sub
FROM drug_exposure GROUP BY cdm_release, drug_type_concept_id
