SELECT cdm_release AS db, measurement_concept_id, CASE WHEN count(*) >= 5 THEN count(*) END AS n
FROM measurement GROUP BY cdm_release, measurement_concept_id
