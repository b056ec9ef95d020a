SELECT cdm_release AS db, measurement_type_concept_id, CASE WHEN value_as_number IS NULL THEN NULL WHEN value_as_number = 0 THEN 'zero value' ELSE 'non-zero value' END AS value_class, count(*) AS n
FROM measurement GROUP BY ALL
