SELECT cdm_release AS db, condition_type_concept_id, CAST(year(condition_start_date) AS INTEGER) AS year, count(*) AS n
FROM condition_occurrence GROUP BY cdm_release, condition_type_concept_id, year(condition_start_date)
