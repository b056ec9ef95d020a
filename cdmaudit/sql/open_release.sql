SELECT 'person' AS table_name, cdm_release AS db, count(*) AS n_rows, count(DISTINCT person_id) AS n_persons FROM person GROUP BY cdm_release
UNION ALL
SELECT 'observation_period' AS table_name, cdm_release AS db, count(*) AS n_rows, count(DISTINCT person_id) AS n_persons FROM observation_period GROUP BY cdm_release
UNION ALL
SELECT 'visit_occurrence' AS table_name, cdm_release AS db, count(*) AS n_rows, count(DISTINCT person_id) AS n_persons FROM visit_occurrence GROUP BY cdm_release
UNION ALL
SELECT 'condition_occurrence' AS table_name, cdm_release AS db, count(*) AS n_rows, count(DISTINCT person_id) AS n_persons FROM condition_occurrence GROUP BY cdm_release
UNION ALL
SELECT 'drug_exposure' AS table_name, cdm_release AS db, count(*) AS n_rows, count(DISTINCT person_id) AS n_persons FROM drug_exposure GROUP BY cdm_release
UNION ALL
SELECT 'procedure_occurrence' AS table_name, cdm_release AS db, count(*) AS n_rows, count(DISTINCT person_id) AS n_persons FROM procedure_occurrence GROUP BY cdm_release
UNION ALL
SELECT 'measurement' AS table_name, cdm_release AS db, count(*) AS n_rows, count(DISTINCT person_id) AS n_persons FROM measurement GROUP BY cdm_release
UNION ALL
SELECT 'observation' AS table_name, cdm_release AS db, count(*) AS n_rows, count(DISTINCT person_id) AS n_persons FROM observation GROUP BY cdm_release
UNION ALL
SELECT 'death' AS table_name, cdm_release AS db, count(*) AS n_rows, count(DISTINCT person_id) AS n_persons FROM death GROUP BY cdm_release
UNION ALL
SELECT 'concept' AS table_name, cdm_release AS db, count(*) AS n_rows, CAST(NULL AS BIGINT) AS n_persons FROM concept GROUP BY cdm_release
UNION ALL
SELECT 'concept_relationship' AS table_name, cdm_release AS db, count(*) AS n_rows, CAST(NULL AS BIGINT) AS n_persons FROM concept_relationship GROUP BY cdm_release
UNION ALL
SELECT 'source_to_concept_map' AS table_name, cdm_release AS db, count(*) AS n_rows, CAST(NULL AS BIGINT) AS n_persons FROM source_to_concept_map GROUP BY cdm_release
