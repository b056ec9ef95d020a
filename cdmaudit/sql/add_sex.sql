SELECT op.cdm_release AS db, op.observation_period_id, op.person_id,
       CASE WHEN p.person_id IS NULL THEN NULL ELSE CASE WHEN p.gender_concept_id = 8507 THEN 'Male' WHEN p.gender_concept_id = 8532 THEN 'Female' ELSE 'None' END END AS sex
FROM observation_period op LEFT JOIN person p ON p.cdm_release = op.cdm_release AND p.person_id = op.person_id
