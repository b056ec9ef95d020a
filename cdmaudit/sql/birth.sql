WITH pp AS (
  SELECT p.cdm_release AS db, p.person_id, p.year_of_birth, CASE WHEN p.gender_concept_id = 8507 THEN 'Male' WHEN p.gender_concept_id = 8532 THEN 'Female' ELSE 'None' END AS sex,
         CAST(date_trunc('month', op.observation_period_start_date) AS DATE) AS s,
         CAST(date_trunc('month', op.observation_period_end_date) AS DATE) AS e
  FROM person p LEFT JOIN observation_period op
    ON op.cdm_release = p.cdm_release AND op.person_id = p.person_id
)
SELECT db, year_of_birth, sex, CASE WHEN count(*) >= 5 THEN count(*) END AS n FROM pp GROUP BY db, year_of_birth, sex
