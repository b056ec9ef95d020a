WITH nat AS (
  SELECT p.cdm_release AS db, o.value_as_string AS nationality, count(*) AS n0
  FROM person p LEFT JOIN (SELECT * FROM observation WHERE observation_concept_id = 4087925) o
    ON o.cdm_release = p.cdm_release AND o.person_id = p.person_id
  GROUP BY p.cdm_release, o.value_as_string
)
SELECT db, nationality, CASE WHEN n0 >= 5 THEN n0 END AS n FROM nat
