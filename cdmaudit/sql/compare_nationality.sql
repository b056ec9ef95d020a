WITH labels AS (
  SELECT (SELECT max(cdm_release) FROM person
          WHERE cdm_release < (SELECT max(cdm_release) FROM person)) AS old_db,
         (SELECT max(cdm_release) FROM person) AS new_db
),
nat AS (
  SELECT p.cdm_release AS db, o.value_as_string AS nationality, count(*) AS n0
  FROM person p LEFT JOIN (SELECT * FROM observation WHERE observation_concept_id = 4087925) o
    ON o.cdm_release = p.cdm_release AND o.person_id = p.person_id
  GROUP BY p.cdm_release, o.value_as_string
),
on_ AS (SELECT db, nationality, CASE WHEN n0 >= 5 THEN n0 END AS n FROM nat),
o AS (SELECT * FROM on_ WHERE db = (SELECT old_db FROM labels)),
nw AS (SELECT * FROM on_ WHERE db = (SELECT new_db FROM labels))
SELECT coalesce(o.nationality, nw.nationality) AS nationality,
       CASE WHEN o.n IS NOT NULL THEN CAST(o.n AS VARCHAR) WHEN o.db IS NOT NULL THEN '<5' END AS n_old, CASE WHEN nw.n IS NOT NULL THEN CAST(nw.n AS VARCHAR) WHEN nw.db IS NOT NULL THEN '<5' END AS n_new
FROM o FULL JOIN nw ON o.nationality IS NOT DISTINCT FROM nw.nationality
ORDER BY nw.n DESC NULLS LAST
