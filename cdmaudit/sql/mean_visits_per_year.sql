WITH labels AS (
  SELECT (SELECT max(cdm_release) FROM person
          WHERE cdm_release < (SELECT max(cdm_release) FROM person)) AS old_db,
         (SELECT max(cdm_release) FROM person) AS new_db
),
vy AS (
  SELECT c.db, c.visit_concept_id, c.date_visit, CASE WHEN c.n >= 5 THEN c.n END AS n, k.concept_name AS type_visit
  FROM (SELECT cdm_release AS db, visit_concept_id, CAST(year(visit_start_date) AS INTEGER) AS date_visit, count(*) AS n
        FROM visit_occurrence GROUP BY ALL) c
  LEFT JOIN concept k ON k.cdm_release = c.db AND k.concept_id = c.visit_concept_id
)
SELECT db, type_visit, CAST(CASE WHEN count(n) = count(*) THEN floor(avg(n)) END AS BIGINT) AS mean_visits_per_year
FROM vy WHERE db IN ((SELECT old_db FROM labels), (SELECT new_db FROM labels)) GROUP BY db, type_visit
