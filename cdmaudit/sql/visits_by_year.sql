WITH vy AS (
  SELECT c.db, c.visit_concept_id, c.date_visit, CASE WHEN c.n >= 5 THEN c.n END AS n, k.concept_name AS type_visit
  FROM (SELECT cdm_release AS db, visit_concept_id, CAST(year(visit_start_date) AS INTEGER) AS date_visit, count(*) AS n
        FROM visit_occurrence GROUP BY ALL) c
  LEFT JOIN concept k ON k.cdm_release = c.db AND k.concept_id = c.visit_concept_id
)
SELECT * FROM vy
