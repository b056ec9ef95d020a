WITH RECURSIVE below(db, root, id) AS (
  SELECT DISTINCT cdm_release, r, r FROM concept, (VALUES (40000201), (40000203)) roots(r)
  UNION
  SELECT b.db, b.root, l.concept_id_2 FROM below b
  JOIN concept_relationship l ON l.cdm_release = b.db AND l.concept_id_1 = b.id AND l.relationship_id = 'Subsumes'
),
diagnosis AS (
  SELECT DISTINCT b.db, b.root, c.person_id, c.condition_start_date AS d
  FROM condition_occurrence c JOIN below b ON b.db = c.cdm_release AND b.id = c.condition_concept_id
),
valid AS (
  SELECT cdm_release AS db, person_id, observation_period_start_date AS s, observation_period_end_date AS e
  FROM observation_period WHERE observation_period_end_date >= observation_period_start_date
),
islands AS (
  SELECT db, person_id, day, day - CAST(row_number() OVER (PARTITION BY db, person_id ORDER BY day) AS INTEGER) AS island
  FROM (SELECT DISTINCT db, person_id, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS day FROM valid)
),
eras AS (SELECT db, person_id, min(day) AS s, max(day) AS e FROM islands GROUP BY db, person_id, island),
entry AS (
  SELECT x.db, x.root, x.person_id, x.d, eras.e FROM diagnosis x
  JOIN eras ON eras.db = x.db AND eras.person_id = x.person_id AND x.d BETWEEN eras.s AND eras.e AND x.d - eras.s >= 365
),
accepted AS (
  SELECT 1 AS cohort, * FROM entry WHERE root = 40000201 AND 2 <= (
    SELECT count(*) FROM diagnosis f
    WHERE f.db = entry.db AND f.root = 40000201 AND f.person_id = entry.person_id AND f.d - entry.d BETWEEN 0 AND 365)
  UNION ALL
  SELECT 2, * FROM entry WHERE root = 40000203 AND EXISTS (
    SELECT 1 FROM visit_occurrence v
    WHERE v.cdm_release = entry.db AND v.visit_concept_id = 40000012 AND v.person_id = entry.person_id
      AND v.visit_start_date - entry.d BETWEEN -30 AND 365)
)
SELECT db, CAST(cohort AS INTEGER) AS cohort_definition_id, person_id AS subject_id, min(d) AS cohort_start_date,
       arg_min(e, d) AS cohort_end_date
FROM accepted GROUP BY db, cohort, person_id
