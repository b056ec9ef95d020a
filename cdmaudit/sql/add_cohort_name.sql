WITH RECURSIVE e AS (
  SELECT DISTINCT cdm_release AS db, concept_id_1 AS a, concept_id_2 AS d
  FROM concept_relationship WHERE relationship_id = 'Subsumes'
),
p(db, a, d, lvl) AS (
  SELECT db, a, d, 1 FROM e
  UNION
  SELECT p.db, p.a, e.d, p.lvl + 1 FROM p JOIN e ON e.db = p.db AND e.a = p.d
),
desc_all AS (SELECT db, a, d FROM p UNION SELECT cdm_release, concept_id, concept_id FROM concept),
spec(cohort_definition_id, concept_id, incl, excl) AS (
  VALUES (1, 40000201, true, false), (1, 40000202, false, true), (2, 40000203, true, false)
),
x AS (
  SELECT DISTINCT d.db, s.cohort_definition_id, d.d AS concept_id, s.excl
  FROM spec s JOIN desc_all d ON d.a = s.concept_id WHERE s.incl OR d.d = s.concept_id
),
dmembers AS (
  SELECT db, cohort_definition_id, concept_id FROM x WHERE NOT excl
  EXCEPT
  SELECT db, cohort_definition_id, concept_id FROM x WHERE excl
),
dev AS (
  SELECT m.db, m.cohort_definition_id, c.person_id, c.condition_start_date AS d
  FROM condition_occurrence c JOIN dmembers m ON m.db = c.cdm_release AND m.concept_id = c.condition_concept_id
),
q AS (
  SELECT ev.db, ev.cohort_definition_id, ev.person_id, ev.d, op.observation_period_end_date AS pe
  FROM dev ev JOIN observation_period op ON op.cdm_release = ev.db AND op.person_id = ev.person_id
  WHERE ev.d IS NOT NULL AND op.observation_period_start_date IS NOT NULL
    AND op.observation_period_end_date IS NOT NULL
    AND ev.d BETWEEN op.observation_period_start_date AND op.observation_period_end_date
),
f AS (SELECT db, cohort_definition_id, person_id, min(d) AS sd FROM q GROUP BY db, cohort_definition_id, person_id),
entries AS (
  SELECT f.db, f.cohort_definition_id, f.person_id AS subject_id, f.sd AS cohort_start_date, max(q.pe) AS cohort_end_date
  FROM f JOIN q ON q.db = f.db AND q.cohort_definition_id = f.cohort_definition_id AND q.person_id = f.person_id AND q.d = f.sd
  GROUP BY f.db, f.cohort_definition_id, f.person_id, f.sd
),
named AS (
  SELECT e.db, CAST(e.cohort_definition_id AS INTEGER) AS cohort_definition_id, s.cohort_name, e.subject_id,
         e.cohort_start_date, e.cohort_end_date
  FROM entries e LEFT JOIN (VALUES (1, 'prostate_cancer'), (2, 'ovarian_cancer')) s(cohort_definition_id, cohort_name)
    ON s.cohort_definition_id = e.cohort_definition_id
)
SELECT * FROM named
