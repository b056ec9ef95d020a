WITH RECURSIVE labels AS (
  SELECT (SELECT max(cdm_release) FROM person
          WHERE cdm_release < (SELECT max(cdm_release) FROM person)) AS old_db,
         (SELECT max(cdm_release) FROM person) AS new_db
),
e AS (
  SELECT DISTINCT cdm_release AS db, concept_id_1 AS a, concept_id_2 AS d
  FROM concept_relationship WHERE relationship_id = 'Subsumes'
),
p(db, a, d, lvl) AS (
  SELECT db, a, d, 1 FROM e
  UNION
  SELECT p.db, p.a, e.d, p.lvl + 1 FROM p JOIN e ON e.db = p.db AND e.a = p.d
),
below AS (SELECT DISTINCT db, a, d FROM p),
roots AS (
  SELECT cdm_release AS db, concept_id AS a, concept_class_id AS cls,
         CASE concept_class_id WHEN 'ICD10 Chapter' THEN 'icd_chapter'
              WHEN 'ICD10 SubChapter' THEN 'icd_subchapter' ELSE 'atc3' END AS set_kind,
         CASE WHEN concept_class_id = 'ATC 3rd' THEN 'ATC ' || concept_name
              ELSE '[' || concept_code || '] ' || concept_name END AS set_name
  FROM concept WHERE concept_class_id IN ('ICD10 Chapter', 'ICD10 SubChapter', 'ATC 3rd')
),
std AS (SELECT cdm_release AS db, concept_id FROM concept WHERE standard_concept = 'S'),
members AS (
  SELECT r.db, r.set_kind, r.set_name, m.concept_id_2 AS concept_id
  FROM roots r JOIN below b ON b.db = r.db AND b.a = r.a
  JOIN concept_relationship m ON m.cdm_release = r.db AND m.concept_id_1 = b.d AND m.relationship_id = 'Maps to'
  WHERE r.cls <> 'ATC 3rd'
  UNION ALL
  SELECT r.db, r.set_kind, r.set_name, b.d FROM roots r JOIN below b ON b.db = r.db AND b.a = r.a
  WHERE r.cls = 'ATC 3rd'
),
code_lists AS (
  SELECT DISTINCT x.db, x.set_kind, x.set_name, x.concept_id
  FROM members x JOIN std s ON s.db = x.db AND s.concept_id = x.concept_id
),
sets AS (
  SELECT * FROM code_lists
  WHERE (set_kind = 'icd_chapter' AND (contains(set_name, '[VI]') OR contains(set_name, '[XV]') OR contains(set_name, '[XVI]'))) OR
       (set_kind = 'icd_subchapter' AND (contains(set_name, '[I20-I25]') OR contains(set_name, '[I26-I28]') OR contains(set_name, '[I30-I52]') OR contains(set_name, '[I60-I69]') OR contains(set_name, '[I70-I79]') OR contains(set_name, '[I80-I89]') OR contains(set_name, '[F30-F38]') OR contains(set_name, '[N17-N19]'))) OR
       (set_kind = 'atc3' AND (contains(set_name, 'HYPNOTICS AND SEDATIVES') OR contains(set_name, 'ANTIDEPRESSANTS') OR contains(set_name, 'ANXIOLYTICS')))
),
ev AS (
  SELECT s.db, s.set_name AS cohort_name, x.person_id, x.d
  FROM (SELECT cdm_release AS db, person_id, condition_concept_id AS concept_id, condition_start_date AS d FROM condition_occurrence
        UNION ALL
        SELECT cdm_release, person_id, drug_concept_id, drug_exposure_start_date FROM drug_exposure) x
  JOIN sets s ON s.db = x.db AND s.concept_id = x.concept_id
),
q AS (
  SELECT ev.db, ev.cohort_name, ev.person_id, ev.d, op.observation_period_end_date AS pe
  FROM ev ev JOIN observation_period op ON op.cdm_release = ev.db AND op.person_id = ev.person_id
  WHERE ev.d IS NOT NULL AND op.observation_period_start_date IS NOT NULL
    AND op.observation_period_end_date IS NOT NULL
    AND ev.d BETWEEN op.observation_period_start_date AND op.observation_period_end_date
),
f AS (SELECT db, cohort_name, person_id, min(d) AS sd FROM q GROUP BY db, cohort_name, person_id),
entries AS (
  SELECT f.db, f.cohort_name, f.person_id AS subject_id, f.sd AS cohort_start_date, max(q.pe) AS cohort_end_date
  FROM f JOIN q ON q.db = f.db AND q.cohort_name = f.cohort_name AND q.person_id = f.person_id AND q.d = f.sd
  GROUP BY f.db, f.cohort_name, f.person_id, f.sd
),
cm AS (
  SELECT db, cohort_name, CAST(year(cohort_start_date) AS INTEGER) AS cohort_start_date, count(*) AS n0
  FROM entries GROUP BY db, cohort_name, year(cohort_start_date)
),
cmm AS (SELECT db, cohort_name, cohort_start_date, CASE WHEN n0 >= 5 THEN n0 END AS n FROM cm WHERE db IN ((SELECT old_db FROM labels), (SELECT new_db FROM labels)))
SELECT 'medication' AS panel, * FROM cmm WHERE contains(lower(cohort_name), 'atc')
UNION ALL SELECT 'perinatal', * FROM cmm WHERE contains(cohort_name, 'Pregnancy') OR contains(cohort_name, 'perinatal')
UNION ALL SELECT 'cardiovascular', * FROM cmm
  WHERE contains(cohort_name, 'heart') OR contains(cohort_name, 'veins') OR contains(cohort_name, 'arteries')
UNION ALL SELECT 'nervous_renal', * FROM cmm WHERE contains(cohort_name, 'nervous') OR contains(cohort_name, 'renal')
