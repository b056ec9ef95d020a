WITH RECURSIVE e AS (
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
)
SELECT * FROM code_lists
