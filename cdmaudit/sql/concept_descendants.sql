WITH RECURSIVE e AS (
  SELECT DISTINCT cdm_release AS db, concept_id_1 AS a, concept_id_2 AS d
  FROM concept_relationship WHERE relationship_id = 'Subsumes'
),
p(db, a, d, lvl) AS (
  SELECT db, a, d, 1 FROM e
  UNION
  SELECT p.db, p.a, e.d, p.lvl + 1 FROM p JOIN e ON e.db = p.db AND e.a = p.d
)
SELECT db, a AS ancestor_concept_id, d AS descendant_concept_id,
       CAST(min(lvl) AS INTEGER) AS min_levels_of_separation, CAST(max(lvl) AS INTEGER) AS max_levels_of_separation
FROM p GROUP BY db, a, d
UNION ALL
SELECT DISTINCT cdm_release, concept_id, concept_id, 0, 0 FROM concept
