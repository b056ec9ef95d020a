WITH labels AS (
  SELECT max(cdm_release) AS new_db, (SELECT max(cdm_release) FROM person WHERE cdm_release < (SELECT max(cdm_release) FROM person)) AS old_db
  FROM person
),
m AS (
  SELECT DISTINCT cdm_release AS db, source_vocabulary_id AS v, source_code AS code,
         trim(regexp_replace(lower(source_code_description), '\s+', ' ', 'g')) AS txt
  FROM source_to_concept_map
),
gone AS (SELECT * FROM m WHERE db = (SELECT old_db FROM labels) AND NOT EXISTS (
  SELECT 1 FROM m x WHERE x.db = (SELECT new_db FROM labels) AND x.v = m.v AND x.code = m.code)),
come AS (SELECT * FROM m WHERE db = (SELECT new_db FROM labels) AND NOT EXISTS (
  SELECT 1 FROM m x WHERE x.db = (SELECT old_db FROM labels) AND x.v = m.v AND x.code = m.code)),
g AS (SELECT *, list_distinct([txt[i:i+2] FOR i IN range(1, length(txt) - 1)]) AS pieces FROM gone WHERE length(txt) >= 3),
c AS (SELECT *, list_distinct([txt[i:i+2] FOR i IN range(1, length(txt) - 1)]) AS pieces FROM come WHERE length(txt) >= 3),
s AS (
  SELECT g.v, g.code AS a, c.code AS b,
         max(len(list_intersect(g.pieces, c.pieces)) / len(list_distinct(list_concat(g.pieces, c.pieces)))) AS score
  FROM g JOIN c ON g.v = c.v GROUP BY ALL
)
SELECT v AS source_vocabulary_id, a AS source_code_old, b AS source_code_new, score FROM s WHERE score >= 0.5
