WITH labels AS (
  SELECT (SELECT max(cdm_release) FROM person
          WHERE cdm_release < (SELECT max(cdm_release) FROM person)) AS old_db,
         (SELECT max(cdm_release) FROM person) AS new_db
),
id0 AS (
  SELECT cdm_release AS db, drug_source_value, drug_type_concept_id, CASE WHEN count(*) >= 5 THEN count(*) END AS n
  FROM drug_exposure WHERE drug_concept_id = 0 GROUP BY cdm_release, drug_source_value, drug_type_concept_id
),
idn AS (
  SELECT cdm_release AS db, drug_type_concept_id, CASE WHEN count(*) >= 5 THEN count(*) END AS n_rec
  FROM drug_exposure WHERE drug_concept_id <> 0 GROUP BY cdm_release, drug_type_concept_id
),
a AS (SELECT db, CAST(CASE WHEN count(n) = count(*) THEN sum(n) END AS BIGINT) AS n, count(*) FILTER (WHERE n IS NULL) AS m FROM id0 WHERE db IN ((SELECT old_db FROM labels), (SELECT new_db FROM labels)) GROUP BY db),
b AS (SELECT db, CAST(CASE WHEN count(n_rec) = count(*) THEN sum(n_rec) END AS BIGINT) AS n, count(*) FILTER (WHERE n_rec IS NULL) AS m FROM idn WHERE db IN ((SELECT old_db FROM labels), (SELECT new_db FROM labels)) GROUP BY db),
t AS (SELECT coalesce(a.db, b.db) AS db, a.n AS n0, b.n AS n1, a.m AS m0, b.m AS m1, a.n + b.n AS n_tot FROM a FULL JOIN b ON a.db = b.db)
SELECT db, 'id=0' AS drug_concept_id, n0 AS n, n_tot, CASE WHEN n0 IS NULL OR n_tot IS NULL OR n_tot = 0 THEN NULL ELSE CAST(n0 AS VARCHAR) || ' (' || regexp_replace(printf('%.1f', round_even(100.0 * n0 / n_tot, 1)), '\.0$', '') || '%)' END AS label FROM t
UNION ALL
SELECT db, 'id', n1, n_tot, CASE WHEN n1 IS NULL OR n_tot IS NULL OR n_tot = 0 THEN NULL ELSE CAST(n1 AS VARCHAR) || ' (' || regexp_replace(printf('%.1f', round_even(100.0 * n1 / n_tot, 1)), '\.0$', '') || '%)' END FROM t
