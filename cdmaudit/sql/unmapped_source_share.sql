WITH labels AS (
  SELECT (SELECT max(cdm_release) FROM person
          WHERE cdm_release < (SELECT max(cdm_release) FROM person)) AS old_db,
         (SELECT max(cdm_release) FROM person) AS new_db
),
dsv AS (
  SELECT db, count(drug_source_value) AS n, count(*) FILTER (WHERE any0) AS n_id0
  FROM (SELECT cdm_release AS db, drug_source_value, bool_or(coalesce(drug_concept_id = 0, false)) AS any0
        FROM drug_exposure GROUP BY cdm_release, drug_source_value) v
  GROUP BY db
)
SELECT db, CAST(n AS VARCHAR) AS label, 'n' AS variable, n FROM dsv WHERE db IN ((SELECT old_db FROM labels), (SELECT new_db FROM labels))
UNION ALL
SELECT db, CASE WHEN n_id0 IS NULL OR n IS NULL OR n = 0 THEN NULL ELSE CAST(n_id0 AS VARCHAR) || ' (' || regexp_replace(printf('%.1f', round_even(100.0 * n_id0 / n, 1)), '\.0$', '') || '%)' END, 'n_id0', n_id0 FROM dsv WHERE db IN ((SELECT old_db FROM labels), (SELECT new_db FROM labels))
