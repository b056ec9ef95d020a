WITH labels AS (
  SELECT (SELECT max(cdm_release) FROM person
          WHERE cdm_release < (SELECT max(cdm_release) FROM person)) AS old_db,
         (SELECT max(cdm_release) FROM person) AS new_db
),
tc AS (
  SELECT cdm_release AS db, 'condition_occurrence' AS "table", count(*) AS n_rec, count(DISTINCT person_id) AS n_sub FROM condition_occurrence GROUP BY cdm_release
  UNION ALL
  SELECT cdm_release AS db, 'drug_exposure' AS "table", count(*) AS n_rec, count(DISTINCT person_id) AS n_sub FROM drug_exposure GROUP BY cdm_release
  UNION ALL
  SELECT cdm_release AS db, 'visit_occurrence' AS "table", count(*) AS n_rec, count(DISTINCT person_id) AS n_sub FROM visit_occurrence GROUP BY cdm_release
  UNION ALL
  SELECT cdm_release AS db, 'observation' AS "table", count(*) AS n_rec, count(DISTINCT person_id) AS n_sub FROM observation GROUP BY cdm_release
  UNION ALL
  SELECT cdm_release AS db, 'measurement' AS "table", count(*) AS n_rec, count(DISTINCT person_id) AS n_sub FROM measurement GROUP BY cdm_release
  UNION ALL
  SELECT cdm_release AS db, 'procedure_occurrence' AS "table", count(*) AS n_rec, count(DISTINCT person_id) AS n_sub FROM procedure_occurrence GROUP BY cdm_release
  UNION ALL
  SELECT DISTINCT cdm_release, 'device_exposure', 0, 0 FROM person
)
SELECT db, "table", n_rec, n_sub FROM tc WHERE db IN ((SELECT old_db FROM labels), (SELECT new_db FROM labels))
