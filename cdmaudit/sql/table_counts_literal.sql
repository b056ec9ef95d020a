WITH tc AS (
  SELECT cdm_release AS db, 'condition_occurrence' AS "table", count(*) AS n_rec, CASE WHEN count(*) > 0 THEN 1 ELSE 0 END AS n_sub FROM condition_occurrence GROUP BY cdm_release
  UNION ALL
  SELECT cdm_release AS db, 'drug_exposure' AS "table", count(*) AS n_rec, CASE WHEN count(*) > 0 THEN 1 ELSE 0 END AS n_sub FROM drug_exposure GROUP BY cdm_release
  UNION ALL
  SELECT cdm_release AS db, 'visit_occurrence' AS "table", count(*) AS n_rec, CASE WHEN count(*) > 0 THEN 1 ELSE 0 END AS n_sub FROM visit_occurrence GROUP BY cdm_release
  UNION ALL
  SELECT cdm_release AS db, 'observation' AS "table", count(*) AS n_rec, CASE WHEN count(*) > 0 THEN 1 ELSE 0 END AS n_sub FROM observation GROUP BY cdm_release
  UNION ALL
  SELECT cdm_release AS db, 'measurement' AS "table", count(*) AS n_rec, CASE WHEN count(*) > 0 THEN 1 ELSE 0 END AS n_sub FROM measurement GROUP BY cdm_release
  UNION ALL
  SELECT cdm_release AS db, 'procedure_occurrence' AS "table", count(*) AS n_rec, CASE WHEN count(*) > 0 THEN 1 ELSE 0 END AS n_sub FROM procedure_occurrence GROUP BY cdm_release
  UNION ALL
  SELECT DISTINCT cdm_release, 'device_exposure', 0, 0 FROM person
)
SELECT db, "table", n_rec, CAST(n_sub AS BIGINT) AS n_sub FROM tc
