SELECT db, 'condition_occurrence' AS "table", variable, n_na, n_total, round_even(n_na / n_total * 100, 3) AS pct_na FROM (SELECT cdm_release AS db, variable, count(*) - count(v) AS n_na, count(*) AS n_total
  FROM (FROM (SELECT cdm_release, COLUMNS(* EXCLUDE (cdm_release))::VARCHAR FROM condition_occurrence)
        UNPIVOT INCLUDE NULLS (v FOR variable IN (COLUMNS(* EXCLUDE (cdm_release)))))
  GROUP BY cdm_release, variable)
UNION ALL
SELECT db, 'drug_exposure' AS "table", variable, n_na, n_total, round_even(n_na / n_total * 100, 3) AS pct_na FROM (SELECT cdm_release AS db, variable, count(*) - count(v) AS n_na, count(*) AS n_total
  FROM (FROM (SELECT cdm_release, COLUMNS(* EXCLUDE (cdm_release))::VARCHAR FROM drug_exposure)
        UNPIVOT INCLUDE NULLS (v FOR variable IN (COLUMNS(* EXCLUDE (cdm_release)))))
  GROUP BY cdm_release, variable)
UNION ALL
SELECT db, 'visit_occurrence' AS "table", variable, n_na, n_total, round_even(n_na / n_total * 100, 3) AS pct_na FROM (SELECT cdm_release AS db, variable, count(*) - count(v) AS n_na, count(*) AS n_total
  FROM (FROM (SELECT cdm_release, COLUMNS(* EXCLUDE (cdm_release))::VARCHAR FROM visit_occurrence)
        UNPIVOT INCLUDE NULLS (v FOR variable IN (COLUMNS(* EXCLUDE (cdm_release)))))
  GROUP BY cdm_release, variable)
UNION ALL
SELECT db, 'observation' AS "table", variable, n_na, n_total, round_even(n_na / n_total * 100, 3) AS pct_na FROM (SELECT cdm_release AS db, variable, count(*) - count(v) AS n_na, count(*) AS n_total
  FROM (FROM (SELECT cdm_release, COLUMNS(* EXCLUDE (cdm_release))::VARCHAR FROM observation)
        UNPIVOT INCLUDE NULLS (v FOR variable IN (COLUMNS(* EXCLUDE (cdm_release)))))
  GROUP BY cdm_release, variable)
UNION ALL
SELECT db, 'measurement' AS "table", variable, n_na, n_total, round_even(n_na / n_total * 100, 3) AS pct_na FROM (SELECT cdm_release AS db, variable, count(*) - count(v) AS n_na, count(*) AS n_total
  FROM (FROM (SELECT cdm_release, COLUMNS(* EXCLUDE (cdm_release))::VARCHAR FROM measurement)
        UNPIVOT INCLUDE NULLS (v FOR variable IN (COLUMNS(* EXCLUDE (cdm_release)))))
  GROUP BY cdm_release, variable)
UNION ALL
SELECT db, 'procedure_occurrence' AS "table", variable, n_na, n_total, round_even(n_na / n_total * 100, 3) AS pct_na FROM (SELECT cdm_release AS db, variable, count(*) - count(v) AS n_na, count(*) AS n_total
  FROM (FROM (SELECT cdm_release, COLUMNS(* EXCLUDE (cdm_release))::VARCHAR FROM procedure_occurrence)
        UNPIVOT INCLUDE NULLS (v FOR variable IN (COLUMNS(* EXCLUDE (cdm_release)))))
  GROUP BY cdm_release, variable)
