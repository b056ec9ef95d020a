SELECT db, variable, n_na, n_total, n_na / n_total * 100 AS pct_na FROM (SELECT cdm_release AS db, variable, count(*) - count(v) AS n_na, count(*) AS n_total
  FROM (FROM (SELECT cdm_release, COLUMNS(* EXCLUDE (cdm_release))::VARCHAR FROM drug_exposure)
        UNPIVOT INCLUDE NULLS (v FOR variable IN (COLUMNS(* EXCLUDE (cdm_release)))))
  GROUP BY cdm_release, variable)
