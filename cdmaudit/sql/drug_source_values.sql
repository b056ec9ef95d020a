WITH dsv AS (
  SELECT db, count(drug_source_value) AS n, count(*) FILTER (WHERE any0) AS n_id0
  FROM (SELECT cdm_release AS db, drug_source_value, bool_or(coalesce(drug_concept_id = 0, false)) AS any0
        FROM drug_exposure GROUP BY cdm_release, drug_source_value) v
  GROUP BY db
)
SELECT * FROM dsv
