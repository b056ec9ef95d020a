WITH idn AS (
  SELECT cdm_release AS db, drug_type_concept_id, CASE WHEN count(*) >= 5 THEN count(*) END AS n_rec
  FROM drug_exposure WHERE drug_concept_id <> 0 GROUP BY cdm_release, drug_type_concept_id
)
SELECT * FROM idn
