WITH mc_raw AS (
  SELECT cdm_release AS db, measurement_concept_id, count(*) AS n_rec, count(DISTINCT person_id) AS n_sub
  FROM measurement GROUP BY cdm_release, measurement_concept_id
),
mc AS (
  SELECT c.db, c.measurement_concept_id, k.concept_name, CASE WHEN c.n_rec >= 5 THEN c.n_rec END AS n_rec, CASE WHEN c.n_sub >= 5 THEN c.n_sub END AS n_sub
  FROM mc_raw c LEFT JOIN concept k ON k.cdm_release = c.db AND k.concept_id = c.measurement_concept_id
)
SELECT * FROM mc
