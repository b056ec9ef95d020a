WITH labels AS (
  SELECT (SELECT max(cdm_release) FROM person
          WHERE cdm_release < (SELECT max(cdm_release) FROM person)) AS old_db,
         (SELECT max(cdm_release) FROM person) AS new_db
),
mc_raw AS (
  SELECT cdm_release AS db, measurement_concept_id, count(*) AS n_rec, count(DISTINCT person_id) AS n_sub
  FROM measurement GROUP BY cdm_release, measurement_concept_id
),
mc AS (
  SELECT c.db, c.measurement_concept_id, k.concept_name, CASE WHEN c.n_rec >= 5 THEN c.n_rec END AS n_rec, CASE WHEN c.n_sub >= 5 THEN c.n_sub END AS n_sub
  FROM mc_raw c LEFT JOIN concept k ON k.cdm_release = c.db AND k.concept_id = c.measurement_concept_id
),
o AS (SELECT * FROM mc WHERE db = (SELECT old_db FROM labels)),
nw AS (SELECT * FROM mc WHERE db = (SELECT new_db FROM labels)),
j AS (
  SELECT o.measurement_concept_id AS id_o, nw.measurement_concept_id AS id_n,
         o.concept_name AS name_o, nw.concept_name AS name_n,
         o.n_rec AS n_rec_old, o.n_sub AS n_sub_old, nw.n_rec AS n_rec_new, nw.n_sub AS n_sub_new,
         o.db IS NOT NULL AS in_o, nw.db IS NOT NULL AS in_n
  FROM o FULL JOIN nw ON o.measurement_concept_id IS NOT DISTINCT FROM nw.measurement_concept_id
),
t AS (
  SELECT *, CASE WHEN in_o AND NOT in_n THEN 'removed' WHEN in_n AND NOT in_o THEN 'added'
                 WHEN (n_rec_old IS NOT NULL AND (n_rec_new IS NULL OR n_rec_new < n_rec_old))
                   OR (n_sub_old IS NOT NULL AND (n_sub_new IS NULL OR n_sub_new < n_sub_old)) THEN 'decreased n' END AS issue
  FROM j
)
SELECT coalesce(id_o, id_n) AS meas_concept_id, CASE WHEN issue = 'removed' THEN name_o ELSE name_n END AS concept_name,
       n_rec_old, n_sub_old, n_rec_new, n_sub_new, issue
FROM t WHERE issue IS NOT NULL
