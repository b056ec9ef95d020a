WITH labels AS (
  SELECT max(cdm_release) AS new_db, (SELECT max(cdm_release) FROM person WHERE cdm_release < (SELECT max(cdm_release) FROM person)) AS old_db
  FROM person
),
v AS (
  SELECT 'quantity' AS variable, drug_type_concept_id AS concept_id, cdm_release AS db, CAST(quantity AS DOUBLE) AS x FROM drug_exposure
  UNION ALL SELECT 'days_supply', drug_type_concept_id, cdm_release, CAST(days_supply AS DOUBLE) FROM drug_exposure
  UNION ALL SELECT 'value_as_number', measurement_concept_id, cdm_release, CAST(value_as_number AS DOUBLE) FROM measurement
),
c AS (
  SELECT variable, concept_id, x, count(*) FILTER (db = (SELECT old_db FROM labels)) AS o, count(*) FILTER (db = (SELECT new_db FROM labels)) AS n
  FROM v WHERE x IS NOT NULL AND NOT isnan(x) GROUP BY ALL HAVING o + n > 0
),
r AS (
  SELECT *, sum(o) OVER upto AS uo, sum(n) OVER upto AS un, sum(o) OVER w AS t_o, sum(n) OVER w AS t_n
  FROM c WINDOW w AS (PARTITION BY variable, concept_id), upto AS (PARTITION BY variable, concept_id ORDER BY x)
),
g AS (
  SELECT variable, concept_id, t_o, t_n, min(x) FILTER (2 * uo >= t_o) AS mo, min(x) FILTER (2 * un >= t_n) AS mn,
         max(CASE WHEN t_o > 0 AND t_n > 0 THEN abs(uo / t_o - un / t_n) END) AS d
  FROM r GROUP BY variable, concept_id, t_o, t_n
)
SELECT variable, concept_id, CAST(CASE WHEN t_o >= 5 THEN t_o END AS BIGINT) AS n_old, CAST(CASE WHEN t_n >= 5 THEN t_n END AS BIGINT) AS n_new,
       CASE WHEN t_o >= 5 THEN mo END AS median_old, CASE WHEN t_n >= 5 THEN mn END AS median_new,
       CASE WHEN t_o >= 5 AND t_n >= 5 THEN d END AS distance
FROM g
