WITH labels AS (
  SELECT (SELECT max(cdm_release) FROM person
          WHERE cdm_release < (SELECT max(cdm_release) FROM person)) AS old_db,
         (SELECT max(cdm_release) FROM person) AS new_db
),
dq AS (
  SELECT c.db, c.drug_type_concept_id, k.concept_name, c.quantity_val, CASE WHEN c.n >= 5 THEN c.n END AS n
  FROM (SELECT cdm_release AS db, drug_type_concept_id, CASE WHEN quantity IS NULL THEN NULL WHEN quantity = 0 THEN 'zero value' ELSE 'non-zero value' END AS quantity_val, count(*) AS n
        FROM drug_exposure GROUP BY ALL) c
  LEFT JOIN concept k ON k.cdm_release = c.db AND k.concept_id = c.drug_type_concept_id
)
SELECT db, drug_type_concept_id, concept_name, quantity_val, n,
       CAST(CASE WHEN count(n) OVER w = count(*) OVER w THEN sum(n) OVER w END AS BIGINT) AS total_n
FROM dq WHERE db IN ((SELECT old_db FROM labels), (SELECT new_db FROM labels))
WINDOW w AS (PARTITION BY db, concept_name)
