WITH dq AS (
  SELECT c.db, c.drug_type_concept_id, k.concept_name, c.days_supply_val, CASE WHEN c.n >= 5 THEN c.n END AS n
  FROM (SELECT cdm_release AS db, drug_type_concept_id, CASE WHEN days_supply IS NULL THEN NULL WHEN days_supply = 0 THEN 'zero value' ELSE 'non-zero value' END AS days_supply_val, count(*) AS n
        FROM drug_exposure GROUP BY ALL) c
  LEFT JOIN concept k ON k.cdm_release = c.db AND k.concept_id = c.drug_type_concept_id
)
SELECT * FROM dq
