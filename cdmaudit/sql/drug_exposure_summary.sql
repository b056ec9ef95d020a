WITH ds AS (
  SELECT cdm_release AS db, drug_source_value, drug_type_concept_id,
         CASE WHEN drug_concept_id = 0 THEN 'unmapped' WHEN drug_concept_id IS NOT NULL THEN 'mapped' END AS mapping,
         CASE WHEN quantity IS NULL THEN NULL WHEN quantity = 0 THEN 'zero value' ELSE 'non-zero value' END AS quantity_val,
         CASE WHEN days_supply IS NULL THEN NULL WHEN days_supply = 0 THEN 'zero value' ELSE 'non-zero value' END AS days_supply_val,
         count(*) AS n
  FROM drug_exposure GROUP BY ALL
)
SELECT * FROM ds
