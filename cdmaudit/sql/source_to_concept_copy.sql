WITH stc AS (
  SELECT cdm_release AS db, source_code, source_concept_id, source_vocabulary_id, source_code_description,
         target_concept_id, target_vocabulary_id, valid_start_date, valid_end_date, invalid_reason
  FROM source_to_concept_map
)
SELECT * FROM stc
