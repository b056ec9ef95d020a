WITH labels AS (
  SELECT (SELECT max(cdm_release) FROM person
          WHERE cdm_release < (SELECT max(cdm_release) FROM person)) AS old_db,
         (SELECT max(cdm_release) FROM person) AS new_db
),
stc AS (
  SELECT cdm_release AS db, source_code, source_concept_id, source_vocabulary_id, source_code_description,
         target_concept_id, target_vocabulary_id, valid_start_date, valid_end_date, invalid_reason
  FROM source_to_concept_map
),
o AS (SELECT * FROM stc WHERE db = (SELECT old_db FROM labels)),
nw AS (SELECT * FROM stc WHERE db = (SELECT new_db FROM labels)),
u AS (
  SELECT o.source_code, o.source_code_description AS source_description,
         o.target_concept_id AS target_id_old, o.target_vocabulary_id AS target_voc_old,
         nw.target_concept_id AS target_id_new, nw.target_vocabulary_id AS target_voc_new,
         CASE WHEN o.target_vocabulary_id IS NULL OR nw.target_vocabulary_id IS NULL THEN NULL
              WHEN o.target_vocabulary_id = 'None' AND nw.target_vocabulary_id <> 'None' THEN 'added'
              WHEN nw.target_vocabulary_id = 'None' AND o.target_vocabulary_id <> 'None' THEN 'removed'
              ELSE 'changed' END AS issue
  FROM o JOIN nw ON o.source_code = nw.source_code
  WHERE o.target_concept_id IS NOT NULL AND nw.target_concept_id IS NOT NULL
    AND o.target_concept_id <> nw.target_concept_id
)
SELECT * FROM u
ORDER BY CASE issue WHEN 'changed' THEN 1 WHEN 'added' THEN 2 WHEN 'removed' THEN 3 WHEN 'code added' THEN 4
                    WHEN 'code removed' THEN 5 ELSE 99 END
