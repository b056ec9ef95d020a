WITH labels AS (
  SELECT (SELECT max(cdm_release) FROM person
          WHERE cdm_release < (SELECT max(cdm_release) FROM person)) AS old_db,
         (SELECT max(cdm_release) FROM person) AS new_db
),
pc AS (SELECT cdm_release AS db, count(*) AS person_count FROM person GROUP BY cdm_release),
lo AS (SELECT cdm_release AS db, max(observation_period_end_date) AS latest FROM observation_period GROUP BY cdm_release)
SELECT CAST(NULL AS VARCHAR) AS cdm, pc.db AS inst, CAST(NULL AS VARCHAR) AS version, CAST(NULL AS DATE) AS release_date,
       CAST(NULL AS VARCHAR) AS voc_version, pc.person_count, lo.latest AS latest_obs, current_date AS snapshot
FROM pc JOIN lo ON lo.db = pc.db WHERE pc.db IN ((SELECT old_db FROM labels), (SELECT new_db FROM labels))
