WITH pc AS (SELECT cdm_release AS db, count(*) AS person_count FROM person GROUP BY cdm_release),
lo AS (SELECT cdm_release AS db, max(observation_period_end_date) AS latest FROM observation_period GROUP BY cdm_release)
SELECT coalesce(pc.db, lo.db) AS db, CAST(NULL AS VARCHAR) AS cdm_name, CAST(NULL AS VARCHAR) AS cdm_version,
       CAST(NULL AS DATE) AS cdm_release_date, CAST(NULL AS VARCHAR) AS vocabulary_version,
       pc.person_count, lo.latest AS latest_observation_period_end_date, current_date AS snapshot_date
FROM pc FULL JOIN lo ON lo.db = pc.db
