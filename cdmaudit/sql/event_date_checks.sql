-- Records per release and event table whose dates can't be right.
WITH events AS (
  SELECT cdm_release AS db, 'condition_occurrence' AS "table", person_id, condition_start_date AS date FROM condition_occurrence
  UNION ALL
  SELECT cdm_release AS db, 'drug_exposure' AS "table", person_id, drug_exposure_start_date AS date FROM drug_exposure
  UNION ALL
  SELECT cdm_release AS db, 'visit_occurrence' AS "table", person_id, visit_start_date AS date FROM visit_occurrence
  UNION ALL
  SELECT cdm_release AS db, 'observation' AS "table", person_id, observation_date AS date FROM observation
  UNION ALL
  SELECT cdm_release AS db, 'measurement' AS "table", person_id, measurement_date AS date FROM measurement
  UNION ALL
  SELECT cdm_release AS db, 'procedure_occurrence' AS "table", person_id, procedure_date AS date FROM procedure_occurrence
)
SELECT e.db, e."table", count(*) AS n_rec,
  count(*) FILTER (NOT EXISTS (SELECT 1 FROM person p WHERE p.cdm_release = e.db AND p.person_id = e.person_id)) AS n_no_person,
  count(*) FILTER (EXISTS (SELECT 1 FROM person p WHERE p.cdm_release = e.db AND p.person_id = e.person_id AND year(e.date) < p.year_of_birth)) AS n_before_birth,
  count(*) FILTER (EXISTS (SELECT 1 FROM death d WHERE d.cdm_release = e.db AND d.person_id = e.person_id AND e.date > d.death_date)) AS n_after_death,
  count(*) FILTER (NOT EXISTS (SELECT 1 FROM observation_period o WHERE o.cdm_release = e.db AND o.person_id = e.person_id
    AND e.date BETWEEN o.observation_period_start_date AND o.observation_period_end_date)) AS n_outside
FROM events e
GROUP BY ALL
