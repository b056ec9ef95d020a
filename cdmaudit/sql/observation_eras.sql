WITH valid AS (
  SELECT DISTINCT cdm_release AS db, person_id, observation_period_id AS id,
         observation_period_start_date AS s, observation_period_end_date AS e
  FROM observation_period WHERE observation_period_end_date >= observation_period_start_date
),
days AS (  -- every observed day once, numbered within the person
  SELECT DISTINCT db, person_id, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS day FROM valid
),
islands AS (
  SELECT db, person_id, day,
         day - CAST(row_number() OVER (PARTITION BY db, person_id ORDER BY day) AS INTEGER) AS island FROM days
),
eras AS (SELECT db, person_id, min(day) AS s, max(day) AS e FROM islands GROUP BY db, person_id, island)
SELECT eras.db, eras.person_id, eras.s AS era_start_date, eras.e AS era_end_date, count(DISTINCT valid.id) AS n_periods
FROM eras JOIN valid ON valid.db = eras.db AND valid.person_id = eras.person_id AND valid.s BETWEEN eras.s AND eras.e
GROUP BY ALL
