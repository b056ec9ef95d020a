SELECT cdm_release AS db, CAST(year(death_date) AS INTEGER) AS death_date, CASE WHEN count(*) >= 5 THEN count(*) END AS n
FROM death GROUP BY cdm_release, year(death_date)
