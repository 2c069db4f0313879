-- Encounter volume, telehealth adoption and no-show rate per month as fractions (DuckDB).
WITH g AS (
    SELECT date_trunc('month', encounter_date) AS m, count(*) AS total,
           count(*) FILTER (WHERE encounter_type = 'Telehealth') AS tele,
           count(*) FILTER (WHERE encounter_type = 'In-Person Visit') AS inp,
           count(*) FILTER (WHERE status = 'No-Show') AS ns
    FROM (SELECT DISTINCT * FROM encounters) WHERE encounter_date BETWEEN DATE '2024-01-01' AND DATE '2026-08-08' GROUP BY 1
)
SELECT strftime(m, '%Y-%m') AS year_month, CAST(total AS BIGINT) AS total_encounters,
       CAST(tele AS BIGINT) AS telehealth_visits, CAST(inp AS BIGINT) AS in_person_visits,
       CASE WHEN tele + inp > 0 THEN tele / (tele + inp) END AS telehealth_adoption,
       CAST(ns AS BIGINT) AS no_shows,
       CASE WHEN inp > 0 THEN ns / inp END AS no_show_rate
FROM g ORDER BY 1
