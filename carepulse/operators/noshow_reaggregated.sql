-- No-show rate per department from summed monthly counts (DuckDB).
WITH o AS (
    WITH enc AS (SELECT DISTINCT * FROM encounters),
    g AS (
        SELECT date_trunc('month', e.encounter_date) AS m, d.department_name,
               count(*) AS total,
               count(*) FILTER (WHERE e.encounter_type = 'In-Person Visit') AS inp,
               count(*) FILTER (WHERE e.encounter_type = 'Telehealth') AS tele,
               count(*) FILTER (WHERE e.status = 'No-Show') AS ns
        FROM enc e JOIN departments d ON d.department_id = e.department_id
        WHERE e.encounter_date BETWEEN DATE '2024-01-01' AND DATE '2026-08-08'
        GROUP BY 1, 2
    )
    SELECT strftime(m, '%Y-%m') AS year_month, department_name,
           CAST(total AS BIGINT) AS total_encounters,
           CAST(inp AS BIGINT) AS in_person_visits,
           CAST(tele AS BIGINT) AS telehealth_visits,
           CASE WHEN tele + inp > 0 THEN ((2 * tele * 1000 + (tele + inp)) // (2 * (tele + inp))) / 10.0 END
               AS telehealth_adoption_pct,
           CAST(ns AS BIGINT) AS no_shows,
           CASE WHEN inp > 0 THEN ((2 * ns * 1000 + inp) // (2 * inp)) / 10.0 END AS no_show_rate_pct
    FROM g
    ORDER BY 1, 2
)
SELECT department_name, CAST(sum(in_person_visits) AS BIGINT) AS in_person_visits,
       CAST(sum(no_shows) AS BIGINT) AS no_shows,
       CASE WHEN sum(in_person_visits) > 0 THEN CAST(sum(no_shows) AS DOUBLE) / sum(in_person_visits) END AS no_show_rate
FROM o GROUP BY 1
