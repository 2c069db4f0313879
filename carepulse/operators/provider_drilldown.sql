-- Visit volume, telehealth adoption and no-show rate per encounter department and provider (DuckDB).
SELECT e.department_id, e.provider_id,
       CAST(count(*) AS BIGINT) AS total_encounters,
       CAST(count(*) FILTER (WHERE e.encounter_type = 'Telehealth') AS BIGINT) AS telehealth_visits,
       CAST(count(*) FILTER (WHERE e.encounter_type = 'In-Person Visit') AS BIGINT) AS in_person_visits,
       CAST(count(*) FILTER (WHERE e.status = 'No-Show') AS BIGINT) AS no_shows,
       CASE WHEN count(*) FILTER (WHERE e.encounter_type IN ('Telehealth', 'In-Person Visit')) > 0
            THEN count(*) FILTER (WHERE e.encounter_type = 'Telehealth')
                 / count(*) FILTER (WHERE e.encounter_type IN ('Telehealth', 'In-Person Visit')) END
           AS telehealth_adoption,
       CASE WHEN count(*) FILTER (WHERE e.encounter_type = 'In-Person Visit') > 0
            THEN count(*) FILTER (WHERE e.status = 'No-Show') / count(*) FILTER (WHERE e.encounter_type = 'In-Person Visit')
            END AS no_show_rate
FROM (SELECT DISTINCT * FROM encounters) e JOIN providers pr ON pr.provider_id = e.provider_id
WHERE e.encounter_date BETWEEN DATE '2024-01-01' AND DATE '2026-08-08'
GROUP BY 1, 2
