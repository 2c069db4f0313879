-- Monthly no-show rate per provider with a rolling three-month mean (DuckDB).
WITH enc AS (
    SELECT DISTINCT encounter_id, provider_id, encounter_date, encounter_type, status FROM encounters
),
m AS (
    SELECT provider_id, CAST(date_trunc('month', encounter_date) AS DATE) AS m,
           count(*) FILTER (encounter_type = 'In-Person Visit') AS visits,
           count(*) FILTER (status = 'No-Show') AS no_shows
    FROM enc
    WHERE encounter_date BETWEEN DATE '2024-01-01' AND DATE '2026-08-08'
    GROUP BY 1, 2
),
r AS (SELECT *, CASE WHEN visits > 0 THEN CAST(no_shows AS DOUBLE) / visits END AS rate FROM m)
SELECT r.provider_id, strftime(r.m, '%Y-%m') AS year_month, p.provider_name, p.region,
       r.visits AS in_person_visits, r.no_shows, r.rate AS no_show_rate,
       (SELECT avg(o.rate) FROM r o
        WHERE o.provider_id = r.provider_id AND o.m BETWEEN r.m - INTERVAL 2 MONTH AND r.m) AS rolling_no_show_rate
FROM r JOIN providers p ON p.provider_id = r.provider_id
