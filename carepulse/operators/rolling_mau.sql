-- Rolling three-month mean daily actives and mean monthly actives (DuckDB).
WITH ev AS (
    SELECT * FROM portal_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY recorded_at DESC, patient_id NULLS LAST,
        event_date NULLS LAST, event_type NULLS LAST, session_duration_sec NULLS LAST, device_type NULLS LAST) = 1
),
e AS (
    SELECT * FROM ev WHERE event_date BETWEEN DATE '2024-01-01' AND DATE '2026-08-08'
),
d AS (SELECT event_date, count(DISTINCT patient_id) AS dau FROM e GROUP BY 1),
m AS (SELECT date_trunc('month', event_date) AS m, count(DISTINCT patient_id) AS mau FROM e GROUP BY 1)
SELECT strftime(m.m, '%Y-%m') AS year_month,
       (SELECT avg(dau) FROM d WHERE date_trunc('month', d.event_date) BETWEEN m.m - INTERVAL 2 MONTH AND m.m) AS avg_daily_active,
       (SELECT avg(mau) FROM m m2 WHERE m2.m BETWEEN m.m - INTERVAL 2 MONTH AND m.m) AS avg_monthly_active
FROM m ORDER BY 1
