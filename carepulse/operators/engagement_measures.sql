-- Active patients, events and unrounded mean session length per month (DuckDB).
WITH ev AS (
    SELECT * FROM portal_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY recorded_at DESC, patient_id NULLS LAST,
        event_date NULLS LAST, event_type NULLS LAST, session_duration_sec NULLS LAST, device_type NULLS LAST) = 1
)
SELECT strftime(date_trunc('month', event_date), '%Y-%m') AS year_month,
       CAST(count(DISTINCT patient_id) AS BIGINT) AS active_patients,
       CAST(count(*) AS BIGINT) AS portal_events,
       CAST(avg(session_duration_sec) AS DOUBLE) AS avg_session_sec
FROM ev WHERE event_date BETWEEN DATE '2024-01-01' AND DATE '2026-08-08'
GROUP BY 1 ORDER BY 1
