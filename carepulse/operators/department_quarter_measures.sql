-- Portal events, active patients and mean session length by primary department name and quarter (DuckDB).
WITH ev AS (
    SELECT * FROM portal_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY recorded_at DESC, patient_id NULLS LAST,
        event_date NULLS LAST, event_type NULLS LAST, session_duration_sec NULLS LAST, device_type NULLS LAST) = 1
)
SELECT d.department_name,
       CAST(year(e.event_date) AS VARCHAR) || '-Q' || CAST(quarter(e.event_date) AS VARCHAR) AS quarter,
       CAST(count(*) AS BIGINT) AS portal_events,
       CAST(count(DISTINCT e.patient_id) AS BIGINT) AS active_patients,
       CAST(avg(e.session_duration_sec) AS DOUBLE) AS avg_session_sec
FROM ev e
JOIN patients p ON p.patient_id = e.patient_id
JOIN departments d ON d.department_id = p.primary_department_id
WHERE e.event_date BETWEEN DATE '2024-01-01' AND DATE '2026-08-08'
GROUP BY 1, 2
ORDER BY 1, 2
