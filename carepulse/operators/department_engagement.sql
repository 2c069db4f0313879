-- Events, active patients and mean session length per department-month, ranked within the month (DuckDB).
WITH ev AS (
    SELECT * FROM portal_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY recorded_at DESC, patient_id NULLS LAST,
        event_date NULLS LAST, event_type NULLS LAST, session_duration_sec NULLS LAST, device_type NULLS LAST) = 1
),
g AS (
    SELECT d.department_name, date_trunc('month', e.event_date) AS m,
           count(*) AS total_events,
           count(DISTINCT e.patient_id) AS active_patients,
           sum(e.session_duration_sec) AS s, count(e.session_duration_sec) AS n
    FROM ev e
    JOIN patients p ON p.patient_id = e.patient_id
    JOIN departments d ON d.department_id = p.primary_department_id
    WHERE e.event_date BETWEEN DATE '2024-01-01' AND DATE '2026-08-08'
    GROUP BY 1, 2
)
SELECT department_name, strftime(m, '%Y-%m') AS year_month,
       CAST(total_events AS BIGINT) AS total_events,
       CAST(active_patients AS BIGINT) AS active_patients,
       CASE WHEN n > 0 THEN CAST((2 * s + n) // (2 * n) AS DOUBLE) END AS avg_session_sec,
       CAST(rank() OVER (PARTITION BY m ORDER BY total_events DESC) AS INTEGER) AS engagement_rank_in_month
FROM g
ORDER BY 2, 6, 1
