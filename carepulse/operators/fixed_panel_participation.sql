-- Department D01 participation against the fixed whole panel (DuckDB).
WITH ev AS (
    SELECT * FROM portal_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY recorded_at DESC, patient_id NULLS LAST,
        event_date NULLS LAST, event_type NULLS LAST, session_duration_sec NULLS LAST, device_type NULLS LAST) = 1
),
panel AS (
    SELECT count(DISTINCT patient_id) AS n FROM patients
    WHERE patient_since IS NOT NULL AND date_trunc('month', patient_since) <= DATE '2026-08-01'
),
a AS (
    SELECT date_trunc('month', e.event_date) AS m, count(DISTINCT e.patient_id) AS n
    FROM ev e JOIN patients p ON p.patient_id = e.patient_id
    WHERE e.event_date BETWEEN DATE '2024-01-01' AND DATE '2026-08-08' AND p.primary_department_id = 'D01'
    GROUP BY 1
)
SELECT strftime(a.m, '%Y-%m') AS year_month, CAST(a.n AS BIGINT) AS active_patients,
       CAST(panel.n AS BIGINT) AS panel_size,
       CASE WHEN panel.n > 0 THEN a.n / panel.n END AS participation
FROM a, panel ORDER BY 1
