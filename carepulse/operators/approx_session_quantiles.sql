-- Nearest-rank median and 90th-percentile session length per department name and month (DuckDB).
WITH ev AS (
    SELECT * FROM portal_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY recorded_at DESC, patient_id NULLS LAST,
        event_date NULLS LAST, event_type NULLS LAST, session_duration_sec NULLS LAST, device_type NULLS LAST) = 1
),
d AS (
    SELECT dp.department_name, strftime(e.event_date, '%Y-%m') AS year_month, e.session_duration_sec AS s
    FROM ev e
    JOIN patients p ON p.patient_id = e.patient_id
    JOIN departments dp ON dp.department_id = p.primary_department_id
    WHERE e.event_date BETWEEN DATE '2024-01-01' AND DATE '2026-08-08' AND e.session_duration_sec IS NOT NULL
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY department_name, year_month ORDER BY s) AS k,
           count(*) OVER (PARTITION BY department_name, year_month) AS n
    FROM d
)
SELECT department_name, year_month, CAST(max(n) AS BIGINT) AS n,
       CAST(max(s) FILTER (WHERE k = CAST(ceil(0.5 * n) AS BIGINT)) AS DOUBLE) AS p50_session_sec,
       CAST(max(s) FILTER (WHERE k = CAST(ceil(0.9 * n) AS BIGINT)) AS DOUBLE) AS p90_session_sec
FROM r
GROUP BY 1, 2
ORDER BY 2, 1
