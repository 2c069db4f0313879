-- Events and distinct active patients at overall, year, quarter and month level (DuckDB).
WITH ev AS (
    SELECT * FROM portal_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY recorded_at DESC, patient_id NULLS LAST,
        event_date NULLS LAST, event_type NULLS LAST, session_duration_sec NULLS LAST, device_type NULLS LAST) = 1
),
e AS (SELECT * FROM ev WHERE event_date BETWEEN DATE '2024-01-01' AND DATE '2026-08-08')
SELECT 'all' AS level, 'all' AS period, CAST(count(*) AS BIGINT) AS portal_events,
       CAST(count(DISTINCT patient_id) AS BIGINT) AS active_patients FROM e
UNION ALL
SELECT 'year', CAST(year(event_date) AS VARCHAR), count(*), count(DISTINCT patient_id) FROM e GROUP BY 2
UNION ALL
SELECT 'quarter', CAST(year(event_date) AS VARCHAR) || '-Q' || CAST(quarter(event_date) AS VARCHAR), count(*),
       count(DISTINCT patient_id) FROM e GROUP BY 2
UNION ALL
SELECT 'month', strftime(event_date, '%Y-%m'), count(*), count(DISTINCT patient_id) FROM e GROUP BY 2
