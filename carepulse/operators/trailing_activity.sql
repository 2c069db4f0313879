-- Per-patient portal activity in the trailing 180 and 90 days before 2026-08-08 (DuckDB).
WITH ev AS (
    SELECT * FROM portal_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY recorded_at DESC, patient_id NULLS LAST,
        event_date NULLS LAST, event_type NULLS LAST, session_duration_sec NULLS LAST, device_type NULLS LAST) = 1
),
t AS (
    SELECT patient_id,
           count(event_type) FILTER (WHERE event_date >= DATE '2026-08-08' - 90) AS e90,
           count(event_type) AS e180,
           avg(session_duration_sec) AS a,
           count(DISTINCT event_date) AS d
    FROM ev WHERE patient_id IS NOT NULL AND event_date >= DATE '2026-08-08' - 180 GROUP BY 1
)
SELECT patient_id, CAST(e180 AS BIGINT) AS events_180d, CAST(e90 AS BIGINT) AS events_90d,
       CAST(a AS DOUBLE) AS avg_session_sec, CAST(d AS BIGINT) AS distinct_active_days_180d
FROM t
