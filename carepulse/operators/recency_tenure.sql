-- Days since portal sign-up and since last portal activity per enrolled patient (DuckDB).
WITH ev AS (
    SELECT * FROM portal_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY recorded_at DESC, patient_id NULLS LAST,
        event_date NULLS LAST, event_type NULLS LAST, session_duration_sec NULLS LAST, device_type NULLS LAST) = 1
),
last AS (
    SELECT patient_id, max(event_date) AS d FROM ev WHERE patient_id IS NOT NULL GROUP BY 1
)
SELECT p.patient_id,
       CAST(date_diff('day', p.portal_signup_date, DATE '2026-08-08') AS INTEGER) AS tenure_days,
       last.d AS last_active_date,
       CAST(coalesce(date_diff('day', last.d, DATE '2026-08-08'),
                     date_diff('day', p.portal_signup_date, DATE '2026-08-08')) AS INTEGER) AS days_since_last_active
FROM patients p LEFT JOIN last ON last.patient_id = p.patient_id
WHERE p.portal_enrolled
