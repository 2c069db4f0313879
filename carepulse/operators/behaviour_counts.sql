-- All-time message, lab-view, telehealth and no-show counts per enrolled patient (DuckDB).
WITH ev AS (
    SELECT * FROM portal_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY recorded_at DESC, patient_id NULLS LAST,
        event_date NULLS LAST, event_type NULLS LAST, session_duration_sec NULLS LAST, device_type NULLS LAST) = 1
),
prof AS (
    SELECT patient_id,
           count(event_type) FILTER (WHERE event_date >= DATE '2026-08-08' - 180) AS events_180d,
           count(event_type) FILTER (WHERE event_date >= DATE '2026-08-08' - 90) AS events_90d,
           avg(session_duration_sec) FILTER (WHERE event_date >= DATE '2026-08-08' - 180) AS avg_session_sec,
           count(DISTINCT event_date) FILTER (WHERE event_date >= DATE '2026-08-08' - 180) AS active_days,
           max(event_date) AS last_active_date,
           count(*) FILTER (WHERE event_type = 'message_sent') AS messages_180d,
           count(*) FILTER (WHERE event_type = 'lab_result_viewed') AS lab_views
    FROM ev WHERE patient_id IS NOT NULL GROUP BY 1
),
enc AS (
    SELECT patient_id,
           count(*) FILTER (WHERE encounter_type = 'Telehealth') AS telehealth_visits,
           count(*) FILTER (WHERE status = 'No-Show') AS no_shows
    FROM (SELECT DISTINCT * FROM encounters) WHERE patient_id IS NOT NULL GROUP BY 1
)
SELECT p.patient_id,
       CAST(coalesce(prof.messages_180d, 0) AS BIGINT) AS messages_180d,
       CAST(coalesce(prof.lab_views, 0) AS BIGINT) AS lab_views,
       CAST(coalesce(enc.telehealth_visits, 0) AS BIGINT) AS telehealth_visits,
       CAST(coalesce(enc.no_shows, 0) AS BIGINT) AS no_shows
FROM patients p
LEFT JOIN prof ON prof.patient_id = p.patient_id
LEFT JOIN enc ON enc.patient_id = p.patient_id
WHERE p.portal_enrolled
