-- Balanced class weights from the training side of the three-to-one stratified split (DuckDB).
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
),
sv AS (
    SELECT patient_id, CAST(sum(csat_score * 10) AS DOUBLE) / (10.0 * count(*)) AS avg_csat
    FROM surveys WHERE csat_score IS NOT NULL GROUP BY 1
),
base AS (
    SELECT p.patient_id, p.age, p.gender, p.region, p.insurance_type, p.chronic_condition_flag,
           p.patient_since, p.portal_signup_date, p.preferred_device,
           prof.events_180d, prof.events_90d, prof.avg_session_sec, prof.active_days, prof.last_active_date,
           prof.messages_180d, prof.lab_views, enc.telehealth_visits, enc.no_shows, sv.avg_csat
    FROM patients p
    LEFT JOIN prof ON prof.patient_id = p.patient_id
    LEFT JOIN enc ON enc.patient_id = p.patient_id
    LEFT JOIN sv ON sv.patient_id = p.patient_id
    WHERE p.portal_enrolled
),
feat AS (
    SELECT patient_id, age, gender, region, insurance_type, chronic_condition_flag, patient_since,
           portal_signup_date, preferred_device,
           CAST(date_diff('day', portal_signup_date, DATE '2026-08-08') AS INTEGER) AS tenure_days,
           CAST(coalesce(events_180d, 0) AS BIGINT) AS events_180d,
           CAST(coalesce(events_90d, 0) AS BIGINT) AS events_90d,
           CAST(coalesce(avg_session_sec, 0) AS DOUBLE) AS avg_session_sec,
           CAST(coalesce(active_days, 0) AS BIGINT) AS distinct_active_days_180d,
           last_active_date,
           CAST(coalesce(date_diff('day', last_active_date, DATE '2026-08-08'),
                         date_diff('day', portal_signup_date, DATE '2026-08-08')) AS INTEGER) AS days_since_last_active,
           CAST(coalesce(messages_180d, 0) AS BIGINT) AS messages_180d,
           CAST(coalesce(lab_views, 0) AS BIGINT) AS lab_views,
           CAST(coalesce(telehealth_visits, 0) AS BIGINT) AS telehealth_visits,
           CAST(coalesce(no_shows, 0) AS BIGINT) AS no_shows,
           CAST(coalesce(avg_csat, (SELECT median(avg_csat) FROM base)) AS DOUBLE) AS avg_csat
    FROM base
),
elig AS (
    SELECT CAST(CASE WHEN days_since_last_active >= 60 THEN 1 ELSE 0 END AS INTEGER) AS disengaged
    FROM feat WHERE tenure_days >= 60
),
train AS (
    SELECT disengaged, count(*) - (count(*) + 2) // 4 AS rows FROM elig GROUP BY 1
)
SELECT disengaged, CAST(rows AS BIGINT) AS rows, (SELECT sum(rows) FROM train) / (2.0 * rows) AS weight
FROM train WHERE rows > 0
