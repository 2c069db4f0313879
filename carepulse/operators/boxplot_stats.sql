-- Quartiles, whiskers and outliers of engagement score by telehealth adoption (DuckDB).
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
st AS (
    SELECT quantile_cont(CAST(events_90d AS DOUBLE), 0.98) AS p98 FROM feat
),
clipped AS (
    SELECT f.*,
           CASE WHEN days_since_last_active IS NOT NULL THEN CAST(least(days_since_last_active, 180) AS DOUBLE) END AS r,
           CASE WHEN events_90d IS NOT NULL THEN least(CAST(events_90d AS DOUBLE), st.p98) END AS fq,
           CAST(distinct_active_days_180d AS DOUBLE) AS dp,
           CAST(messages_180d + lab_views AS DOUBLE) AS br
    FROM feat f, st
),
mm AS (
    SELECT min(r) r0, max(r) r1, min(fq) f0, max(fq) f1, min(dp) d0, max(dp) d1, min(br) b0, max(br) b1 FROM clipped
),
scored AS (
    SELECT c.*,
           round_even(10.0 * (100.0 * (
               CAST(0.40 AS DOUBLE) * (1.0 - CASE WHEN r IS NULL THEN NULL WHEN r1 = r0 THEN 0.0 ELSE (r - r0) / (r1 - r0) END)
             + CAST(0.30 AS DOUBLE) * CASE WHEN fq IS NULL THEN NULL WHEN f1 = f0 THEN 0.0 ELSE (fq - f0) / (f1 - f0) END
             + CAST(0.20 AS DOUBLE) * CASE WHEN dp IS NULL THEN NULL WHEN d1 = d0 THEN 0.0 ELSE (dp - d0) / (d1 - d0) END
             + CAST(0.10 AS DOUBLE) * CASE WHEN br IS NULL THEN NULL WHEN b1 = b0 THEN 0.0 ELSE (br - b0) / (b1 - b0) END
           )), 0) / 10.0 + 0.0 AS engagement_score
    FROM clipped c, mm
),
tiered AS (
    SELECT scored.*,
           CASE WHEN engagement_score > -0.1 AND engagement_score <= 25 THEN 'Inactive'
                WHEN engagement_score > 25 AND engagement_score <= 50 THEN 'Low'
                WHEN engagement_score > 50 AND engagement_score <= 75 THEN 'Medium'
                WHEN engagement_score > 75 AND engagement_score <= 100 THEN 'High' END AS engagement_tier,
           CAST(CASE WHEN engagement_score > -0.1 AND engagement_score <= 25 THEN 1
                WHEN engagement_score > 25 AND engagement_score <= 50 THEN 2
                WHEN engagement_score > 50 AND engagement_score <= 75 THEN 3
                WHEN engagement_score > 75 AND engagement_score <= 100 THEN 4 END AS INTEGER) AS tier_order
    FROM scored
),
g AS (
    SELECT CASE WHEN telehealth_visits >= 1 THEN 'adopters' ELSE 'others' END AS group_name, engagement_score AS v
    FROM tiered WHERE engagement_score IS NOT NULL
),
q AS (
    SELECT group_name, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
           quantile_cont(v, 0.75) AS q3
    FROM g GROUP BY 1
)
SELECT q.group_name, CAST(q.n AS BIGINT) AS n, q.q1, q.median, q.q3,
       min(g.v) FILTER (WHERE g.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(g.v) FILTER (WHERE g.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       CAST(count(*) FILTER (WHERE g.v < q.q1 - 1.5 * (q.q3 - q.q1) OR g.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT)
           AS outliers
FROM q JOIN g ON g.group_name = q.group_name
GROUP BY q.group_name, q.n, q.q1, q.median, q.q3
