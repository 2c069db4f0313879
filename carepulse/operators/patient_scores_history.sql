-- Score and tier of every enrolled patient at each month's end (DuckDB).
WITH ev AS (
    SELECT * FROM portal_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY recorded_at DESC,
        (patient_id IS NULL)::int + (event_date IS NULL)::int + (event_type IS NULL)::int
            + (session_duration_sec IS NULL)::int + (device_type IS NULL)::int,
        patient_id NULLS LAST, event_date NULLS LAST, event_type NULLS LAST, session_duration_sec NULLS LAST,
        device_type NULLS LAST) = 1
),
dates AS (
    SELECT least(last_day(m), DATE '2026-08-08') AS as_of
    FROM generate_series(DATE '2024-01-01', DATE '2026-08-01', INTERVAL 1 MONTH) g(m)
),
people AS (
    SELECT as_of, patient_id, portal_signup_date FROM dates, patients
    WHERE portal_enrolled AND (portal_signup_date IS NULL OR portal_signup_date <= as_of)
),
feat AS (
    SELECT p.as_of, p.patient_id,
           date_diff('day', coalesce(max(event_date), any_value(portal_signup_date)), p.as_of) AS idle,
           count(event_type) FILTER (WHERE event_date >= p.as_of - 90) AS ev90,
           count(DISTINCT event_date) FILTER (WHERE event_date >= p.as_of - 180) AS depth,
           count(*) FILTER (WHERE event_type IN ('message_sent', 'lab_result_viewed')) AS breadth
    FROM people p LEFT JOIN ev e ON e.patient_id = p.patient_id AND (event_date IS NULL OR event_date <= p.as_of)
    GROUP BY 1, 2
),
capped AS (
    SELECT f.*, CASE WHEN idle > 180 THEN 180 ELSE idle END AS rec, least(ev90, p98) AS freq
    FROM feat f JOIN (SELECT as_of, quantile_cont(ev90::double, 0.98) AS p98 FROM feat GROUP BY 1) USING (as_of)
),
bounds AS (
    SELECT as_of, min(rec) r0, max(rec) r1, min(freq) f0, max(freq) f1, min(depth) d0, max(depth) d1, min(breadth) b0, max(breadth) b1
    FROM capped GROUP BY 1
),
scores AS (
    SELECT as_of, patient_id, round_even(100 * (
        0.40::double * (1 - CASE WHEN rec IS NULL THEN NULL WHEN r1 = r0 THEN 0 ELSE (rec - r0)::double / (r1 - r0) END)
        + 0.30::double * CASE WHEN f1 = f0 THEN 0 ELSE (freq - f0)::double / (f1 - f0) END
        + 0.20::double * CASE WHEN d1 = d0 THEN 0 ELSE (depth - d0)::double / (d1 - d0) END
        + 0.10::double * CASE WHEN b1 = b0 THEN 0 ELSE (breadth - b0)::double / (b1 - b0) END), 1) AS engagement_score
    FROM capped JOIN bounds USING (as_of)
),
tiers AS (
    SELECT *, CASE WHEN engagement_score <= 25 THEN 1 WHEN engagement_score <= 50 THEN 2 WHEN engagement_score <= 75 THEN 3
                   WHEN engagement_score <= 100 THEN 4 END AS o
    FROM scores
),
history AS (
    SELECT as_of, patient_id, engagement_score, ['Inactive', 'Low', 'Medium', 'High'][o] AS engagement_tier,
           ['Inactive', 'Low', 'Medium', 'High'][lag(o) OVER w] AS previous_tier, o - lag(o) OVER w AS tier_change
    FROM tiers WINDOW w AS (PARTITION BY patient_id ORDER BY as_of)
)
SELECT * FROM history
