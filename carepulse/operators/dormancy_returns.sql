-- Silent spells of 60 days or more per enrolled patient, with the campaign touches in them (DuckDB).
WITH ev AS (
    SELECT * FROM portal_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY recorded_at DESC,
        (patient_id IS NULL)::int + (event_date IS NULL)::int + (event_type IS NULL)::int
            + (session_duration_sec IS NULL)::int + (device_type IS NULL)::int,
        patient_id NULLS LAST, event_date NULLS LAST, event_type NULLS LAST, session_duration_sec NULLS LAST,
        device_type NULLS LAST) = 1
),
active AS (
    SELECT DISTINCT patient_id, event_date AS day FROM ev SEMI JOIN (FROM patients WHERE portal_enrolled) USING (patient_id)
    WHERE event_date BETWEEN DATE '2024-01-01' AND DATE '2026-08-08'
),
days AS (
    FROM active
    UNION ALL
    SELECT patient_id, portal_signup_date FROM patients ANTI JOIN active USING (patient_id)
    WHERE portal_enrolled AND portal_signup_date <= DATE '2026-08-08'
),
spells AS (
    SELECT patient_id, day AS silent_from, lead(day) OVER (PARTITION BY patient_id ORDER BY day) AS returned_on FROM days
)
SELECT s.patient_id, silent_from, returned_on, CAST(coalesce(returned_on, DATE '2026-08-08') - silent_from AS INT) AS silent_days,
       count(r.response_id) AS touches, last(r.campaign_id ORDER BY response_date, response_id) AS last_campaign_id,
       max(r.response_date) AS last_touch_date
FROM spells s
LEFT JOIN (FROM campaign_responses SEMI JOIN campaigns USING (campaign_id)) r
    ON r.patient_id = s.patient_id AND response_date > silent_from AND response_date <= coalesce(returned_on, DATE '2026-08-08')
WHERE coalesce(returned_on, DATE '2026-08-08') - silent_from >= 60
GROUP BY ALL
