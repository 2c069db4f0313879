-- Change in portal use after a first telehealth visit against patients seen in person (DuckDB).
WITH ev AS (
    SELECT * FROM portal_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY recorded_at DESC,
        (patient_id IS NULL)::int + (event_date IS NULL)::int + (event_type IS NULL)::int
            + (session_duration_sec IS NULL)::int + (device_type IS NULL)::int,
        patient_id NULLS LAST, event_date NULLS LAST, event_type NULLS LAST, session_duration_sec NULLS LAST,
        device_type NULLS LAST) = 1
),
daily AS (SELECT patient_id, event_date, count(*) AS n FROM ev WHERE event_date IS NOT NULL GROUP BY ALL),
done AS (SELECT * FROM encounters WHERE status = 'Completed' AND encounter_date IS NOT NULL AND patient_id IS NOT NULL),
tele AS (SELECT patient_id, min(encounter_date) AS day FROM done WHERE encounter_type = 'Telehealth' GROUP BY 1),
seen AS (SELECT patient_id, min(encounter_date) AS day FROM done WHERE encounter_type = 'In-Person Visit' GROUP BY patient_id, date_trunc('month', encounter_date)),
study AS (
    SELECT patient_id, day, true AS adopter FROM tele
    UNION ALL
    SELECT s.patient_id, s.day, false FROM seen s LEFT JOIN tele t USING (patient_id) WHERE t.day IS NULL OR t.day > s.day + 30
),
changes AS (
    SELECT s.patient_id, s.day, adopter, coalesce(sum(CASE WHEN event_date > s.day THEN n WHEN event_date < s.day THEN -n END), 0) AS change
    FROM study s JOIN patients p ON p.patient_id = s.patient_id AND portal_enrolled AND portal_signup_date <= s.day - 30
    LEFT JOIN daily d ON d.patient_id = s.patient_id AND event_date BETWEEN s.day - 30 AND s.day + 30
    WHERE s.day BETWEEN DATE '2024-02-01' AND DATE '2026-06-30'
    GROUP BY ALL
)
SELECT strftime(day, '%Y-%m') AS year_month, count(*) FILTER (WHERE adopter) AS adopters, count(*) FILTER (WHERE NOT adopter) AS comparison_patients,
       avg(change) FILTER (WHERE adopter) AS adopter_change, avg(change) FILTER (WHERE NOT adopter) AS comparison_change,
       avg(change) FILTER (WHERE adopter) - avg(change) FILTER (WHERE NOT adopter) AS net_effect
FROM changes GROUP BY 1
