-- Patients, enrolled and active patients and participation per stored region (DuckDB).
WITH ev AS (
    SELECT * FROM portal_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY recorded_at DESC, patient_id NULLS LAST,
        event_date NULLS LAST, event_type NULLS LAST, session_duration_sec NULLS LAST, device_type NULLS LAST) = 1
),
act AS (SELECT DISTINCT patient_id FROM ev WHERE patient_id IS NOT NULL)
SELECT p.region,
       CAST(count(*) AS BIGINT) AS total_patients,
       CAST(count(*) FILTER (WHERE p.portal_enrolled) AS BIGINT) AS enrolled_patients,
       CAST(count(act.patient_id) AS BIGINT) AS active_patients,
       count(act.patient_id) / count(*) AS participation
FROM patients p LEFT JOIN act ON act.patient_id = p.patient_id
GROUP BY 1
