-- Portal event rows quarantined with the first failing reason (DuckDB).
WITH r AS (
    SELECT e.*, row_number() OVER (PARTITION BY event_id ORDER BY recorded_at DESC, patient_id NULLS LAST,
        event_date NULLS LAST, event_type NULLS LAST, session_duration_sec NULLS LAST, device_type NULLS LAST) AS k
    FROM portal_events e
)
SELECT event_id, patient_id, event_date, recorded_at,
       CASE WHEN k > 1 THEN 'repeat'
            WHEN patient_id IS NULL THEN 'no_patient'
            WHEN patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL) THEN 'unknown_patient'
            WHEN event_date IS NULL THEN 'no_date'
            WHEN event_date NOT BETWEEN DATE '2024-01-01' AND DATE '2026-08-08' THEN 'outside_calendar' END AS reason
FROM r
WHERE k > 1 OR patient_id IS NULL OR patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
   OR event_date IS NULL OR event_date NOT BETWEEN DATE '2024-01-01' AND DATE '2026-08-08'
