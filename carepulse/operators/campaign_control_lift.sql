-- Activity change of touched against untouched eligible patients, per ended campaign (DuckDB).
WITH ev AS (
    SELECT * FROM portal_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY recorded_at DESC,
        (patient_id IS NULL)::int + (event_date IS NULL)::int + (event_type IS NULL)::int
            + (session_duration_sec IS NULL)::int + (device_type IS NULL)::int,
        patient_id NULLS LAST, event_date NULLS LAST, event_type NULLS LAST, session_duration_sec NULLS LAST,
        device_type NULLS LAST) = 1
),
eligible AS (
    SELECT c.campaign_id, c.start_date, c.end_date, p.patient_id,
           EXISTS (SELECT 1 FROM campaign_responses r WHERE r.campaign_id = c.campaign_id AND r.patient_id = p.patient_id) AS touched
    FROM campaigns c JOIN patients p ON
        CASE c.target_segment WHEN 'Chronic Condition' THEN p.chronic_condition_flag WHEN '65+' THEN p.age >= 65
             WHEN 'Medicaid/Uninsured' THEN p.insurance_type IN ('Medicaid', 'Uninsured') ELSE true END
        AND (c.target_department_id IS NULL OR c.target_department_id = p.primary_department_id)
    WHERE c.end_date IS NOT NULL
),
changes AS (
    SELECT e.campaign_id, e.patient_id, e.touched,
           count(*) FILTER (WHERE event_date BETWEEN end_date + 1 AND end_date + 30)
               - count(*) FILTER (WHERE event_date BETWEEN start_date - 30 AND start_date - 1) AS change
    FROM eligible e LEFT JOIN ev USING (patient_id) GROUP BY ALL
),
sums AS (
    SELECT campaign_id, count(*) FILTER (WHERE touched) AS t, count(*) FILTER (WHERE NOT touched) AS u,
           coalesce(sum(change) FILTER (WHERE touched), 0) AS ts, coalesce(sum(change) FILTER (WHERE NOT touched), 0) AS us
    FROM changes GROUP BY 1
)
SELECT campaign_id, t AS touched_patients, u AS untouched_patients,
       sign(ts) * ((abs(ts) * 200 + t) // nullif(2 * t, 0)) / 100.0 AS touched_change,
       sign(us) * ((abs(us) * 200 + u) // nullif(2 * u, 0)) / 100.0 AS untouched_change,
       sign(ts * u - us * t) * ((abs(ts * u - us * t) * 200 + t * u) // nullif(2 * t * u, 0)) / 100.0 AS net_lift
FROM sums
