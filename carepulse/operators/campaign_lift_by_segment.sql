-- Before/after activity lift of each campaign by the attributes that campaigns select by (DuckDB).
WITH ev AS (
    SELECT * FROM portal_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY recorded_at DESC,
        (patient_id IS NULL)::int + (event_date IS NULL)::int + (event_type IS NULL)::int
            + (session_duration_sec IS NULL)::int + (device_type IS NULL)::int,
        patient_id NULLS LAST, event_date NULLS LAST, event_type NULLS LAST, session_duration_sec NULLS LAST,
        device_type NULLS LAST) = 1
),
daily AS (SELECT patient_id, event_date, count(*) AS n FROM ev WHERE event_date IS NOT NULL GROUP BY ALL),
touches AS (
    SELECT r.response_id, r.campaign_id, r.patient_id, r.engaged_flag,
           coalesce(sum(n) FILTER (WHERE event_date < response_date), 0) AS b, coalesce(sum(n) FILTER (WHERE event_date >= response_date), 0) AS a
    FROM campaign_responses r SEMI JOIN campaigns USING (campaign_id)
    LEFT JOIN daily d ON d.patient_id = r.patient_id AND d.event_date BETWEEN r.response_date - 30 AND r.response_date + 30
    GROUP BY ALL
),
pooled AS (
    SELECT campaign_id, patient_id, engaged_flag, CAST(sum(b) OVER w AS BIGINT) AS b, CAST(sum(a) OVER w AS BIGINT) AS a
    FROM touches WINDOW w AS (PARTITION BY campaign_id, patient_id)
),
known AS (
    SELECT t.*, c.target_segment, c.target_department_id, p.chronic_condition_flag, p.age, p.insurance_type, p.primary_department_id
    FROM pooled t JOIN campaigns c USING (campaign_id) LEFT JOIN patients p ON p.patient_id = t.patient_id
),
groups AS (
    SELECT *, 'chronic_condition' AS attribute, CAST(chronic_condition_flag AS VARCHAR) AS attribute_value, target_segment = 'Chronic Condition' AS t FROM known
    UNION ALL SELECT *, 'age_65_plus', CAST(age >= 65 AS VARCHAR), target_segment = '65+' FROM known
    UNION ALL SELECT *, 'insurance_type', insurance_type, target_segment = 'Medicaid/Uninsured' FROM known
    UNION ALL SELECT *, 'department', primary_department_id, target_department_id IS NOT NULL FROM known
)
SELECT campaign_id, attribute, attribute_value, coalesce(t, false) AS is_target, count(DISTINCT patient_id) AS patients_reached,
       count(*) FILTER (WHERE engaged_flag) AS patients_engaged,
       (sum(b) * 200 + count(*)) // (2 * count(*)) / 100.0 AS avg_events_30d_before,
       (sum(a) * 200 + count(*)) // (2 * count(*)) / 100.0 AS avg_events_30d_after,
       sign(sum(a - b)) * ((abs(sum(a - b)) * 200 + count(*)) // (2 * count(*))) / 100.0 AS avg_engagement_lift
FROM groups GROUP BY ALL
