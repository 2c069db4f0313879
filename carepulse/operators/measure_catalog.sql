-- Every monthly measure by every attribute that filters it (DuckDB).
WITH ev AS (
    SELECT * FROM portal_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY recorded_at DESC,
        (patient_id IS NULL)::int + (event_date IS NULL)::int + (event_type IS NULL)::int
            + (session_duration_sec IS NULL)::int + (device_type IS NULL)::int,
        patient_id NULLS LAST, event_date NULLS LAST, event_type NULLS LAST, session_duration_sec NULLS LAST,
        device_type NULLS LAST) = 1
),
events_by_rows AS (
    SELECT f.*, strftime(event_date, '%Y-%m') AS year_month, p.gender AS patients_gender, p.region AS patients_region, p.insurance_type AS patients_insurance_type, p.primary_department_id AS patients_primary_department_id, p.chronic_condition_flag AS patients_chronic_condition_flag, p.preferred_device AS patients_preferred_device
    FROM ev f LEFT JOIN patients p ON p.patient_id = f.patient_id
    WHERE event_date BETWEEN DATE '2024-01-01' AND DATE '2026-08-08'
),
events_by AS (
    SELECT *, 'patients.gender' AS attribute, CAST(patients_gender AS VARCHAR) AS v FROM events_by_rows
    UNION ALL SELECT *, 'patients.region', CAST(patients_region AS VARCHAR) FROM events_by_rows
    UNION ALL SELECT *, 'patients.insurance_type', CAST(patients_insurance_type AS VARCHAR) FROM events_by_rows
    UNION ALL SELECT *, 'patients.primary_department_id', CAST(patients_primary_department_id AS VARCHAR) FROM events_by_rows
    UNION ALL SELECT *, 'patients.chronic_condition_flag', CAST(patients_chronic_condition_flag AS VARCHAR) FROM events_by_rows
    UNION ALL SELECT *, 'patients.preferred_device', CAST(patients_preferred_device AS VARCHAR) FROM events_by_rows
),
visits_by_rows AS (
    SELECT f.*, strftime(encounter_date, '%Y-%m') AS year_month, p.gender AS patients_gender, p.region AS patients_region, p.insurance_type AS patients_insurance_type, p.primary_department_id AS patients_primary_department_id, p.chronic_condition_flag AS patients_chronic_condition_flag, p.preferred_device AS patients_preferred_device, d.region_hub AS departments_region_hub, r.department_id AS providers_department_id, r.region AS providers_region, r.telehealth_enabled AS providers_telehealth_enabled
    FROM (SELECT DISTINCT * FROM encounters) f LEFT JOIN patients p ON p.patient_id = f.patient_id LEFT JOIN departments d ON d.department_id = f.department_id
    LEFT JOIN providers r ON r.provider_id = f.provider_id
    WHERE encounter_date BETWEEN DATE '2024-01-01' AND DATE '2026-08-08'
),
visits_by AS (
    SELECT *, 'patients.gender' AS attribute, CAST(patients_gender AS VARCHAR) AS v FROM visits_by_rows
    UNION ALL SELECT *, 'patients.region', CAST(patients_region AS VARCHAR) FROM visits_by_rows
    UNION ALL SELECT *, 'patients.insurance_type', CAST(patients_insurance_type AS VARCHAR) FROM visits_by_rows
    UNION ALL SELECT *, 'patients.primary_department_id', CAST(patients_primary_department_id AS VARCHAR) FROM visits_by_rows
    UNION ALL SELECT *, 'patients.chronic_condition_flag', CAST(patients_chronic_condition_flag AS VARCHAR) FROM visits_by_rows
    UNION ALL SELECT *, 'patients.preferred_device', CAST(patients_preferred_device AS VARCHAR) FROM visits_by_rows
    UNION ALL SELECT *, 'departments.region_hub', CAST(departments_region_hub AS VARCHAR) FROM visits_by_rows
    UNION ALL SELECT *, 'providers.department_id', CAST(providers_department_id AS VARCHAR) FROM visits_by_rows
    UNION ALL SELECT *, 'providers.region', CAST(providers_region AS VARCHAR) FROM visits_by_rows
    UNION ALL SELECT *, 'providers.telehealth_enabled', CAST(providers_telehealth_enabled AS VARCHAR) FROM visits_by_rows
),
surveys_by_rows AS (
    SELECT f.*, strftime(survey_date, '%Y-%m') AS year_month, p.gender AS patients_gender, p.region AS patients_region, p.insurance_type AS patients_insurance_type, p.primary_department_id AS patients_primary_department_id, p.chronic_condition_flag AS patients_chronic_condition_flag, p.preferred_device AS patients_preferred_device
    FROM surveys f LEFT JOIN patients p ON p.patient_id = f.patient_id
    WHERE survey_date BETWEEN DATE '2024-01-01' AND DATE '2026-08-08'
),
surveys_by AS (
    SELECT *, 'patients.gender' AS attribute, CAST(patients_gender AS VARCHAR) AS v FROM surveys_by_rows
    UNION ALL SELECT *, 'patients.region', CAST(patients_region AS VARCHAR) FROM surveys_by_rows
    UNION ALL SELECT *, 'patients.insurance_type', CAST(patients_insurance_type AS VARCHAR) FROM surveys_by_rows
    UNION ALL SELECT *, 'patients.primary_department_id', CAST(patients_primary_department_id AS VARCHAR) FROM surveys_by_rows
    UNION ALL SELECT *, 'patients.chronic_condition_flag', CAST(patients_chronic_condition_flag AS VARCHAR) FROM surveys_by_rows
    UNION ALL SELECT *, 'patients.preferred_device', CAST(patients_preferred_device AS VARCHAR) FROM surveys_by_rows
),
touches_by_rows AS (
    SELECT f.*, strftime(response_date, '%Y-%m') AS year_month, p.gender AS patients_gender, p.region AS patients_region, p.insurance_type AS patients_insurance_type, p.primary_department_id AS patients_primary_department_id, p.chronic_condition_flag AS patients_chronic_condition_flag, p.preferred_device AS patients_preferred_device, c.target_segment AS campaigns_target_segment, c.target_department_id AS campaigns_target_department_id, c.channel AS campaigns_channel
    FROM campaign_responses f LEFT JOIN patients p ON p.patient_id = f.patient_id LEFT JOIN campaigns c ON c.campaign_id = f.campaign_id
    WHERE response_date BETWEEN DATE '2024-01-01' AND DATE '2026-08-08'
),
touches_by AS (
    SELECT *, 'patients.gender' AS attribute, CAST(patients_gender AS VARCHAR) AS v FROM touches_by_rows
    UNION ALL SELECT *, 'patients.region', CAST(patients_region AS VARCHAR) FROM touches_by_rows
    UNION ALL SELECT *, 'patients.insurance_type', CAST(patients_insurance_type AS VARCHAR) FROM touches_by_rows
    UNION ALL SELECT *, 'patients.primary_department_id', CAST(patients_primary_department_id AS VARCHAR) FROM touches_by_rows
    UNION ALL SELECT *, 'patients.chronic_condition_flag', CAST(patients_chronic_condition_flag AS VARCHAR) FROM touches_by_rows
    UNION ALL SELECT *, 'patients.preferred_device', CAST(patients_preferred_device AS VARCHAR) FROM touches_by_rows
    UNION ALL SELECT *, 'campaigns.target_segment', CAST(campaigns_target_segment AS VARCHAR) FROM touches_by_rows
    UNION ALL SELECT *, 'campaigns.target_department_id', CAST(campaigns_target_department_id AS VARCHAR) FROM touches_by_rows
    UNION ALL SELECT *, 'campaigns.channel', CAST(campaigns_channel AS VARCHAR) FROM touches_by_rows
)
SELECT year_month, attribute, v AS attribute_value, 'active_patients' AS measure, CAST(count(DISTINCT patient_id) AS DOUBLE) AS value FROM events_by GROUP BY ALL
UNION ALL SELECT year_month, attribute, v AS attribute_value, 'portal_events' AS measure, CAST(count(*) AS DOUBLE) AS value FROM events_by GROUP BY ALL
UNION ALL SELECT year_month, attribute, v AS attribute_value, 'avg_session_sec' AS measure, CAST(avg(session_duration_sec) AS DOUBLE) AS value FROM events_by GROUP BY ALL
UNION ALL SELECT year_month, attribute, v AS attribute_value, 'total_encounters' AS measure, CAST(count(*) AS DOUBLE) AS value FROM visits_by GROUP BY ALL
UNION ALL SELECT year_month, attribute, v AS attribute_value, 'telehealth_visits' AS measure, CAST(count(*) FILTER (WHERE encounter_type = 'Telehealth') AS DOUBLE) AS value FROM visits_by GROUP BY ALL
UNION ALL SELECT year_month, attribute, v AS attribute_value, 'in_person_visits' AS measure, CAST(count(*) FILTER (WHERE encounter_type = 'In-Person Visit') AS DOUBLE) AS value FROM visits_by GROUP BY ALL
UNION ALL SELECT year_month, attribute, v AS attribute_value, 'telehealth_adoption' AS measure, CAST(count(*) FILTER (WHERE encounter_type = 'Telehealth') / nullif(count(*) FILTER (WHERE encounter_type = 'Telehealth' OR encounter_type = 'In-Person Visit'), 0) AS DOUBLE) AS value FROM visits_by GROUP BY ALL
UNION ALL SELECT year_month, attribute, v AS attribute_value, 'no_shows' AS measure, CAST(count(*) FILTER (WHERE status = 'No-Show') AS DOUBLE) AS value FROM visits_by GROUP BY ALL
UNION ALL SELECT year_month, attribute, v AS attribute_value, 'no_show_rate' AS measure, CAST(count(*) FILTER (WHERE status = 'No-Show') / nullif(count(*) FILTER (WHERE encounter_type = 'In-Person Visit'), 0) AS DOUBLE) AS value FROM visits_by GROUP BY ALL
UNION ALL SELECT year_month, attribute, v AS attribute_value, 'survey_responses' AS measure, CAST(count(*) AS DOUBLE) AS value FROM surveys_by GROUP BY ALL
UNION ALL SELECT year_month, attribute, v AS attribute_value, 'promoters' AS measure, CAST(count(*) FILTER (WHERE nps_score >= 9) AS DOUBLE) AS value FROM surveys_by GROUP BY ALL
UNION ALL SELECT year_month, attribute, v AS attribute_value, 'detractors' AS measure, CAST(count(*) FILTER (WHERE nps_score <= 6) AS DOUBLE) AS value FROM surveys_by GROUP BY ALL
UNION ALL SELECT year_month, attribute, v AS attribute_value, 'nps' AS measure, CAST(100.0 * (count(*) FILTER (WHERE nps_score >= 9) - count(*) FILTER (WHERE nps_score <= 6)) / count(*) AS DOUBLE) AS value FROM surveys_by GROUP BY ALL
UNION ALL SELECT year_month, attribute, v AS attribute_value, 'avg_csat' AS measure, CAST(avg(csat_score) AS DOUBLE) AS value FROM surveys_by GROUP BY ALL
UNION ALL SELECT year_month, attribute, v AS attribute_value, 'campaign_touches' AS measure, CAST(count(*) AS DOUBLE) AS value FROM touches_by GROUP BY ALL
UNION ALL SELECT year_month, attribute, v AS attribute_value, 'campaign_engaged' AS measure, CAST(count(*) FILTER (WHERE engaged_flag) AS DOUBLE) AS value FROM touches_by GROUP BY ALL
UNION ALL SELECT year_month, attribute, v AS attribute_value, 'engagement_rate' AS measure, CAST(count(*) FILTER (WHERE engaged_flag) / count(*) AS DOUBLE) AS value FROM touches_by GROUP BY ALL
