-- Primary-key, required-column and foreign-key violations per table and column (DuckDB).
SELECT 'departments' AS table_name, 'primary_key' AS check_name, 'department_id' AS column_name,
       CAST(count(*) - count(DISTINCT department_id) AS BIGINT) AS violations FROM departments
UNION ALL SELECT 'providers', 'primary_key', 'provider_id', count(*) - count(DISTINCT provider_id) FROM providers
UNION ALL SELECT 'patients', 'primary_key', 'patient_id', count(*) - count(DISTINCT patient_id) FROM patients
UNION ALL SELECT 'campaigns', 'primary_key', 'campaign_id', count(*) - count(DISTINCT campaign_id) FROM campaigns
UNION ALL SELECT 'portal_events', 'primary_key', 'event_id', count(*) - count(DISTINCT event_id) FROM portal_events
UNION ALL SELECT 'encounters', 'primary_key', 'encounter_id', count(*) - count(DISTINCT encounter_id) FROM encounters
UNION ALL SELECT 'surveys', 'primary_key', 'survey_id', count(*) - count(DISTINCT survey_id) FROM surveys
UNION ALL SELECT 'campaign_responses', 'primary_key', 'response_id', count(*) - count(DISTINCT response_id) FROM campaign_responses
UNION ALL SELECT 'departments', 'not_null', 'department_id', count(*) - count(department_id) FROM departments
UNION ALL SELECT 'providers', 'not_null', 'provider_id', count(*) - count(provider_id) FROM providers
UNION ALL SELECT 'patients', 'not_null', 'patient_id', count(*) - count(patient_id) FROM patients
UNION ALL SELECT 'campaigns', 'not_null', 'campaign_id', count(*) - count(campaign_id) FROM campaigns
UNION ALL SELECT 'portal_events', 'not_null', 'event_id', count(*) - count(event_id) FROM portal_events
UNION ALL SELECT 'encounters', 'not_null', 'encounter_id', count(*) - count(encounter_id) FROM encounters
UNION ALL SELECT 'surveys', 'not_null', 'survey_id', count(*) - count(survey_id) FROM surveys
UNION ALL SELECT 'campaign_responses', 'not_null', 'response_id', count(*) - count(response_id) FROM campaign_responses
UNION ALL SELECT 'departments', 'not_null', 'department_name', count(*) - count(department_name) FROM departments
UNION ALL SELECT 'providers', 'not_null', 'provider_name', count(*) - count(provider_name) FROM providers
UNION ALL SELECT 'campaigns', 'not_null', 'campaign_name', count(*) - count(campaign_name) FROM campaigns
UNION ALL SELECT 'providers', 'foreign_key', 'department_id', count(*) FROM providers c
    WHERE c.department_id IS NOT NULL AND c.department_id NOT IN (SELECT department_id FROM departments WHERE department_id IS NOT NULL)
UNION ALL SELECT 'patients', 'foreign_key', 'primary_department_id', count(*) FROM patients c
    WHERE c.primary_department_id IS NOT NULL AND c.primary_department_id NOT IN (SELECT department_id FROM departments WHERE department_id IS NOT NULL)
UNION ALL SELECT 'campaigns', 'foreign_key', 'target_department_id', count(*) FROM campaigns c
    WHERE c.target_department_id IS NOT NULL AND c.target_department_id NOT IN (SELECT department_id FROM departments WHERE department_id IS NOT NULL)
UNION ALL SELECT 'encounters', 'foreign_key', 'department_id', count(*) FROM encounters c
    WHERE c.department_id IS NOT NULL AND c.department_id NOT IN (SELECT department_id FROM departments WHERE department_id IS NOT NULL)
UNION ALL SELECT 'portal_events', 'foreign_key', 'patient_id', count(*) FROM portal_events c
    WHERE c.patient_id IS NOT NULL AND c.patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
UNION ALL SELECT 'encounters', 'foreign_key', 'patient_id', count(*) FROM encounters c
    WHERE c.patient_id IS NOT NULL AND c.patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
UNION ALL SELECT 'surveys', 'foreign_key', 'patient_id', count(*) FROM surveys c
    WHERE c.patient_id IS NOT NULL AND c.patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
UNION ALL SELECT 'campaign_responses', 'foreign_key', 'patient_id', count(*) FROM campaign_responses c
    WHERE c.patient_id IS NOT NULL AND c.patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
UNION ALL SELECT 'encounters', 'foreign_key', 'provider_id', count(*) FROM encounters c
    WHERE c.provider_id IS NOT NULL AND c.provider_id NOT IN (SELECT provider_id FROM providers WHERE provider_id IS NOT NULL)
UNION ALL SELECT 'campaign_responses', 'foreign_key', 'campaign_id', count(*) FROM campaign_responses c
    WHERE c.campaign_id IS NOT NULL AND c.campaign_id NOT IN (SELECT campaign_id FROM campaigns WHERE campaign_id IS NOT NULL)
UNION ALL SELECT 'portal_events', 'foreign_key', 'event_date', count(*) FROM portal_events
    WHERE event_date IS NOT NULL AND event_date NOT BETWEEN DATE '2024-01-01' AND DATE '2026-08-08'
UNION ALL SELECT 'encounters', 'foreign_key', 'encounter_date', count(*) FROM encounters
    WHERE encounter_date IS NOT NULL AND encounter_date NOT BETWEEN DATE '2024-01-01' AND DATE '2026-08-08'
UNION ALL SELECT 'surveys', 'foreign_key', 'survey_date', count(*) FROM surveys
    WHERE survey_date IS NOT NULL AND survey_date NOT BETWEEN DATE '2024-01-01' AND DATE '2026-08-08'
UNION ALL SELECT 'campaign_responses', 'foreign_key', 'response_date', count(*) FROM campaign_responses
    WHERE response_date IS NOT NULL AND response_date NOT BETWEEN DATE '2024-01-01' AND DATE '2026-08-08'
