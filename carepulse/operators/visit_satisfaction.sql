-- NPS and mean satisfaction of surveys by the visit they followed (DuckDB).
WITH visits AS (SELECT DISTINCT * FROM encounters WHERE status = 'Completed' AND encounter_date IS NOT NULL),
traced AS (
    SELECT s.survey_id, s.nps_score, s.csat_score, v.department_id, v.provider_id, v.encounter_type
    FROM surveys s JOIN visits v ON v.patient_id = s.patient_id AND v.encounter_date BETWEEN s.survey_date - 30 AND s.survey_date
    WHERE s.survey_date BETWEEN DATE '2024-01-01' AND DATE '2026-08-08'
    QUALIFY row_number() OVER (PARTITION BY s.survey_id ORDER BY v.encounter_date DESC, v.encounter_id DESC) = 1
),
levels AS (
    SELECT 'all' AS level, 'all' AS value, * FROM traced
    UNION ALL SELECT 'department', department_id, * FROM traced
    UNION ALL SELECT 'provider', provider_id, * FROM traced
    UNION ALL SELECT 'encounter_type', encounter_type, * FROM traced
)
SELECT level, value, count(*) AS survey_responses,
       100.0 * (count(*) FILTER (WHERE nps_score >= 9) - count(*) FILTER (WHERE nps_score <= 6)) / count(*) AS nps,
       CAST(avg(csat_score) AS DOUBLE) AS avg_csat
FROM levels GROUP BY ALL
