-- Monthly portal and visit measures for region South, Medicare and department D01 (DuckDB).
WITH ev AS (
    SELECT * FROM portal_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY recorded_at DESC, patient_id NULLS LAST,
        event_date NULLS LAST, event_type NULLS LAST, session_duration_sec NULLS LAST, device_type NULLS LAST) = 1
),
ea AS (
    SELECT date_trunc('month', e.event_date) AS m, count(DISTINCT e.patient_id) AS ap, count(*) AS pe
    FROM ev e JOIN patients p ON p.patient_id = e.patient_id
    WHERE e.event_date BETWEEN DATE '2024-01-01' AND DATE '2026-08-08' AND p.region = 'South' AND p.insurance_type = 'Medicare'
      AND p.primary_department_id = 'D01'
    GROUP BY 1
),
xa AS (
    SELECT date_trunc('month', x.encounter_date) AS m, count(*) AS te,
           count(*) FILTER (WHERE x.encounter_type = 'Telehealth') AS tv,
           count(*) FILTER (WHERE x.status = 'No-Show') AS ns
    FROM (SELECT DISTINCT * FROM encounters) x JOIN patients p ON p.patient_id = x.patient_id
    WHERE x.encounter_date BETWEEN DATE '2024-01-01' AND DATE '2026-08-08' AND p.region = 'South' AND p.insurance_type = 'Medicare'
      AND x.department_id = 'D01'
    GROUP BY 1
)
SELECT strftime(coalesce(ea.m, xa.m), '%Y-%m') AS year_month,
       CAST(coalesce(ea.ap, 0) AS BIGINT) AS active_patients, CAST(coalesce(ea.pe, 0) AS BIGINT) AS portal_events,
       CAST(coalesce(xa.te, 0) AS BIGINT) AS total_encounters, CAST(coalesce(xa.tv, 0) AS BIGINT) AS telehealth_visits,
       CAST(coalesce(xa.ns, 0) AS BIGINT) AS no_shows
FROM ea FULL OUTER JOIN xa ON xa.m = ea.m ORDER BY 1
