-- Share of each monthly sign-up cohort active 0-12 months after signing up (DuckDB).
WITH ev AS (
    SELECT * FROM portal_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY recorded_at DESC, patient_id NULLS LAST,
        event_date NULLS LAST, event_type NULLS LAST, session_duration_sec NULLS LAST, device_type NULLS LAST) = 1
),
cohorts AS (
    SELECT patient_id, date_trunc('month', portal_signup_date) AS c
    FROM patients
    WHERE portal_enrolled AND portal_signup_date BETWEEN DATE '2024-01-01' AND DATE '2026-08-08'
),
sizes AS (SELECT c, count(*) AS n FROM cohorts GROUP BY 1),
act AS (
    SELECT DISTINCT patient_id, date_trunc('month', event_date) AS m
    FROM ev
    WHERE event_date BETWEEN DATE '2024-01-01' AND DATE '2026-08-08'
),
cells AS (
    SELECT co.c,
           (year(act.m) * 12 + month(act.m)) - (year(co.c) * 12 + month(co.c)) AS k,
           count(DISTINCT act.patient_id) AS a
    FROM act JOIN cohorts co ON co.patient_id = act.patient_id
    GROUP BY 1, 2
)
SELECT strftime(cells.c, '%Y-%m') AS cohort_month,
       CAST(sizes.n AS BIGINT) AS cohort_patients,
       CAST(cells.k AS INTEGER) AS months_since_signup,
       CAST(cells.a AS BIGINT) AS active_patients,
       ((2 * cells.a * 1000 + sizes.n) // (2 * sizes.n)) / 10.0 AS retention_pct
FROM cells JOIN sizes ON sizes.c = cells.c
WHERE cells.k BETWEEN 0 AND 12
ORDER BY 1, 3
