-- Active-user growth on the previous reported row (DuckDB).
WITH m AS (
    WITH ev AS (
        SELECT * FROM portal_events
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY recorded_at DESC, patient_id NULLS LAST,
            event_date NULLS LAST, event_type NULLS LAST, session_duration_sec NULLS LAST, device_type NULLS LAST) = 1
    ),
    active AS (
        SELECT date_trunc('month', event_date) AS m, count(DISTINCT patient_id) AS active_users
        FROM ev
        WHERE event_date BETWEEN DATE '2024-01-01' AND DATE '2026-08-08'
        GROUP BY 1
    ),
    signups AS (
        SELECT date_trunc('month', portal_signup_date) AS m, count(*) AS n
        FROM patients
        WHERE portal_enrolled AND portal_signup_date BETWEEN DATE '2024-01-01' AND DATE '2026-08-08'
        GROUP BY 1
    ),
    cum AS (
        SELECT m, CAST(sum(n) OVER (ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS c
        FROM signups
    )
    SELECT strftime(a.m, '%Y-%m') AS year_month,
           CAST(a.active_users AS BIGINT) AS active_users,
           cum.c AS cumulative_enrolled,
           CASE WHEN cum.c > 0 THEN ((2 * a.active_users * 1000 + cum.c) // (2 * cum.c)) / 10.0 END AS mau_rate_pct
    FROM active a LEFT JOIN cum ON a.m = cum.m
    ORDER BY 1
)
SELECT year_month, active_users, lag(active_users) OVER (ORDER BY year_month) AS prior_active_users,
       CASE WHEN lag(active_users) OVER (ORDER BY year_month) <> 0
            THEN (active_users - lag(active_users) OVER (ORDER BY year_month))
                 / abs(lag(active_users) OVER (ORDER BY year_month)) END AS growth
FROM m
