-- MAU of every calendar month against the previous calendar month (DuckDB).
WITH ev AS (
    SELECT * FROM portal_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY recorded_at DESC, patient_id NULLS LAST,
        event_date NULLS LAST, event_type NULLS LAST, session_duration_sec NULLS LAST, device_type NULLS LAST) = 1
),
months AS (
    SELECT CAST(m AS DATE) AS m FROM range(DATE '2024-01-01', DATE '2026-08-09', INTERVAL 1 MONTH) t(m)
),
mau AS (
    SELECT date_trunc('month', event_date) AS m, count(DISTINCT patient_id) AS n
    FROM ev WHERE event_date BETWEEN DATE '2024-01-01' AND DATE '2026-08-08' GROUP BY 1
),
s AS (SELECT months.m, CAST(coalesce(mau.n, 0) AS BIGINT) AS mau FROM months LEFT JOIN mau ON mau.m = months.m)
SELECT strftime(m, '%Y-%m') AS year_month, mau,
       lag(mau) OVER (ORDER BY m) AS prior_mau,
       CASE WHEN lag(mau) OVER (ORDER BY m) > 0
            THEN (mau - lag(mau) OVER (ORDER BY m)) / lag(mau) OVER (ORDER BY m) END AS growth
FROM s ORDER BY 1
