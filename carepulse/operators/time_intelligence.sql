-- Monthly events, year-to-date events and patients, and the same month a year earlier (DuckDB).
WITH ev AS (
    SELECT * FROM portal_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY recorded_at DESC, patient_id NULLS LAST,
        event_date NULLS LAST, event_type NULLS LAST, session_duration_sec NULLS LAST, device_type NULLS LAST) = 1
),
months AS (
    SELECT CAST(m AS DATE) AS m FROM range(DATE '2024-01-01', DATE '2026-08-09', INTERVAL 1 MONTH) t(m)
),
e AS (SELECT * FROM ev WHERE event_date BETWEEN DATE '2024-01-01' AND DATE '2026-08-08'),
c AS (SELECT date_trunc('month', event_date) AS m, count(*) AS n FROM e GROUP BY 1),
s AS (SELECT months.m, CAST(coalesce(c.n, 0) AS BIGINT) AS n FROM months LEFT JOIN c ON c.m = months.m)
SELECT strftime(s.m, '%Y-%m') AS year_month, s.n AS portal_events,
       CAST(sum(s.n) OVER (PARTITION BY year(s.m) ORDER BY s.m) AS BIGINT) AS ytd_events,
       ly.n AS events_last_year,
       (SELECT CAST(count(DISTINCT patient_id) AS BIGINT) FROM e
         WHERE year(e.event_date) = year(s.m) AND date_trunc('month', e.event_date) <= s.m) AS ytd_active_patients
FROM s LEFT JOIN s ly ON ly.m = s.m - INTERVAL 12 MONTH ORDER BY 1
