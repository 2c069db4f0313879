-- Portal figures of each month as they stood at each publication date (DuckDB).
WITH months AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2026-08-01', INTERVAL 1 MONTH)) AS DATE) AS month),
pubs AS (SELECT least(last_day(month), DATE '2026-08-08') AS published_on FROM months),
known AS (
    SELECT published_on, e.* FROM pubs JOIN portal_events e ON epoch(e.recorded_at) < epoch(CAST(published_on + 1 AS TIMESTAMP))
    QUALIFY row_number() OVER (PARTITION BY published_on, event_id ORDER BY recorded_at DESC,
        (patient_id IS NULL)::int + (event_date IS NULL)::int + (event_type IS NULL)::int
            + (session_duration_sec IS NULL)::int + (device_type IS NULL)::int,
        patient_id NULLS LAST, event_date NULLS LAST, event_type NULLS LAST, session_duration_sec NULLS LAST,
        device_type NULLS LAST) = 1
),
figures AS (
    SELECT published_on, month, count(DISTINCT patient_id) AS active_users, count(event_id) AS portal_events, avg(session_duration_sec) AS avg_session_sec
    FROM pubs JOIN months ON month <= published_on
    LEFT JOIN (SELECT *, date_trunc('month', event_date) AS month FROM known WHERE event_date BETWEEN DATE '2024-01-01' AND DATE '2026-08-08')
        USING (published_on, month)
    GROUP BY ALL
)
SELECT published_on, strftime(month, '%Y-%m') AS year_month, active_users, portal_events, avg_session_sec,
       active_users - lag(active_users) OVER w AS users_change, portal_events - lag(portal_events) OVER w AS events_change
FROM figures WINDOW w AS (PARTITION BY month ORDER BY published_on)
