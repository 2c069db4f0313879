-- Monthly share of the whole patient panel active on the portal (DuckDB).
WITH ev AS (
    SELECT * FROM portal_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY recorded_at DESC, patient_id NULLS LAST,
        event_date NULLS LAST, event_type NULLS LAST, session_duration_sec NULLS LAST, device_type NULLS LAST) = 1
),
months AS (
    SELECT CAST(m AS DATE) AS m, least(last_day(m), DATE '2026-08-08') AS month_end
    FROM range(DATE '2024-01-01', DATE '2026-08-09', INTERVAL 1 MONTH) t(m)
),
panel AS (
    SELECT months.m, (SELECT count(*) FROM patients p WHERE p.patient_since <= months.month_end) AS panel_size
    FROM months
),
pairs AS (
    SELECT DISTINCT date_trunc('month', event_date) AS m, patient_id
    FROM ev
    WHERE event_date BETWEEN DATE '2024-01-01' AND DATE '2026-08-08' AND patient_id IS NOT NULL
),
part AS (
    SELECT pairs.m, count(*) AS participants,
           count(*) FILTER (WHERE p.chronic_condition_flag) AS chronic
    FROM pairs LEFT JOIN patients p ON p.patient_id = pairs.patient_id
    GROUP BY 1
)
SELECT strftime(panel.m, '%Y-%m') AS year_month,
       CAST(panel.panel_size AS BIGINT) AS panel_size,
       CAST(coalesce(part.participants, 0) AS BIGINT) AS participating_patients,
       ((2 * coalesce(part.participants, 0) * 1000 + panel.panel_size) // (2 * panel.panel_size)) / 10.0
           AS participation_rate_pct,
       CAST(coalesce(part.chronic, 0) AS BIGINT) AS chronic_participants
FROM panel LEFT JOIN part ON part.m = panel.m
WHERE panel.panel_size > 0
ORDER BY 1
