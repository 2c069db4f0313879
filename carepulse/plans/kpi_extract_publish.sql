-- Rows of each of the eight published KPI extracts (DuckDB).
WITH r0 AS (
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
),
r1 AS (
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
),
r2 AS (
    WITH ev AS (
        SELECT * FROM portal_events
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY recorded_at DESC, patient_id NULLS LAST,
            event_date NULLS LAST, event_type NULLS LAST, session_duration_sec NULLS LAST, device_type NULLS LAST) = 1
    ),
    g AS (
        SELECT d.department_name, date_trunc('month', e.event_date) AS m,
               count(*) AS total_events,
               count(DISTINCT e.patient_id) AS active_patients,
               sum(e.session_duration_sec) AS s, count(e.session_duration_sec) AS n
        FROM ev e
        JOIN patients p ON p.patient_id = e.patient_id
        JOIN departments d ON d.department_id = p.primary_department_id
        WHERE e.event_date BETWEEN DATE '2024-01-01' AND DATE '2026-08-08'
        GROUP BY 1, 2
    )
    SELECT department_name, strftime(m, '%Y-%m') AS year_month,
           CAST(total_events AS BIGINT) AS total_events,
           CAST(active_patients AS BIGINT) AS active_patients,
           CASE WHEN n > 0 THEN CAST((2 * s + n) // (2 * n) AS DOUBLE) END AS avg_session_sec,
           CAST(rank() OVER (PARTITION BY m ORDER BY total_events DESC) AS INTEGER) AS engagement_rank_in_month
    FROM g
    ORDER BY 2, 6, 1
),
r3 AS (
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
),
r4 AS (
    WITH enc AS (SELECT DISTINCT * FROM encounters),
    g AS (
        SELECT date_trunc('month', e.encounter_date) AS m, d.department_name,
               count(*) AS total,
               count(*) FILTER (WHERE e.encounter_type = 'In-Person Visit') AS inp,
               count(*) FILTER (WHERE e.encounter_type = 'Telehealth') AS tele,
               count(*) FILTER (WHERE e.status = 'No-Show') AS ns
        FROM enc e JOIN departments d ON d.department_id = e.department_id
        WHERE e.encounter_date BETWEEN DATE '2024-01-01' AND DATE '2026-08-08'
        GROUP BY 1, 2
    )
    SELECT strftime(m, '%Y-%m') AS year_month, department_name,
           CAST(total AS BIGINT) AS total_encounters,
           CAST(inp AS BIGINT) AS in_person_visits,
           CAST(tele AS BIGINT) AS telehealth_visits,
           CASE WHEN tele + inp > 0 THEN ((2 * tele * 1000 + (tele + inp)) // (2 * (tele + inp))) / 10.0 END
               AS telehealth_adoption_pct,
           CAST(ns AS BIGINT) AS no_shows,
           CASE WHEN inp > 0 THEN ((2 * ns * 1000 + inp) // (2 * inp)) / 10.0 END AS no_show_rate_pct
    FROM g
    ORDER BY 1, 2
),
r5 AS (
    WITH ev AS (
        SELECT * FROM portal_events
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY recorded_at DESC, patient_id NULLS LAST,
            event_date NULLS LAST, event_type NULLS LAST, session_duration_sec NULLS LAST, device_type NULLS LAST) = 1
    ),
    t AS (
        SELECT r.* FROM campaign_responses r WHERE r.campaign_id IN (SELECT campaign_id FROM campaigns)
    ),
    per_touch AS (
        SELECT t.response_id, t.campaign_id, t.patient_id, t.engaged_flag,
               (SELECT count(*) FROM ev WHERE ev.patient_id = t.patient_id
                  AND ev.event_date BETWEEN t.response_date - 30 AND t.response_date - 1) AS b,
               (SELECT count(*) FROM ev WHERE ev.patient_id = t.patient_id
                  AND ev.event_date BETWEEN t.response_date AND t.response_date + 30) AS a
        FROM t
    ),
    pooled AS (
        SELECT campaign_id, patient_id, count(*) AS k,
               count(*) FILTER (WHERE engaged_flag) AS engaged, sum(b) AS b, sum(a) AS a
        FROM per_touch GROUP BY 1, 2
    ),
    c AS (
        SELECT campaign_id, count(*) AS reached, sum(engaged) AS engaged, sum(k) AS touches,
               CAST(sum(k * b) AS BIGINT) AS bt, CAST(sum(k * a) AS BIGINT) AS at
        FROM pooled GROUP BY 1
    )
    SELECT c.campaign_id, cm.campaign_name,
           CAST(c.reached AS BIGINT) AS patients_reached,
           CAST(c.engaged AS BIGINT) AS patients_engaged,
           ((2 * c.engaged * 1000 + c.reached) // (2 * c.reached)) / 10.0 AS campaign_engagement_rate_pct,
           ((2 * c.bt * 100 + c.touches) // (2 * c.touches)) / 100.0 AS avg_events_30d_before,
           ((2 * c.at * 100 + c.touches) // (2 * c.touches)) / 100.0 AS avg_events_30d_after,
           sign(c.at - c.bt) * ((2 * abs(c.at - c.bt) * 100 + c.touches) // (2 * c.touches)) / 100.0
               AS avg_engagement_lift
    FROM c JOIN campaigns cm ON cm.campaign_id = c.campaign_id
    ORDER BY avg_engagement_lift DESC, c.campaign_id
),
r6 AS (
    WITH g AS (
        SELECT date_trunc('month', survey_date) AS m,
               count(*) AS responses,
               count(*) FILTER (WHERE nps_score >= 9) - count(*) FILTER (WHERE nps_score <= 6) AS net,
               CAST(sum(csat_score * 10) AS BIGINT) AS tenths,
               count(csat_score) AS cn
        FROM surveys
        WHERE survey_date BETWEEN DATE '2024-01-01' AND DATE '2026-08-08'
        GROUP BY 1
    ),
    r AS (
        SELECT m, responses,
               sign(net) * ((2 * abs(net) * 1000 + responses) // (2 * responses)) AS nps10,
               CASE WHEN cn > 0 THEN (2 * tenths * 100 + 10 * cn) // (20 * cn) END AS csat100
        FROM g
    )
    SELECT strftime(m, '%Y-%m') AS year_month,
           CAST(responses AS BIGINT) AS responses,
           nps10 / 10.0 AS nps_score,
           csat100 / 100.0 AS avg_csat,
           (nps10 - lag(nps10) OVER (ORDER BY m)) / 10.0 AS nps_mom_change,
           (csat100 - lag(csat100) OVER (ORDER BY m)) / 100.0 AS csat_mom_change
    FROM r
    ORDER BY 1
),
r7 AS (
    WITH ev AS (
        SELECT * FROM portal_events
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY recorded_at DESC, patient_id NULLS LAST,
            event_date NULLS LAST, event_type NULLS LAST, session_duration_sec NULLS LAST, device_type NULLS LAST) = 1
    ),
    months AS (
        SELECT CAST(m AS DATE) AS m FROM range(DATE '2024-01-01', DATE '2026-08-09', INTERVAL 1 MONTH) t(m)
    ),
    e AS (
        SELECT date_trunc('month', event_date) AS m, count(DISTINCT patient_id) AS au, count(*) AS pe,
               sum(session_duration_sec) AS s, count(session_duration_sec) AS n
        FROM ev WHERE event_date BETWEEN DATE '2024-01-01' AND DATE '2026-08-08' GROUP BY 1
    ),
    x AS (
        SELECT date_trunc('month', encounter_date) AS m,
               count(*) FILTER (WHERE encounter_type = 'Telehealth') AS tele,
               count(*) FILTER (WHERE encounter_type = 'In-Person Visit') AS inp,
               count(*) FILTER (WHERE status = 'No-Show') AS ns
        FROM (SELECT DISTINCT * FROM encounters)
        WHERE encounter_date BETWEEN DATE '2024-01-01' AND DATE '2026-08-08' GROUP BY 1
    ),
    s AS (
        SELECT date_trunc('month', survey_date) AS m, count(*) AS responses,
               count(*) FILTER (WHERE nps_score >= 9) - count(*) FILTER (WHERE nps_score <= 6) AS net,
               CAST(sum(csat_score * 10) AS BIGINT) AS tenths, count(csat_score) AS cn
        FROM surveys WHERE survey_date BETWEEN DATE '2024-01-01' AND DATE '2026-08-08' GROUP BY 1
    ),
    c AS (
        SELECT date_trunc('month', response_date) AS m, count(*) AS touches,
               count(*) FILTER (WHERE engaged_flag) AS engaged
        FROM campaign_responses WHERE response_date BETWEEN DATE '2024-01-01' AND DATE '2026-08-08' GROUP BY 1
    )
    SELECT strftime(months.m, '%Y-%m') AS year_month,
           CAST(coalesce(e.au, 0) AS BIGINT) AS active_users,
           CAST(coalesce(e.pe, 0) AS BIGINT) AS portal_events,
           CASE WHEN e.n > 0 THEN CAST((2 * e.s + e.n) // (2 * e.n) AS DOUBLE) END AS avg_session_sec,
           CAST(coalesce(x.tele, 0) AS BIGINT) AS telehealth_visits,
           CASE WHEN x.tele + x.inp > 0 THEN ((2 * x.tele * 1000 + (x.tele + x.inp)) // (2 * (x.tele + x.inp))) / 10.0 END
               AS telehealth_adoption_pct,
           CASE WHEN x.inp > 0 THEN ((2 * x.ns * 1000 + x.inp) // (2 * x.inp)) / 10.0 END AS no_show_rate_pct,
           CASE WHEN s.responses > 0
                THEN sign(s.net) * ((2 * abs(s.net) * 1000 + s.responses) // (2 * s.responses)) / 10.0 END AS nps_score,
           CASE WHEN s.cn > 0 THEN ((2 * s.tenths * 100 + 10 * s.cn) // (20 * s.cn)) / 100.0 END AS avg_csat,
           CAST(coalesce(c.touches, 0) AS BIGINT) AS campaign_touches,
           CAST(coalesce(c.engaged, 0) AS BIGINT) AS campaign_engaged
    FROM months
    LEFT JOIN e ON e.m = months.m
    LEFT JOIN x ON x.m = months.m
    LEFT JOIN s ON s.m = months.m
    LEFT JOIN c ON c.m = months.m
    ORDER BY 1
)
SELECT '01_monthly_active_users' AS extract_name, CAST(count(*) AS BIGINT) AS row_count FROM r0
UNION ALL SELECT '02_patient_participation_rate' AS extract_name, CAST(count(*) AS BIGINT) AS row_count FROM r1
UNION ALL SELECT '03_engagement_by_department' AS extract_name, CAST(count(*) AS BIGINT) AS row_count FROM r2
UNION ALL SELECT '04_cohort_retention' AS extract_name, CAST(count(*) AS BIGINT) AS row_count FROM r3
UNION ALL SELECT '05_appointment_noshow_telehealth' AS extract_name, CAST(count(*) AS BIGINT) AS row_count FROM r4
UNION ALL SELECT '06_campaign_effectiveness' AS extract_name, CAST(count(*) AS BIGINT) AS row_count FROM r5
UNION ALL SELECT '07_nps_csat_trends' AS extract_name, CAST(count(*) AS BIGINT) AS row_count FROM r6
UNION ALL SELECT '08_executive_summary_view' AS extract_name, CAST(count(*) AS BIGINT) AS row_count FROM r7
