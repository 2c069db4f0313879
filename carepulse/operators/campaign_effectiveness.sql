-- Reach, engagement rate and before/after portal activity lift per campaign (DuckDB).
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
