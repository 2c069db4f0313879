-- Reach, engagement and activity lift of each single outreach channel (DuckDB).
WITH ev AS (
    SELECT * FROM portal_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY recorded_at DESC,
        (patient_id IS NULL)::int + (event_date IS NULL)::int + (event_type IS NULL)::int
            + (session_duration_sec IS NULL)::int + (device_type IS NULL)::int,
        patient_id NULLS LAST, event_date NULLS LAST, event_type NULLS LAST, session_duration_sec NULLS LAST,
        device_type NULLS LAST) = 1
),
daily AS (SELECT patient_id, event_date, count(*) AS n FROM ev WHERE event_date IS NOT NULL GROUP BY ALL),
touches AS (
    SELECT r.response_id, r.campaign_id, r.patient_id, r.engaged_flag,
           coalesce(sum(n) FILTER (WHERE event_date >= response_date), 0)
               - coalesce(sum(n) FILTER (WHERE event_date < response_date), 0) AS lift
    FROM campaign_responses r
    SEMI JOIN campaigns USING (campaign_id)
    LEFT JOIN daily d ON d.patient_id = r.patient_id AND d.event_date BETWEEN r.response_date - 30 AND r.response_date + 30
    GROUP BY ALL
),
pooled AS (SELECT *, sum(lift) OVER (PARTITION BY campaign_id, patient_id) AS pooled_lift FROM touches),
channels AS (
    SELECT DISTINCT campaign_id, unnest(string_split(channel, '+')) AS channel FROM campaigns
)
SELECT channel, count(DISTINCT campaign_id) AS campaigns, count(DISTINCT patient_id) AS patients_reached,
       count(*) AS campaign_touches, count(*) FILTER (WHERE engaged_flag) AS campaign_engaged,
       count(*) FILTER (WHERE engaged_flag) / count(*) AS engagement_rate,
       sign(sum(pooled_lift)) * ((abs(sum(pooled_lift)) * 200 + count(*)) // (2 * count(*))) / 100.0 AS avg_engagement_lift
FROM pooled JOIN channels USING (campaign_id)
WHERE channel <> ''
GROUP BY channel
