-- Touches, engaged touches and per-touch engagement rate per campaign id (DuckDB).
SELECT campaign_id, CAST(count(*) AS BIGINT) AS campaign_touches,
       CAST(count(*) FILTER (WHERE engaged_flag) AS BIGINT) AS campaign_engaged,
       count(*) FILTER (WHERE engaged_flag) / count(*) AS engagement_rate
FROM campaign_responses GROUP BY 1
