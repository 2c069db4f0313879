-- Survey responses, promoters, detractors, NPS and mean CSAT per month (DuckDB).
SELECT strftime(date_trunc('month', survey_date), '%Y-%m') AS year_month,
       CAST(count(*) AS BIGINT) AS survey_responses,
       CAST(count(*) FILTER (WHERE nps_score >= 9) AS BIGINT) AS promoters,
       CAST(count(*) FILTER (WHERE nps_score <= 6) AS BIGINT) AS detractors,
       100.0 * (count(*) FILTER (WHERE nps_score >= 9) - count(*) FILTER (WHERE nps_score <= 6)) / count(*) AS nps,
       CAST(sum(csat_score * 10) AS DOUBLE) / (10.0 * count(csat_score)) AS avg_csat
FROM surveys WHERE survey_date BETWEEN DATE '2024-01-01' AND DATE '2026-08-08'
GROUP BY 1 ORDER BY 1
