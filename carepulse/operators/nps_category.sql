-- NPS category per month (DuckDB).
WITH t AS (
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
)
SELECT year_month, nps_score,
       CASE WHEN nps_score >= 30 THEN 'Strong' WHEN nps_score >= 0 THEN 'Improving' ELSE 'Needs Attention' END
           AS nps_category
FROM t
