-- One row per calendar day with its date parts (DuckDB).
SELECT CAST(d AS DATE) AS date_key, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       strftime(d, '%B') AS month_name, strftime(d, '%Y-%m') AS year_month,
       CAST(year(d) AS VARCHAR) || '-Q' || CAST(quarter(d) AS VARCHAR) AS quarter,
       strftime(d, '%A') AS day_of_week, dayofweek(d) IN (0, 6) AS is_weekend
FROM range(DATE '2024-01-01', DATE '2026-08-09', INTERVAL 1 DAY) t(d)
