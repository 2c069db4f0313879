-- Every stored category text and the spelling it is conformed to (DuckDB).
WITH stored AS (
    SELECT 'patients' AS table_name, 'region' AS column_name, region AS v FROM patients
    UNION ALL SELECT 'patients' AS table_name, 'gender' AS column_name, gender AS v FROM patients
    UNION ALL SELECT 'patients' AS table_name, 'insurance_type' AS column_name, insurance_type AS v FROM patients
    UNION ALL SELECT 'patients' AS table_name, 'preferred_device' AS column_name, preferred_device AS v FROM patients
    UNION ALL SELECT 'providers' AS table_name, 'region' AS column_name, region AS v FROM providers
    UNION ALL SELECT 'campaigns' AS table_name, 'target_segment' AS column_name, target_segment AS v FROM campaigns
    UNION ALL SELECT 'portal_events' AS table_name, 'event_type' AS column_name, event_type AS v FROM portal_events
    UNION ALL SELECT 'portal_events' AS table_name, 'device_type' AS column_name, device_type AS v FROM portal_events
    UNION ALL SELECT 'encounters' AS table_name, 'encounter_type' AS column_name, encounter_type AS v FROM encounters
    UNION ALL SELECT 'encounters' AS table_name, 'status' AS column_name, status AS v FROM encounters
),
counted AS (
    SELECT table_name, column_name, v, count(*) AS n, nullif(trim(v, E' \t\r\n'), '') AS spelling
    FROM stored WHERE v IS NOT NULL GROUP BY ALL
),
best AS (
    SELECT table_name, column_name, lower(spelling) AS category, spelling
    FROM counted WHERE spelling IS NOT NULL GROUP BY table_name, column_name, lower(spelling), spelling
    QUALIFY row_number() OVER (PARTITION BY table_name, column_name, lower(spelling) ORDER BY sum(n) DESC, spelling) = 1
)
SELECT c.table_name, c.column_name, v AS stored_value, b.spelling AS conformed_value, n AS row_count
FROM counted c LEFT JOIN best b ON b.table_name = c.table_name AND b.column_name = c.column_name AND b.category = lower(c.spelling)
