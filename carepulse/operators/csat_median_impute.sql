-- Mean CSAT per enrolled patient, median-imputed (DuckDB).
WITH sv AS (
    SELECT patient_id, CAST(sum(csat_score * 10) AS DOUBLE) / (10.0 * count(*)) AS avg_csat
    FROM surveys WHERE csat_score IS NOT NULL GROUP BY 1
),
pop AS (
    SELECT p.patient_id, sv.avg_csat FROM patients p LEFT JOIN sv ON sv.patient_id = p.patient_id WHERE p.portal_enrolled
)
SELECT patient_id, CAST(coalesce(avg_csat, (SELECT median(avg_csat) FROM pop)) AS DOUBLE) AS avg_csat FROM pop
