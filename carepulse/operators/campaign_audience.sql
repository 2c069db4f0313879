-- Eligible patients per campaign by target segment and department (DuckDB).
SELECT c.campaign_id, p.patient_id
FROM campaigns c JOIN patients p
  ON (CASE c.target_segment
        WHEN 'Chronic Condition' THEN p.chronic_condition_flag
        WHEN '65+' THEN p.age >= 65
        WHEN 'Medicaid/Uninsured' THEN p.insurance_type IN ('Medicaid', 'Uninsured')
        ELSE TRUE END)
 AND (c.target_department_id IS NULL OR p.primary_department_id = c.target_department_id)
