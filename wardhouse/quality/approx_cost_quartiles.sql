-- open: q1, median, q3
SELECT procedure_code, count(*) AS cost_count FROM procedures_raw WHERE cost IS NOT NULL GROUP BY 1
