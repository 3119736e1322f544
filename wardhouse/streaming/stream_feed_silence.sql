WITH stamps (feed, last_delivery) AS (
    SELECT 'patients', load_timestamp FROM patients_raw UNION SELECT 'doctors', load_timestamp FROM doctors_raw
    UNION SELECT 'admissions', load_timestamp FROM admissions_raw UNION SELECT 'procedures', load_timestamp
    FROM procedures_raw
)
SELECT *, lead(last_delivery) OVER (PARTITION BY feed ORDER BY last_delivery) AS next_delivery,
       date_diff('hour', last_delivery, coalesce(next_delivery, TIMESTAMP '2025-06-02')) AS silent_hours
FROM stamps WHERE last_delivery <= TIMESTAMP '2025-06-02' QUALIFY silent_hours > 24
