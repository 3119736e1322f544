WITH deliveries AS (
    SELECT admission_id, load_timestamp, max(room_number) AS room_number FROM admissions_raw
    WHERE COLUMNS(['admission_id', 'load_timestamp', 'room_number']) IS NOT NULL GROUP BY 1, 2
),
moves AS (
    FROM deliveries QUALIFY room_number IS DISTINCT FROM lag(room_number)
        OVER (PARTITION BY admission_id ORDER BY load_timestamp)
)
SELECT admission_id, row_number() OVER in_order::INT AS version_number, room_number,
       load_timestamp AS effective_start_date,
       lead(load_timestamp) OVER in_order - INTERVAL 1 SECOND AS effective_end_date,
       effective_end_date IS NULL AS is_current
FROM moves WINDOW in_order AS (PARTITION BY admission_id ORDER BY load_timestamp)
