WITH snapshots AS (
    SELECT next_month - INTERVAL 1 SECOND AS taken_at
    FROM generate_series(DATE '2023-04-01', DATE '2024-06-01', INTERVAL 1 MONTH) months (next_month)
),
winners AS (
    FROM dim_patient
    JOIN snapshots ON taken_at BETWEEN effective_start_date AND coalesce(effective_end_date, TIMESTAMP 'infinity')
    QUALIFY row_number()
        OVER (PARTITION BY taken_at, patient_id ORDER BY effective_start_date DESC, patient_key DESC) = 1
)
SELECT taken_at::DATE AS snapshot_date, state, insurance_provider, count(*) AS patients FROM winners GROUP BY ALL
