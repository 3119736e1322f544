WITH events (feed, id, stamp, happened) AS (
    SELECT 'admissions', admission_id, load_timestamp, admission_date FROM admissions_raw
    UNION ALL
    SELECT 'procedures', procedure_id, load_timestamp, procedure_date FROM procedures_raw
),
lags AS (
    SELECT feed, stamp, (epoch_us(stamp) - epoch_us(happened)) / 3600e6 AS hours
    FROM events WHERE id IS NOT NULL AND stamp IS NOT NULL AND year(happened) BETWEEN 2023 AND 2025
    QUALIFY row_number() OVER (PARTITION BY feed, id ORDER BY stamp, happened) = 1
)
SELECT feed, date_trunc('month', stamp)::DATE AS load_month, count(*) AS records,
       count(*) FILTER (hours > 24) AS late_records,
       quantile_cont(hours, 0.5) AS median_lag_hours, quantile_cont(hours, 0.95) AS p95_lag_hours,
       max(hours) AS max_lag_hours
FROM lags GROUP BY ALL
