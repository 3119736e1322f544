SELECT table_name, load_status, last_successful_load, records_loaded,
       date_diff('hour', last_successful_load, TIMESTAMP '2024-05-31 23:10:00') AS hours_since_last_load,
       coalesce(if(last_successful_load < TIMESTAMP '2024-05-30 23:00:00', 'OVERDUE', NULL),
                if(load_status = 'FAILED', 'FAILED', NULL),
                if(load_status = 'RUNNING' AND updated_date < TIMESTAMP '2024-05-31 22:40:00', 'STUCK', 'OK'))
                    AS health_status
FROM load_control
