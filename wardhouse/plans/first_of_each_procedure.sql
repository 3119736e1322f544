-- Fragment: keeps the first delivery of each procedure.
QUALIFY row_number() OVER (PARTITION BY procedure_id ORDER BY
    load_timestamp, admission_id NULLS FIRST, procedure_code NULLS FIRST, procedure_name NULLS FIRST,
    procedure_date NULLS FIRST, duration_minutes NULLS FIRST, cost NULLS FIRST, performing_doctor_id NULLS FIRST) = 1
