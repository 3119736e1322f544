WITH summary AS (
    -- include: reports/procedure_summary.sql
)
SELECT row_number()
    OVER (ORDER BY total_revenue DESC NULLS LAST, procedure_name NULLS FIRST, procedure_code NULLS FIRST)::INT
           AS revenue_rank, *
FROM summary QUALIFY revenue_rank <= 10
