WITH compared AS (
    SELECT procedure_key, procedure_code, cost,
           quantile_cont(cost::DECIMAL(18, 4), 0.25) OVER same_code AS lower,
           quantile_cont(cost::DECIMAL(18, 4), 0.75) OVER same_code AS upper
    FROM fact_procedure WHERE cost IS NOT NULL WINDOW same_code AS (PARTITION BY procedure_code)
)
SELECT procedure_key, procedure_code, cost, lower::DOUBLE AS q1, upper::DOUBLE AS q3,
       if(cost < lower, 'low', 'high') AS side
FROM compared WHERE 2 * cost NOT BETWEEN 5 * lower - 3 * upper AND 5 * upper - 3 * lower
