-- Trailing 3-, 6- and 12-point means per forecast-history point and the residual against the 12-point mean.
WITH h AS (
    SELECT l.budget_header_id, l.gl_account_id, l.cost_center_id, l.budget_line_item_id,
           CAST(l.original_amount + l.adjusted_amount AS DOUBLE) AS f,
           row_number() OVER (PARTITION BY l.budget_header_id, l.gl_account_id, l.cost_center_id
                              ORDER BY p.fiscal_year, p.fiscal_month, l.budget_line_item_id) AS x
    FROM budget_line_item l
    JOIN budget_header b ON b.budget_header_id = l.budget_header_id AND b.status_code IN ('APPROVED', 'LOCKED')
    JOIN fiscal_period p ON p.fiscal_period_id = l.fiscal_period_id AND p.fiscal_year >= b.fiscal_year - 1
)
SELECT budget_header_id, gl_account_id, cost_center_id, budget_line_item_id, CAST(x AS BIGINT) AS position,
       avg(f) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ma3,
       avg(f) OVER (w ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS ma6,
       avg(f) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS ma12,
       f - avg(f) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS residual
FROM h WINDOW w AS (PARTITION BY budget_header_id, gl_account_id, cost_center_id ORDER BY x)
