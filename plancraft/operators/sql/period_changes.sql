-- Previous amount (0 at the first point) and change against twelve points earlier (0 when missing or zero).
WITH h AS (
    SELECT l.budget_header_id, l.gl_account_id, l.cost_center_id, l.budget_line_item_id,
           CAST(l.original_amount + l.adjusted_amount AS DECIMAL(19,4)) AS f,
           row_number() OVER (PARTITION BY l.budget_header_id, l.gl_account_id, l.cost_center_id
                              ORDER BY p.fiscal_year, p.fiscal_month, l.budget_line_item_id) AS x
    FROM budget_line_item l
    JOIN budget_header b ON b.budget_header_id = l.budget_header_id AND b.status_code IN ('APPROVED', 'LOCKED')
    JOIN fiscal_period p ON p.fiscal_period_id = l.fiscal_period_id AND p.fiscal_year >= b.fiscal_year - 1
), g AS (
    SELECT *, lag(f, 1) OVER w AS f1, lag(f, 12) OVER w AS f12
    FROM h WINDOW w AS (PARTITION BY budget_header_id, gl_account_id, cost_center_id ORDER BY x)
)
SELECT budget_header_id, gl_account_id, cost_center_id, budget_line_item_id, CAST(x AS BIGINT) AS position,
       CAST(COALESCE(f1, 0) AS DECIMAL(19,4)) AS previous_amount,
       CASE WHEN f12 IS NULL OR f12 = 0 THEN 0.0 ELSE (CAST(f AS DOUBLE) - CAST(f12 AS DOUBLE)) / CAST(f12 AS DOUBLE) END AS yoy_change
FROM g
