-- Each series of three and more points forecasts its last point from those before it; mean absolute error per method.
WITH h AS (
    SELECT l.budget_header_id, l.gl_account_id, l.cost_center_id, p.fiscal_month,
           CAST(l.original_amount + l.adjusted_amount AS DOUBLE) AS y,
           row_number() OVER (PARTITION BY l.budget_header_id, l.gl_account_id, l.cost_center_id
                              ORDER BY p.fiscal_year, p.fiscal_month, l.budget_line_item_id) AS x,
           count(*) OVER (PARTITION BY l.budget_header_id, l.gl_account_id, l.cost_center_id) AS n
    FROM budget_line_item l JOIN budget_header b USING (budget_header_id) JOIN fiscal_period p USING (fiscal_period_id)
    WHERE b.status_code IN ('APPROVED', 'LOCKED') AND p.fiscal_year >= b.fiscal_year - 1
), s AS (
    SELECT budget_header_id, gl_account_id, cost_center_id, n - 1 AS points,
           sum(y * pow(0.9, 12 - x)) / sum(pow(0.9, 12 - x)) AS w,
           ((n - 1) * sum(x * y) - sum(x) * sum(y)) / ((n - 1) * sum(x * x) - sum(x) * sum(x)) AS b
    FROM h WHERE x < n AND n >= 3 GROUP BY budget_header_id, gl_account_id, cost_center_id, n
), f AS (
    SELECT s.*, h.y, h.fiscal_month,
           [0.9, 0.95, 1, 1.05, 1.1, 1, 0.9, 0.85, 1, 1.05, 1.1, 1.2][h.fiscal_month] AS season
    FROM s JOIN h ON h.x = h.n AND (h.budget_header_id, h.gl_account_id, h.cost_center_id) = (s.budget_header_id, s.gl_account_id, s.cost_center_id)
), e AS (
    SELECT budget_header_id, 'WEIGHTED_AVERAGE' AS method, abs(w * (1 + greatest(CASE WHEN w <> 0 THEN b / w ELSE 0 END, -1)) - y) AS error FROM f
    UNION ALL SELECT budget_header_id, 'LINEAR_TREND', abs(w + b * (points + 1) - y) FROM f
    UNION ALL SELECT budget_header_id, 'EXPONENTIAL', abs(w * 1.02 - y) FROM f
    UNION ALL SELECT budget_header_id, 'SEASONAL', abs(w * season - y) FROM f
)
SELECT budget_header_id, method, count(error), avg(error) FROM e GROUP BY ALL
