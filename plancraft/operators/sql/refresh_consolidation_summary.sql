-- Sums per budget, account, cost center and period over the latest version of every line;
-- lines whose budget, account, cost center or period has no row are left out.
SELECT l.budget_header_id, l.gl_account_id, l.cost_center_id, l.fiscal_period_id,
       CAST(SUM(COALESCE(l.original_amount, 0)) AS DECIMAL(19,4)) AS original_amount,
       CAST(SUM(COALESCE(l.adjusted_amount, 0)) AS DECIMAL(19,4)) AS adjusted_amount,
       CAST(SUM(COALESCE(l.original_amount, 0) + COALESCE(l.adjusted_amount, 0)) AS DECIMAL(19,4)) AS final_amount,
       CAST(COUNT(*) AS BIGINT) AS line_count
FROM budget_line_item l
WHERE l.budget_header_id IN (SELECT budget_header_id FROM budget_header)
  AND l.gl_account_id IN (SELECT gl_account_id FROM gl_account)
  AND l.cost_center_id IN (SELECT cost_center_id FROM cost_center)
  AND l.fiscal_period_id IN (SELECT fiscal_period_id FROM fiscal_period)
GROUP BY ALL
