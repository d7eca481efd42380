-- Sums per budget, account, cost center and period with labels; lines missing a dimension are left out.
SELECT l.budget_header_id, h.budget_code, l.gl_account_id, a.account_number, a.account_type,
       l.cost_center_id, cc.cost_center_code, l.fiscal_period_id, p.fiscal_year, p.fiscal_month,
       CAST(SUM(COALESCE(l.original_amount, 0)) AS DECIMAL(19,4)) AS original_amount,
       CAST(SUM(COALESCE(l.adjusted_amount, 0)) AS DECIMAL(19,4)) AS adjusted_amount,
       CAST(SUM(COALESCE(l.original_amount, 0) + COALESCE(l.adjusted_amount, 0)) AS DECIMAL(19,4)) AS final_amount,
       CAST(SUM(COALESCE(l.local_currency_amount, 0)) AS DECIMAL(19,4)) AS local_currency_amount,
       CAST(SUM(COALESCE(l.reporting_currency_amount, 0)) AS DECIMAL(19,4)) AS reporting_currency_amount,
       CAST(COUNT(*) AS BIGINT) AS line_count
FROM budget_line_item l
JOIN budget_header h ON h.budget_header_id = l.budget_header_id
JOIN gl_account a ON a.gl_account_id = l.gl_account_id
JOIN cost_center cc ON cc.cost_center_id = l.cost_center_id
JOIN fiscal_period p ON p.fiscal_period_id = l.fiscal_period_id
GROUP BY ALL
