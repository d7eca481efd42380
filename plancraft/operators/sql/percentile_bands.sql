-- Interpolated median and 0.95 / 0.05 quantiles per forecast series.
SELECT l.budget_header_id, l.gl_account_id, l.cost_center_id,
       quantile_cont(CAST(l.original_amount + l.adjusted_amount AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST(l.original_amount + l.adjusted_amount AS DOUBLE), 0.95) AS upper_quantile,
       quantile_cont(CAST(l.original_amount + l.adjusted_amount AS DOUBLE), 0.05) AS lower_quantile
FROM budget_line_item l
JOIN budget_header b ON b.budget_header_id = l.budget_header_id AND b.status_code IN ('APPROVED', 'LOCKED')
JOIN fiscal_period p ON p.fiscal_period_id = l.fiscal_period_id AND p.fiscal_year >= b.fiscal_year - 1
GROUP BY ALL
