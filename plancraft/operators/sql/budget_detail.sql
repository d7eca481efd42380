-- Labelled lines numbered per budget in report order (text compared by code point).
SELECT l.budget_header_id, l.budget_line_item_id,
       CAST(row_number() OVER (PARTITION BY l.budget_header_id
            ORDER BY p.fiscal_year, p.fiscal_month, cc.cost_center_code COLLATE "binary", a.account_number COLLATE "binary", l.budget_line_item_id) AS BIGINT) AS row_order,
       p.fiscal_year, p.fiscal_month, cc.cost_center_code, cc.cost_center_name, a.account_number, a.account_name,
       CAST(l.original_amount + l.adjusted_amount AS DECIMAL(19,4)) AS final_amount
FROM budget_line_item l
JOIN gl_account a ON a.gl_account_id = l.gl_account_id
JOIN cost_center cc ON cc.cost_center_id = l.cost_center_id
JOIN fiscal_period p ON p.fiscal_period_id = l.fiscal_period_id
