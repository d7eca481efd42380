-- Intercompany lines with an opposite intercompany line of the same budget, period and reference.
WITH ic AS (
    SELECT l.budget_header_id, l.budget_line_item_id, l.gl_account_id, l.cost_center_id, l.fiscal_period_id, l.source_reference,
           CAST(l.original_amount + l.adjusted_amount AS DECIMAL(19,4)) AS f
    FROM budget_line_item l JOIN gl_account a ON a.gl_account_id = l.gl_account_id AND a.intercompany_flag
    WHERE l.source_reference IS NOT NULL
)
SELECT x.budget_header_id, x.budget_line_item_id, x.gl_account_id, x.cost_center_id, x.fiscal_period_id, x.f AS elimination_amount
FROM ic x
WHERE EXISTS (SELECT 1 FROM ic y WHERE y.budget_header_id = x.budget_header_id AND y.fiscal_period_id = x.fiscal_period_id
                                  AND y.source_reference = x.source_reference AND y.f = -x.f)
