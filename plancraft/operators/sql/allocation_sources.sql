-- Lines each active, effective rule would allocate in approved budgets.
SELECT l.budget_header_id, r.allocation_rule_id, l.budget_line_item_id,
       CAST(l.original_amount + l.adjusted_amount AS DECIMAL(19,4)) AS source_amount
FROM budget_line_item l
JOIN budget_header h ON h.budget_header_id = l.budget_header_id AND h.status_code = 'APPROVED'
JOIN cost_center cc ON cc.cost_center_id = l.cost_center_id
JOIN gl_account a ON a.gl_account_id = l.gl_account_id
JOIN allocation_rule r
  ON r.is_active AND r.effective_from_date <= DATE '2026-12-31'
 AND (r.effective_to_date IS NULL OR r.effective_to_date >= DATE '2026-12-31')
 AND (r.source_cost_center_id IS NULL OR r.source_cost_center_id = l.cost_center_id)
 AND (r.source_cost_center_pattern IS NULL OR cc.cost_center_code LIKE r.source_cost_center_pattern ESCAPE '\')
 AND (r.source_account_pattern IS NULL OR a.account_number LIKE r.source_account_pattern ESCAPE '\')
WHERE l.original_amount + l.adjusted_amount <> 0 AND NOT COALESCE(l.is_allocated, false)
