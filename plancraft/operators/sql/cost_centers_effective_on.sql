-- Cost centers whose business validity covers 2026-12-31.
SELECT cost_center_id, cost_center_code, is_active FROM cost_center
WHERE effective_from_date <= DATE '2026-12-31' AND (effective_to_date IS NULL OR effective_to_date >= DATE '2026-12-31')
