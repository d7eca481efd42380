-- Records changed by closing period 62: the period and the approved budgets covering it.
SELECT 'PERIOD' AS record_type, fiscal_period_id AS record_id, 'CLOSED' AS new_status FROM fiscal_period WHERE fiscal_period_id = 62
UNION ALL
SELECT 'BUDGET', budget_header_id, 'LOCKED' FROM budget_header
WHERE status_code = 'APPROVED' AND start_period_id <= 62 AND end_period_id >= 62
