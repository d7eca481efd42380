-- Rows breaking a declared column check; NULL breaks an enumeration but no range.
SELECT * FROM (
    SELECT 'fiscal_period' AS table_name, CAST(fiscal_period_id AS VARCHAR) AS row_id, 'fiscal_period.quarter' AS check_name FROM fiscal_period WHERE fiscal_quarter < 1 OR fiscal_quarter > 4
    UNION SELECT 'fiscal_period', CAST(fiscal_period_id AS VARCHAR), 'fiscal_period.month' FROM fiscal_period WHERE fiscal_month < 1 OR fiscal_month > 13
    UNION SELECT 'fiscal_period', CAST(fiscal_period_id AS VARCHAR), 'fiscal_period.dates' FROM fiscal_period WHERE period_end_date < period_start_date
    UNION SELECT 'cost_center', CAST(cost_center_id AS VARCHAR), 'cost_center.weight' FROM cost_center WHERE allocation_weight < 0 OR allocation_weight > 1
    UNION SELECT 'gl_account', CAST(gl_account_id AS VARCHAR), 'gl_account.type' FROM gl_account WHERE account_type IS NULL OR account_type NOT IN ('A', 'L', 'E', 'R', 'X')
    UNION SELECT 'gl_account', CAST(gl_account_id AS VARCHAR), 'gl_account.balance' FROM gl_account WHERE normal_balance IS NULL OR normal_balance NOT IN ('D', 'C')
    UNION SELECT 'budget_header', CAST(budget_header_id AS VARCHAR), 'budget_header.status' FROM budget_header
        WHERE status_code IS NULL OR status_code NOT IN ('DRAFT', 'SUBMITTED', 'APPROVED', 'REJECTED', 'LOCKED', 'ARCHIVED')
    UNION SELECT 'allocation_rule', CAST(allocation_rule_id AS VARCHAR), 'allocation_rule.type' FROM allocation_rule
        WHERE rule_type IS NULL OR rule_type NOT IN ('DIRECT', 'STEP_DOWN', 'RECIPROCAL', 'ACTIVITY_BASED')
    UNION SELECT 'allocation_rule', CAST(allocation_rule_id AS VARCHAR), 'allocation_rule.rounding' FROM allocation_rule
        WHERE rounding_method IS NULL OR rounding_method NOT IN ('NEAREST', 'UP', 'DOWN', 'NONE')
    UNION SELECT 'consolidation_journal_line', CAST(journal_line_id AS VARCHAR), 'consolidation_journal_line.debit' FROM consolidation_journal_line WHERE debit_amount < 0
    UNION SELECT 'consolidation_journal_line', CAST(journal_line_id AS VARCHAR), 'consolidation_journal_line.credit' FROM consolidation_journal_line WHERE credit_amount < 0
    UNION SELECT 'consolidation_journal_line', CAST(journal_line_id AS VARCHAR), 'consolidation_journal_line.sides' FROM consolidation_journal_line WHERE debit_amount > 0 AND credit_amount > 0
)
