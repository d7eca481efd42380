-- Key values held by two or more rows; rows with a NULL key column are ignored.
SELECT * FROM (
    SELECT 'fiscal_period' AS table_name, 'fiscal_period_id' AS key_name, CAST(fiscal_period_id AS VARCHAR) AS key_value, COUNT(*) AS row_count FROM fiscal_period WHERE fiscal_period_id IS NOT NULL GROUP BY 1, 2, 3
    UNION ALL SELECT 'fiscal_period', 'fiscal_year,fiscal_month', concat_ws('|', fiscal_year, fiscal_month), COUNT(*) FROM fiscal_period WHERE fiscal_year IS NOT NULL AND fiscal_month IS NOT NULL GROUP BY 1, 2, 3
    UNION ALL SELECT 'cost_center', 'cost_center_id', CAST(cost_center_id AS VARCHAR), COUNT(*) FROM cost_center WHERE cost_center_id IS NOT NULL GROUP BY 1, 2, 3
    UNION ALL SELECT 'cost_center', 'cost_center_code', cost_center_code, COUNT(*) FROM cost_center WHERE cost_center_code IS NOT NULL GROUP BY 1, 2, 3
    UNION ALL SELECT 'gl_account', 'gl_account_id', CAST(gl_account_id AS VARCHAR), COUNT(*) FROM gl_account WHERE gl_account_id IS NOT NULL GROUP BY 1, 2, 3
    UNION ALL SELECT 'gl_account', 'account_number', account_number, COUNT(*) FROM gl_account WHERE account_number IS NOT NULL GROUP BY 1, 2, 3
    UNION ALL SELECT 'budget_header', 'budget_header_id', CAST(budget_header_id AS VARCHAR), COUNT(*) FROM budget_header WHERE budget_header_id IS NOT NULL GROUP BY 1, 2, 3
    UNION ALL SELECT 'budget_header', 'budget_code,fiscal_year,version_number', concat_ws('|', budget_code, fiscal_year, version_number), COUNT(*) FROM budget_header
        WHERE budget_code IS NOT NULL AND fiscal_year IS NOT NULL AND version_number IS NOT NULL GROUP BY 1, 2, 3
    UNION ALL SELECT 'allocation_rule', 'allocation_rule_id', CAST(allocation_rule_id AS VARCHAR), COUNT(*) FROM allocation_rule WHERE allocation_rule_id IS NOT NULL GROUP BY 1, 2, 3
    UNION ALL SELECT 'allocation_rule', 'rule_code', rule_code, COUNT(*) FROM allocation_rule WHERE rule_code IS NOT NULL GROUP BY 1, 2, 3
    UNION ALL SELECT 'consolidation_journal', 'journal_id', CAST(journal_id AS VARCHAR), COUNT(*) FROM consolidation_journal WHERE journal_id IS NOT NULL GROUP BY 1, 2, 3
    UNION ALL SELECT 'consolidation_journal', 'journal_number', journal_number, COUNT(*) FROM consolidation_journal WHERE journal_number IS NOT NULL GROUP BY 1, 2, 3
    UNION ALL SELECT 'consolidation_journal_line', 'journal_line_id', CAST(journal_line_id AS VARCHAR), COUNT(*) FROM consolidation_journal_line WHERE journal_line_id IS NOT NULL GROUP BY 1, 2, 3
    UNION ALL SELECT 'consolidation_journal_line', 'journal_id,line_number', concat_ws('|', journal_id, line_number), COUNT(*) FROM consolidation_journal_line
        WHERE journal_id IS NOT NULL AND line_number IS NOT NULL GROUP BY 1, 2, 3
    UNION ALL SELECT 'budget_line_item', 'budget_line_item_id', CAST(budget_line_item_id AS VARCHAR), COUNT(*) FROM budget_line_item WHERE budget_line_item_id IS NOT NULL GROUP BY 1, 2, 3
    UNION ALL SELECT 'budget_line_item', 'budget_header_id,gl_account_id,cost_center_id,fiscal_period_id',
        concat_ws('|', budget_header_id, gl_account_id, cost_center_id, fiscal_period_id), COUNT(*) FROM budget_line_item
        WHERE budget_header_id IS NOT NULL AND gl_account_id IS NOT NULL AND cost_center_id IS NOT NULL AND fiscal_period_id IS NOT NULL GROUP BY 1, 2, 3
) WHERE row_count > 1
