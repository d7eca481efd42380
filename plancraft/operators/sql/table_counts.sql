-- Row count of every planning table.
SELECT 'fiscal_period' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM fiscal_period
UNION ALL SELECT 'gl_account', COUNT(*) FROM gl_account
UNION ALL SELECT 'cost_center', COUNT(*) FROM cost_center
UNION ALL SELECT 'cost_center_history', COUNT(*) FROM cost_center_history
UNION ALL SELECT 'budget_header', COUNT(*) FROM budget_header
UNION ALL SELECT 'budget_line_item', COUNT(*) FROM budget_line_item
UNION ALL SELECT 'import_batch', COUNT(*) FROM import_batch
UNION ALL SELECT 'budget_import', COUNT(*) FROM budget_import
UNION ALL SELECT 'allocation_rule', COUNT(*) FROM allocation_rule
UNION ALL SELECT 'consolidation_journal', COUNT(*) FROM consolidation_journal
UNION ALL SELECT 'consolidation_journal_line', COUNT(*) FROM consolidation_journal_line
