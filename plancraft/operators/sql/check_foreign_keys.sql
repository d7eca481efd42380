-- One row per child row and broken non-null reference.
WITH refs(table_name, column_name, row_id, v, parent) AS (
    SELECT 'budget_line_item', 'budget_header_id', CAST(budget_line_item_id AS VARCHAR), budget_header_id, 'budget_header' FROM budget_line_item
    UNION ALL SELECT 'budget_line_item', 'gl_account_id', CAST(budget_line_item_id AS VARCHAR), gl_account_id, 'gl_account' FROM budget_line_item
    UNION ALL SELECT 'budget_line_item', 'cost_center_id', CAST(budget_line_item_id AS VARCHAR), cost_center_id, 'cost_center' FROM budget_line_item
    UNION ALL SELECT 'budget_line_item', 'fiscal_period_id', CAST(budget_line_item_id AS VARCHAR), fiscal_period_id, 'fiscal_period' FROM budget_line_item
    UNION ALL SELECT 'budget_line_item', 'allocation_source_line_id', CAST(budget_line_item_id AS VARCHAR), allocation_source_line_id, 'budget_line_item' FROM budget_line_item
    UNION ALL SELECT 'budget_header', 'start_period_id', CAST(budget_header_id AS VARCHAR), start_period_id, 'fiscal_period' FROM budget_header
    UNION ALL SELECT 'budget_header', 'end_period_id', CAST(budget_header_id AS VARCHAR), end_period_id, 'fiscal_period' FROM budget_header
    UNION ALL SELECT 'budget_header', 'base_budget_header_id', CAST(budget_header_id AS VARCHAR), base_budget_header_id, 'budget_header' FROM budget_header
    UNION ALL SELECT 'consolidation_journal', 'budget_header_id', CAST(journal_id AS VARCHAR), budget_header_id, 'budget_header' FROM consolidation_journal
    UNION ALL SELECT 'consolidation_journal', 'fiscal_period_id', CAST(journal_id AS VARCHAR), fiscal_period_id, 'fiscal_period' FROM consolidation_journal
    UNION ALL SELECT 'consolidation_journal', 'reversal_period_id', CAST(journal_id AS VARCHAR), reversal_period_id, 'fiscal_period' FROM consolidation_journal
    UNION ALL SELECT 'consolidation_journal', 'reversed_from_journal_id', CAST(journal_id AS VARCHAR), reversed_from_journal_id, 'consolidation_journal' FROM consolidation_journal
    UNION ALL SELECT 'consolidation_journal_line', 'journal_id', CAST(journal_line_id AS VARCHAR), journal_id, 'consolidation_journal' FROM consolidation_journal_line
    UNION ALL SELECT 'consolidation_journal_line', 'gl_account_id', CAST(journal_line_id AS VARCHAR), gl_account_id, 'gl_account' FROM consolidation_journal_line
    UNION ALL SELECT 'consolidation_journal_line', 'cost_center_id', CAST(journal_line_id AS VARCHAR), cost_center_id, 'cost_center' FROM consolidation_journal_line
    UNION ALL SELECT 'consolidation_journal_line', 'partner_account_id', CAST(journal_line_id AS VARCHAR), partner_account_id, 'gl_account' FROM consolidation_journal_line
    UNION ALL SELECT 'consolidation_journal_line', 'allocation_rule_id', CAST(journal_line_id AS VARCHAR), allocation_rule_id, 'allocation_rule' FROM consolidation_journal_line
    UNION ALL SELECT 'allocation_rule', 'source_cost_center_id', CAST(allocation_rule_id AS VARCHAR), source_cost_center_id, 'cost_center' FROM allocation_rule
    UNION ALL SELECT 'allocation_rule', 'depends_on_rule_id', CAST(allocation_rule_id AS VARCHAR), depends_on_rule_id, 'allocation_rule' FROM allocation_rule
    UNION ALL SELECT 'cost_center', 'parent_cost_center_id', CAST(cost_center_id AS VARCHAR), parent_cost_center_id, 'cost_center' FROM cost_center
    UNION ALL SELECT 'gl_account', 'parent_account_id', CAST(gl_account_id AS VARCHAR), parent_account_id, 'gl_account' FROM gl_account
    UNION ALL SELECT 'gl_account', 'consolidation_account_id', CAST(gl_account_id AS VARCHAR), consolidation_account_id, 'gl_account' FROM gl_account
), keys(parent, k) AS (
    SELECT 'budget_header', budget_header_id FROM budget_header
    UNION ALL SELECT 'gl_account', gl_account_id FROM gl_account
    UNION ALL SELECT 'cost_center', cost_center_id FROM cost_center
    UNION ALL SELECT 'fiscal_period', fiscal_period_id FROM fiscal_period
    UNION ALL SELECT 'budget_line_item', budget_line_item_id FROM budget_line_item
    UNION ALL SELECT 'consolidation_journal', journal_id FROM consolidation_journal
    UNION ALL SELECT 'allocation_rule', allocation_rule_id FROM allocation_rule
)
SELECT DISTINCT r.table_name, r.column_name, r.row_id, CAST(r.v AS BIGINT) AS missing_value
FROM refs r WHERE r.v IS NOT NULL AND NOT EXISTS (SELECT 1 FROM keys k WHERE k.parent = r.parent AND k.k = r.v)
